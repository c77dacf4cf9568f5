"""Jobs that run each corpus operator on a full table in a directory, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.language_model import score_documents
from rollbook.llm.licenses import scan_licenses
from rollbook.llm.near_duplicates import Similarity, find_near_duplicates
from rollbook.llm.packing import tokenize_and_chunk, pack_chunks
from rollbook.llm.quality_rules import fit_quality_model, score_quality
from rollbook.llm.sentence_pieces import encode_pieces
from rollbook.llm.token_ids import ID_TYPE, resolve_tokenizer_path
from rollbook.llm.toxicity import fit_toxicity_model, score_toxicity
from rollbook.llm.url_filter import Rule, apply_url_rules
from rollbook.llm.vector_search import quantize, top_inner_products
from rollbook.operators.partitions import repartition_if_small
from rollbook.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4096
DOCUMENT_END_ID = 1

SITE_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

# Advertising and tracking hosts, and pages that contain no prose.
NON_PROSE_PATTERNS = (
    Rule("block", "ads.*"),
    Rule("block", "ads-*.*"),
    Rule("block", "adserver*.*"),
    Rule("block", "tracking.*"),
    Rule("block", "*", "*/wp-admin/"),
    Rule("block", "*", "*/checkout/"),
    Rule("block", "*", "*/login.php"),
)


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document; return its token count and digests of the ids and text."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return encode_pieces(
        read_documents(spark, data_dir), model_path, round_trip=True
    ).select(
        "doc_id",
        (F.octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to the non-prose patterns."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified = apply_url_rules(pages, SITE_RULES, NON_PROSE_PATTERNS)
    return classified.select("page_id", "host", "path", "rule", "verdict", "fallback")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the rule and anomaly filters."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    model = fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    scored = score_quality(docs, model).drop("text")
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols += ["base_failed", "kept"]
    return scored.select(*leading_cols, *scored.drop(*leading_cols).columns)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by at least 80% Jaccard similarity over four-word shingles."""
    return find_near_duplicates(
        read_documents(spark, data_dir), Similarity(shingle_words=4)
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4096-token sequences and return the position of each chunk."""
    return packing_plan(read_documents(spark, data_dir), tokenizer_dir)


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each chunk's sequence and offset, with its token ids replaced by a checksum."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    chunks = tokenize_and_chunk(docs, tokenizer_path, SEQUENCE_LENGTH, DOCUMENT_END_ID)
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log probability under models trained on 6/7 of the corpus."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return score_documents(read_documents(spark, data_dir), _in_fold(7, 2), model_path)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on 2/3 of the labels."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(3, 1)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_toxicity(docs, model, threshold=0.7)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "gain"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by quantized inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 64).alias("vector")
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List license notices with coverage and span; a document with none gets a row of nulls."""
    scanned = scan_licenses(read_documents(spark, data_dir))
    notice_count = F.size("licenses").alias("n_notices")
    return scanned.select("doc_id", notice_count, F.inline_outer("licenses"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table with enough partitions to use all cores."""
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def _in_fold(num_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold; always false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


CORPUS_JOBS = {
    job.__name__: job
    for job in (
        near_duplicate_groups,
        language_model_scores,
        toxicity_scores,
        document_quality,
        license_notices,
        page_url_verdicts,
        piece_round_trip,
        packed_documents,
        nearest_embeddings,
    )
}
