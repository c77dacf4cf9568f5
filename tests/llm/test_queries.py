"""End-to-end tests for all corpus queries and the pipeline on sample and empty tables."""

import hashlib
import zlib
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from rollbook.llm import queries
from rollbook.llm.__main__ import main
from rollbook.llm.token_ids import pack_ids
from rollbook.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_labels_df,
    collect_sorted,
    long_text,
    generate_text,
    vocabulary_file,
    with_conflicting_columns,
)
from tests.support.by_hand import group_rows
from tests.support.results import assert_same_rows, row_multiset, run_reference_sql
from tests.support.runs import run_job, run_concurrently

SQL_DEFINED_QUERIES = [
    queries.near_duplicate_groups,
    queries.page_url_verdicts,
    queries.nearest_embeddings,
]
QUERIES = [corpus_pipeline.run, *queries.CORPUS_JOBS.values()]


@pytest.fixture(scope="module")
def runs(spark, sample_dir, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty_corpus")
    for table in ("documents", "labels", "pages", "embeddings"):
        filename = f"{table}.parquet"
        pq.write_table(
            pq.read_schema(sample_dir / filename).empty_table(), empty_dir / filename
        )
    data_dirs = {"sample": sample_dir, "empty": empty_dir}
    futures = run_concurrently(
        {
            (query, dataset): partial(run_job, spark, query, data_dir, None)
            for query in QUERIES
            for dataset, data_dir in data_dirs.items()
        }
    )
    return lambda query, dataset="sample": futures[query, dataset].result()


def texts_by_doc_id(run):
    return {row["doc_id"]: row["text"] or "" for row in run.given("documents")}


def group_by_label(run, label_col):
    labels = {row["doc_id"]: row[label_col] for row in run.given("labels")}
    return group_rows(
        [row | {"label": labels.get(row["doc_id"])} for row in run.rows], "label"
    )


def fold(row, num_folds):
    return zlib.crc32(str(row["doc_id"]).encode()) % num_folds


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows_with_same_column_types(runs, query):
    assert runs(query, "empty").rows == []
    assert runs(query, "empty").result.schema.types == runs(query).result.schema.types


@pytest.mark.parametrize("query", SQL_DEFINED_QUERIES)
def test_result_matches_reference_sql(runs, query):
    assert_same_rows(runs(query).result, run_reference_sql(query, runs(query).data_dir))


def test_digests_match_sentencepiece(runs):
    run = runs(queries.piece_round_trip)
    model = SentencePieceProcessor(model_file=vocabulary_file(queries.PIECE_MODEL))
    expected = {}
    for doc_id, text in texts_by_doc_id(run).items():
        ids = model.encode(text, add_bos=True, add_eos=True)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_ids(ids), model.decode(ids).encode())
        )
        expected[(doc_id, len(ids), *digests)] = 1
    assert (
        row_multiset(run.rows, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )


def test_chunks_are_packed_into_minimum_number_of_sequences(runs):
    run = runs(queries.packed_documents)
    tokenizer = Tokenizer.from_file(vocabulary_file(queries.WORD_TOKENIZER))
    expected = {}
    for doc_id, text in texts_by_doc_id(run).items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [1]
        for start in range(0, len(ids), 4096):
            chunk = ids[start : start + 4096]
            expected[
                doc_id, start // 4096, start, len(chunk), zlib.crc32(pack_ids(chunk))
            ] = 1
    assert (
        row_multiset(run.rows, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    assert len(row_multiset(run.rows, "sequence_id")) == -(
        -sum(row["length"] for row in run.rows) // 4096
    )


@pytest.mark.parametrize("query", [queries.document_quality])
def test_filters_agree_with_quality_labels(runs, query):
    by_label = group_by_label(runs(query), "quality")
    assert (
        np.mean([row["kept"] for row in by_label[1] if not row.get("base_failed")])
        > 0.99
    )
    assert np.mean([row["kept"] for row in by_label[0]]) < 0.05


def test_language_model_generalizes_to_held_out_documents(runs):
    rows = runs(queries.language_model_scores).rows
    assert all(row["held_out"] == (fold(row, 7) == 2) for row in rows)
    for split in group_rows(rows, "held_out").values():
        assert (
            sum(row["score"] for row in split) / sum(row["n_subwords"] for row in split)
            > -2.3
        )


def test_detects_toxicity_in_held_out_documents(runs):
    run = runs(queries.toxicity_scores)
    assert all(
        row["held_out"] == (fold(row, 3) == 1)
        and row["predicted"] == (row["score"] >= 0.7)
        for row in run.rows
    )
    clean, toxic = (
        [
            row["predicted"]
            for row in group_by_label(run, "toxic")[label]
            if row["held_out"]
        ]
        for label in (0, 1)
    )
    assert np.mean(clean) < 0.02 and np.mean(toxic) > 0.7


def test_flags_exactly_the_documents_with_license_notices(runs):
    run = runs(queries.license_notices)
    expected = {
        doc_id
        for doc_id, text in texts_by_doc_id(run).items()
        if "icense" in text or "rights reserved" in text
    }
    assert {row["doc_id"] for row in run.rows if row["license"]} == expected
    assert {row["doc_id"] for row in run.rows} == texts_by_doc_id(run).keys()


def test_pipeline_packs_most_documents_and_drops_duplicates_and_low_quality(runs):
    run = runs(corpus_pipeline.run)
    texts = texts_by_doc_id(run)
    packed_ids = {row["doc_id"] for row in run.rows}
    assert (
        len({texts[doc_id] for doc_id in packed_ids})
        == len(packed_ids)
        > 0.7 * len(texts)
    )
    assert 0 not in group_by_label(run, "quality")


def test_stages_handle_edge_case_rows_and_preserve_extra_columns(spark, tmp_path):
    clean_texts = [generate_text(seed) for seed in range(80)] + [long_text()]
    texts = [
        *clean_texts,
        clean_texts[0],
        clean_texts[1],
        f"{clean_texts[2]} more",
        *EDGE_CASE_TEXTS,
        generate_text(99),
    ]
    ids = [*range(81), 0, *range(82, len(texts) - 1), None]
    docs = documents(spark, texts, doc_id=ids, lang=[None, *["aa"] * (len(texts) - 1)])
    docs = with_conflicting_columns(
        docs,
        "kept",
        "row",
        "variant",
        "n_words",
        "count",
        "ids",
        "label",
        "_key",
        "_lane",
    )
    make_labels_df(spark, "quality", dict.fromkeys(range(80), 1)).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    *filter_stages, packing_stage = (stage for _, stage in corpus_pipeline.STAGES)
    for stage in filter_stages:
        input_df = docs
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_df.dtypes
    first_chunks_df = packing_stage(spark, docs, str(tmp_path)).filter("piece = 0")
    assert [row["doc_id"] for row in collect_sorted(first_chunks_df)] == [
        *range(81),
        None,
    ]


def test_cli_writes_output_named_after_job(spark, sample_dir, tmp_path):
    main(["page_url_verdicts", "--tables", str(sample_dir), "--output", str(tmp_path)])
    output_table = pq.read_table(tmp_path / "page_url_verdicts.parquet")
    assert (
        output_table.num_rows == pq.read_metadata(sample_dir / "pages.parquet").num_rows
    )
