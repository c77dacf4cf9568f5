"""Document scoring with language models trained on the corpus itself."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rollbook.llm.attention import AttentionModel, ModelShape, Trainer
from rollbook.llm.batches import (
    split_bytes,
    wrap_values,
    map_partitions,
    segment_ids,
    broadcast_model,
    with_computed_columns,
)
from rollbook.llm.count_join import KeyOccurrences, with_row_key, sum_weights
from rollbook.llm.memo import WordCache
from rollbook.llm.token_ids import encode_by_word, flatten_ids
from rollbook.llm.words import hash_words
from rollbook.sources.scratch import materialize

_SHUFFLE_BUCKETS = 2**20

# A model replica that has seen fewer tokens is too undertrained to be worth averaging.
_MIN_TOKENS_PER_TASK = 1_000_000

# Pre-aggregate word counts over this many batches, so Spark has far fewer rows to sum.
_BATCHES_PER_COUNT = 16


def score_documents(
    docs: DataFrame,
    held_out: Column,
    model_path: str,
    shape: ModelShape = ModelShape(),
    phases: Sequence[float] = (0.05, 0.3, 1.0),
    learning_rate: float = 0.1,
) -> DataFrame:
    """Score each full text with a subword self-attention model and a word unigram baseline.

    Both models split a text into words, lowercase ASCII letters and append an end token. They are
    trained on every token of every document that is not held out.

    A null or empty text is scored as just the end token. Duplicate rows all count in training but
    yield one result; different rows with the same id, or a null id, each get their own. Without
    training text, all subwords are equally likely and the baseline is 0. Other columns are ignored,
    and empty input gives empty output.

    Args:
        held_out: Whether a document is scored but excluded from training. Null means false.
        model_path: Path to the SentencePiece model used for subword tokenization.
        phases, learning_rate: See ``train_attention``.

    Returns:
        ``doc_id``, ``held_out``, the columns of ``score_by_word_counts``, the attention model's
        log10 probability of the text as ``score``, and ``n_subwords``.
    """
    flagged = docs.select(
        "doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    texts = with_row_key(flagged, "held_out")
    tokenizer = SentencePieceProcessor(model_file=model_path)
    encoded = materialize(_with_subword_ids(texts, tokenizer).drop("text"))
    train_df = encoded.filter(~F.col("held_out"))
    model = train_attention(
        train_df, tokenizer.get_piece_size(), shape, phases, learning_rate
    )
    model_bc = broadcast_model(docs.sparkSession, model)

    def score_batch(packed_ids: pa.Array) -> dict:
        ids, offsets = flatten_ids(
            packed_ids, _smallest_id_dtype(model_bc.value.vocabulary_size)
        )
        log_probs = model_bc.value.log10_probabilities(ids, offsets)
        return {"score": log_probs, "n_subwords": np.diff(offsets) - 1}

    scored = with_computed_columns(
        encoded, F.col("ids"), score_batch, "score double, n_subwords long"
    )
    combined = score_by_word_counts(texts).unionByName(
        scored.drop("ids"), allowMissingColumns=True
    )
    key_cols = ["doc_id", "variant", "held_out"]
    aggregations = [
        F.max(name).alias(name) for name in combined.columns if name not in key_cols
    ]
    return combined.groupBy(*key_cols).agg(*aggregations).drop("variant")


def train_attention(
    encoded: DataFrame,
    vocabulary_size: int,
    shape: ModelShape,
    phases: Sequence[float],
    learning_rate: float,
) -> AttentionModel:
    """Train for one epoch over all ``ids``. The first token of each sequence is only context.

    In each phase every task trains a model replica on its partition of the phase's documents, and
    the replicas are averaged. Only the model, whose size is fixed, ever leaves the executors.

    Args:
        encoded: Has ``ids`` packed as binary, using the smallest dtype that fits the vocabulary.
        phases: The cumulative fraction of documents processed by the end of each phase.
        learning_rate: The step size for weight updates.
    """
    if list(phases) != sorted(phases) or phases[-1] != 1:
        raise ValueError(
            f"the phases must rise to 1, so that every document is seen: {phases}"
        )

    def count_targets(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        totals = np.zeros(vocabulary_size, np.int64)
        for batch in batches:
            ids, offsets = flatten_ids(
                batch["ids"], _smallest_id_dtype(vocabulary_size)
            )
            totals += np.bincount(ids, minlength=vocabulary_size)
            np.subtract.at(totals, ids[offsets[:-1]], 1)
        yield {"id": np.flatnonzero(totals), "count": totals[totals > 0]}

    partial_counts = map_partitions(
        encoded.select("ids"), "ids", count_targets, "id long, count long"
    )
    counts = np.zeros(vocabulary_size, np.int64)
    seen_ids, totals = partial_counts.groupBy("id").sum("count").toArrow().columns
    counts[seen_ids.to_numpy()] = totals.to_numpy()

    model = AttentionModel(counts, shape)
    hash_fraction = (
        F.pmod(F.xxhash64("ids"), F.lit(_SHUFFLE_BUCKETS)) / _SHUFFLE_BUCKETS
    )
    for start, end in pairwise([0, *phases]):
        n_tasks = max(1, int(counts.sum() * (end - start) / _MIN_TOKENS_PER_TASK))
        phase_df = (
            encoded.filter((hash_fraction >= start) & (hash_fraction < end))
            .select("ids")
            .coalesce(n_tasks)
        )
        rows, values = _train_and_average_weights(phase_df, model, learning_rate)
        model.weights[rows] = values
    return model


def score_by_word_counts(texts: DataFrame, head_size: int = 2**19) -> DataFrame:
    """Score each text's words and end token with an add-one smoothed unigram model.

    Args:
        texts: The output of ``with_row_key``, including the ``held_out`` column.

    Returns:
        All columns except ``text``; ``n_tokens``; ``n_known``, the number seen in training; the
        training set size as ``train_tokens``; and the text's log10 probability as ``base_score``.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        key_batches = (_word_keys(batch["text"]).keys for batch in batches)
        while chunk := list(islice(key_batches, _BATCHES_PER_COUNT)):
            keys, counts = np.unique(np.concatenate(chunk), return_counts=True)
            yield {"key": keys, "count": counts}

    train_df = texts.filter(~F.col("held_out")).select("text")
    counts = map_partitions(train_df, "text", count_words, "key long, count long")
    counts = materialize(counts.groupBy("key").agg(F.sum("count").alias("count")))
    train_tokens, vocabulary_size = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    weights = counts.withColumn("weight", F.log10(F.col("count") + 1))
    base_score = F.col("total") - F.col("n_tokens") * math.log10(
        train_tokens + vocabulary_size + 1
    )
    return sum_weights(texts, _word_keys, weights, head_size).select(
        *texts.drop("text").columns,
        "n_tokens",
        F.col("n_found").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
    )


def _with_subword_ids(texts: DataFrame, tokenizer: SentencePieceProcessor) -> DataFrame:
    """Add ``ids``: the BOS id, the subword ids of each lowercased word, and the EOS id."""
    tokenizer_bc = broadcast_model(texts.sparkSession, (tokenizer, WordCache()))
    id_dtype = _smallest_id_dtype(tokenizer.get_piece_size())
    bos, eos = map(
        bytes, np.array([[tokenizer.bos_id()], [tokenizer.eos_id()]], id_dtype)
    )

    def encode_batch(batch: pa.Array) -> dict:
        model, cache = tokenizer_bc.value

        def encode_words(words: list[str]) -> pa.Array:
            id_lists = pa.array(
                model.encode(words, num_threads=1), pa.list_(pa.int32())
            )
            return split_bytes(
                id_lists.values.to_numpy().astype(id_dtype), id_lists.offsets.to_numpy()
            )

        ids = encode_by_word(pc.ascii_lower(batch), cache, encode_words)
        return {"ids": wrap_values(ids, bos, eos)}

    return with_computed_columns(texts, F.col("text"), encode_batch, "ids binary")


def _smallest_id_dtype(vocabulary_size: int) -> np.dtype:
    """Return the smallest dtype that fits the ids, since every training phase rereads them."""
    return np.min_scalar_type(vocabulary_size - 1)


def _word_keys(texts: pa.Array) -> KeyOccurrences:
    """Return the word hashes as keys, plus key 0 for each text's end token."""
    hashes, offsets = hash_words(pc.ascii_lower(texts))
    keys = np.concatenate([hashes.view(np.int64), np.zeros(len(texts), np.int64)])
    text_indices = np.concatenate([segment_ids(offsets), np.arange(len(texts))])
    return KeyOccurrences(keys, text_indices, np.diff(offsets) + 1)


def _train_and_average_weights(
    phase_df: DataFrame, model: AttentionModel, learning_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Train one replica per partition and return the updated row indices and their mean weights.

    The mean is weighted by how many times each replica updated the row.
    """
    model_bc = broadcast_model(phase_df.sparkSession, model)
    weight_cols = [f"w{i}" for i in range(model.shape.width)]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        trainer = Trainer(model_bc.value, learning_rate)
        for batch in batches:
            trainer.learn(
                *flatten_ids(
                    batch["ids"], _smallest_id_dtype(trainer.model.vocabulary_size)
                )
            )
        rows = np.flatnonzero(trainer.updates)
        weights = dict(zip(weight_cols, trainer.model.weights[rows].T))
        yield {"row": rows, "updates": trainer.updates[rows], **weights}

    schema = ", ".join(
        ["row long", "updates long", *(f"{name} double" for name in weight_cols)]
    )
    weighted_means = [
        F.sum(F.col(name) * F.col("updates")) / F.sum("updates") for name in weight_cols
    ]
    replica_weights = map_partitions(phase_df, "ids", train_partition, schema)
    rows, *values = (
        replica_weights.groupBy("row").agg(*weighted_means).toArrow().columns
    )
    return rows.to_numpy(), np.column_stack([column.to_numpy() for column in values])
