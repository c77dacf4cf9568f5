"""Exact maximum inner product search, with one KD-tree per vector shard.

Shards are searched in waves of increasing size. Each query's current kth-best score is a lower
bound for the next wave, where it prunes tree nodes and filters hits, so the number of shuffled hits
grows only logarithmically with the number of shards.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.kd_tree import TreeSearch, build_tree
from rollbook.operators.partitions import target_parallelism
from rollbook.sources.scratch import materialize

_WAVE_GROWTH = 8
_HITS_SCHEMA = "query_id long, vec_id long, score long"


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component x to the integer floor(scale * x).

    Returns null if the vector is null, has a null, infinite or NaN component, or has a norm so
    large that its inner products could overflow 64 bits.
    """
    scaled = F.transform(embedding, lambda x: x.cast("double") * scale)
    squared_norm_bound = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    return F.when(
        squared_norm_bound < 2.0**63, F.transform(scaled, lambda x: F.floor(x))
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_size: int = 16384,
    block_size: int = 2048,
    leaf_size: int = 128,
) -> DataFrame:
    """Return the top ``k`` vectors by inner product for each query, or all if there are fewer.

    Ties go to the smaller ID, and a query never matches the vector with its own ID. Rows with a
    null ID or vector are dropped. Duplicate IDs keep their lexicographically greatest vector.
    Shorter vectors are zero-padded and other columns are ignored. If either input is empty, so is
    the result.

    Args:
        queries, vectors: Both have ``vec_id`` and an integer ``vector``, e.g. from ``quantize``.
        shard_size, block_size: Average number of vectors and queries a task holds at a time.

    Returns:
        ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    vectors, num_shards = _assign_random_shards(vectors, "shard", shard_size)
    queries, num_blocks = _assign_random_shards(queries, "block", block_size)
    queries = queries.withColumnRenamed("vec_id", "query_id")
    search = partial(_search_shard, k=k, leaf_size=leaf_size)
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(rank_window).alias("rank")
    num_partitions = target_parallelism(vectors.sparkSession)

    def replicate_and_group(df: DataFrame, key_col: str, key_range: range):
        key_values = F.sequence(F.lit(key_range[0]).cast("long"), F.lit(key_range[-1]))
        replicated = df.withColumn(key_col, F.explode(key_values))
        return replicated.repartition(num_partitions, "shard", "block").groupBy(
            "shard", "block"
        )

    top_k, wave = None, range(1)
    bounded_queries = queries.withColumn("floor", F.lit(None).cast("long"))
    while True:
        wave_vectors = vectors.filter(F.col("shard").between(wave[0], wave[-1]))
        cogrouped = replicate_and_group(bounded_queries, "shard", wave).cogroup(
            replicate_and_group(wave_vectors, "block", range(num_blocks))
        )
        hits = cogrouped.applyInArrow(
            lambda asked, held: search(asked, held), _HITS_SCHEMA
        )
        hits = hits if top_k is None else hits.unionByName(top_k.drop("rank"))
        ranked = hits.select("query_id", rank, "vec_id", "score")
        top_k = ranked.filter(F.col("rank") <= k)
        if wave.stop == num_shards:
            return top_k
        top_k = materialize(top_k)
        lower_bounds = top_k.filter(F.col("rank") == k).select(
            "query_id", F.col("score").alias("floor")
        )
        bounded_queries = queries.join(lower_bounds, "query_id", "left")
        wave = range(wave.stop, min(wave.stop * _WAVE_GROWTH, num_shards))


def _assign_random_shards(
    df: DataFrame, shard_col: str, target_size: int
) -> tuple[DataFrame, int]:
    """Drop nulls, deduplicate by ID and shard by hash. Return the rows and the shard count."""
    valid = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    ).dropna()
    deduplicated = materialize(
        valid.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    )
    num_shards = max(1, -(-deduplicated.count() // target_size))
    return (
        deduplicated.withColumn(
            shard_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_shards))
        ),
        num_shards,
    )


def _search_shard(asked: pa.Table, held: pa.Table, k: int, leaf_size: int) -> pa.Table:
    if not asked.num_rows or not held.num_rows:
        return pa.table(
            dict.fromkeys(("query_id", "vec_id", "score"), pa.array([], pa.int64()))
        )
    held = held.sort_by("vec_id")
    matrix = _to_matrix(
        pa.chunked_array(asked["vector"].chunks + held["vector"].chunks)
    )
    # Doubles are fast and exact up to 2**53. Fall back to Python integers beyond that.
    max_sort_key = (
        int(np.abs(matrix).max()) ** 2 * matrix.shape[1] + 1
    ) * held.num_rows
    matrix = matrix.astype(np.float64 if max_sort_key < 2**53 else object)
    queries = matrix[: asked.num_rows]
    points = matrix[asked.num_rows :]
    lower_bounds = [
        -np.inf if bound is None else bound for bound in asked["floor"].to_pylist()
    ]
    self_indices = (
        pc.index_in(asked["query_id"], held["vec_id"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    search = TreeSearch(
        points, queries, k, np.array(lower_bounds, matrix.dtype), self_indices
    )
    query_indices, vector_indices, scores = search.run(build_tree(points, leaf_size))
    columns = [
        asked["query_id"].take(query_indices),
        held["vec_id"].take(vector_indices),
        pa.array(scores),
    ]
    return pa.table(columns, ["query_id", "vec_id", "score"])


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(1, lengths.max())), np.int64)
    value_mask = np.arange(matrix.shape[1]) < lengths[:, None]
    matrix[value_mask] = pc.list_flatten(vectors).fill_null(0).to_numpy()
    return matrix
