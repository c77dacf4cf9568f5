"""Graph algorithms whose iteration count is logarithmic in the length of the longest path.

Iterations always use shuffle joins, even for small graphs. The intermediate tables have one row per
node, so broadcasting them would collect the whole graph on the driver in every iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import salted_join
from rollbook.operators.partitions import estimate_size_bytes
from rollbook.sources.scratch import delete_materialized, materialize

# Maximum number of Arrow batches of edges that a task holds in memory at a time.
_BATCHES_PER_MERGE = 100
_STORED_BYTES_PER_MERGE = 8 * 2**20


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the minimum node of its connected component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Between iterations, each task merges its local edges to speed up
    convergence. No step increases the edge count or collects a node's neighbours in one task.

    Args:
        edges: Undirected edges, as two columns of nodes.

    Returns:
        ``node`` and ``root`` for every node except the minimum of each component.
    """
    endpoint_cols = edges.columns
    links = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    links = materialize(links.filter(F.col("node") != F.col("root")))
    while True:
        links = _checkpoint_iteration(links, _merge_within_partitions(links))
        if _has_converged(links):
            return links
        for star_step in (_large_star, _small_star):
            min_neighbours = materialize(
                links.groupBy("node").agg(F.min("root").alias("least"))
            )
            links = _checkpoint_iteration(links, star_step(links, min_neighbours))
            delete_materialized(min_neighbours)


def follow_to_roots(parents: DataFrame) -> DataFrame:
    """Find the root of each node in a forest by pointer jumping (path doubling).

    Args:
        parents: Two columns: each non-root node and its parent. Must not contain cycles.

    Returns:
        ``node``, its ``root``, and the number of ``hops`` between them.
    """
    paths = materialize(parents.toDF("node", "root").withColumn("hops", F.lit(1)))
    while not _has_converged(paths):
        next_paths = paths.toDF("root", "next_root", "next_hops")
        extended_paths = salted_join(paths, next_paths, ["root"], "left").select(
            "node",
            F.coalesce("next_root", "root").alias("root"),
            (F.col("hops") + F.coalesce("next_hops", F.lit(0))).alias("hops"),
        )
        paths = _checkpoint_iteration(paths, extended_paths)
    return paths


def _checkpoint_iteration(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize the next iteration and delete the previous one to bound scratch space usage."""
    checkpoint = materialize(next_df)
    delete_materialized(previous_df)
    return checkpoint


def _merge_within_partitions(links: DataFrame) -> DataFrame:
    """Merge edges within each partition, coalescing first because larger partitions merge more."""
    num_partitions = estimate_size_bytes(links) // _STORED_BYTES_PER_MERGE + 1
    return (
        links.distinct()
        .coalesce(num_partitions)
        .mapInArrow(_merge_local_edges, links.schema)
    )


def _large_star(links: DataFrame, least: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour."""
    joined = salted_join(
        links, least.withColumnRenamed("node", "root"), ["root"], "left"
    )
    return joined.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(links: DataFrame, least: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = salted_join(links, least, ["node"], "left")
    return joined.select(source_node.alias("node"), F.col("least").alias("root"))


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root points to another node."""
    endpoints = links.select(
        F.posexplode(F.array("node", "root")).alias("is_root", "name")
    )
    role_counts = endpoints.groupBy("name").agg(
        (F.count_if(F.col("is_root") == 0) + F.max("is_root")).alias("roles")
    )
    return role_counts.filter(F.col("roles") > 1).isEmpty()


def _merge_local_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each chunk of batches, link every node to the minimum node of its local component."""
    while buffered_batches := list(islice(batches, _BATCHES_PER_MERGE)):
        edges = pa.Table.from_batches(buffered_batches)
        nodes = (
            pa.chunked_array(edges["node"].chunks + edges["root"].chunks)
            .unique()
            .sort()
        )
        endpoints = np.stack(
            [pc.index_in(column, nodes).to_numpy() for column in edges.columns]
        )
        labels = np.arange(len(nodes))
        while (labels[endpoints[0]] != labels[endpoints[1]]).any():
            np.minimum.at(
                labels, labels[endpoints].max(axis=0), labels[endpoints].min(axis=0)
            )
            while (labels[labels] != labels).any():
                labels = labels[labels]
        non_roots = np.flatnonzero(labels != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes.take(non_roots), "root": nodes.take(labels[non_roots])}
        )
