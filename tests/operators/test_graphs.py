"""Tests for connected components and root resolution on long chains, large stars and random graphs."""

import random
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
import pytest

from rollbook.operators.graphs import connected_components, follow_to_roots
from rollbook.sources.scratch import materialize, get_scratch_root
from tests.support.results import get_physical_plan, collect_tuples
from tests.support.runs import session_with


def make_edges_df(spark, edges):
    return spark.createDataFrame(pa.table(list(zip(*edges)), names=["a", "b"]))


def expected_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def list_materialized_paths(spark):
    return set(Path(urlsplit(get_scratch_root(spark)).path).glob("rollbook-step-*"))


def test_connected_components_match_set_union_reference(cluster, monkeypatch):
    monkeypatch.setattr("rollbook.operators.graphs._STORED_BYTES_PER_MERGE", 1)
    paths_before = list_materialized_paths(cluster)
    rng = random.Random(0)
    nodes = [f"n{i}" for i in rng.sample(range(900), 900)]
    chain_edges = list(zip(nodes[:300], nodes[1:300]))
    star_edges = [(nodes[300], node) for node in nodes[300:600]]
    random_edges = [tuple(rng.choices(nodes[600:], k=2)) for _ in range(200)]
    edges = chain_edges + star_edges + random_edges + chain_edges[:10]
    assert collect_tuples(
        connected_components(make_edges_df(cluster, edges))
    ) == expected_components(edges)
    assert len(list_materialized_paths(cluster) - paths_before) == 1


def test_resolves_root_and_hop_count_for_every_node(spark):
    parents = [(node, node - 1) for node in range(1, 12)] + [(101, 100), (102, 100)]
    expected = [(node, 0, node) for node in range(1, 12)] + [
        (101, 100, 1),
        (102, 100, 1),
    ]
    assert collect_tuples(follow_to_roots(make_edges_df(spark, parents))) == expected


@pytest.mark.parametrize("find_roots", [connected_components, follow_to_roots])
def test_iterations_avoid_broadcast_joins_even_for_small_graphs(
    spark, monkeypatch, find_roots
):
    session = session_with(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    plans = []

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr("rollbook.operators.graphs.materialize", materialize_spy)
    monkeypatch.setattr("rollbook.operators.graphs._STORED_BYTES_PER_MERGE", 1)
    roots_df = find_roots(
        make_edges_df(session, [(node, node - 1) for node in range(1, 20)])
    )
    assert collect_tuples(roots_df, "node", "root") == [
        (node, 0) for node in range(1, 20)
    ]
    assert any("Join" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)
