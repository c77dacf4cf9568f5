"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm import near_duplicates
from rollbook.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicates,
)
from rollbook.llm.shingles import shingle_sets, compute_signatures
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    long_text,
    generate_text,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support.results import collect_tuples


def expected_duplicate_rows(texts_by_id, shingle_size, threshold_pct=80):
    """Compute the expected rows from exact Jaccard similarity over all document pairs."""
    shingles = {}
    for doc_id, text in texts_by_id.items():
        words = split_on_whitespace(text, lower=True)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    components = {doc_id: doc_id for doc_id in shingles}
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        overlap = len(left & right)
        is_match = overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        )
        if is_match and components[a] != components[b]:
            low, high = sorted([components[a], components[b]])
            components = {
                doc_id: low if root == high else root
                for doc_id, root in components.items()
            }
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles[doc_id]),
            "component_id": root,
            "kept": root == doc_id,
        }
        for doc_id, root in sorted(components.items())
    ]


def apply_random_edits(text, num_edits, rng):
    words = split_on_whitespace(text)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(3)] = [f"new{rng.randrange(3)}"]
    return " ".join(words)


def test_half_key_collision_rate_follows_jaccard_similarity():
    texts = [
        " ".join(f"{pair}w{n}" for n in range(start, start + 90))
        for pair in range(600)
        for start in (0, 10)
    ]
    half_keys = np.array(
        compute_signatures(shingle_sets(pa.array(texts), 1), 22, 3)["half_keys"]
    )
    collisions = (half_keys[::2] == half_keys[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(22 * 0.8**3, rel=0.03)
    assert collisions.var() == pytest.approx(22 * 0.8**3 * (1 - 0.8**3), rel=0.2)
    assert Similarity().miss_chance(0.8) < 4e-6


@pytest.mark.parametrize("session, small_bucket", [("spark", 16), ("cluster", 2)])
def test_groups_near_threshold_match_brute_force(request, session, small_bucket):
    rng = random.Random(small_bucket)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two words",
        long_text(),
        long_text() + " more",
    ]
    texts += [
        apply_random_edits(generate_text(seed % 3, 100), rng.randrange(1, 5), rng)
        for seed in range(240)
    ]
    texts += [
        apply_random_edits(generate_text(10 + seed % 30, 60), rng.randrange(3), rng)
        for seed in range(120)
    ]
    texts += [
        f"{generate_text(5, 100)} {generate_text(100 + seed, rng.randrange(10, 30))}"
        for seed in range(60)
    ]
    for _ in range(30):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    rng.shuffle(texts)
    docs = with_conflicting_columns(
        documents(request.getfixturevalue(session), texts), "digest", "kept", "group"
    )
    result_df = find_near_duplicates(docs, Similarity(4, small_bucket=small_bucket))
    assert collect_sorted(result_df) == expected_duplicate_rows(
        dict(enumerate(texts)), 4
    )


def test_heavy_duplication_and_boilerplate_produce_few_candidate_pairs(
    spark, monkeypatch
):
    candidate_counts = []
    original_confirmed = near_duplicates._confirmed

    def spy_confirmed(candidates, *args):
        candidate_counts.append(candidates.distinct().count())
        return original_confirmed(candidates, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", spy_confirmed)
    texts = [generate_text(0)] * 500 + [
        f"{generate_text(1)} copy{i}" for i in range(500)
    ]
    texts += [f"{generate_text(2)} {generate_text(10 + i, 40)}" for i in range(500)]
    rows = collect_sorted(find_near_duplicates(documents(spark, texts)))
    assert [row["component_id"] for row in rows] == [
        *[0] * 500,
        *[500] * 500,
        *range(1000, 1500),
    ]
    assert sum(candidate_counts) < 10 * len(texts)


def test_near_duplicate_pair_shares_exactly_one_bucket(spark, monkeypatch):
    def spy_bucket_members(sets_df):
        members_df = original_bucket_members(sets_df)
        memberships.extend(collect_tuples(members_df, "doc_id", "size"))
        return members_df

    memberships = []
    original_bucket_members = near_duplicates._bucket_members
    monkeypatch.setattr(near_duplicates, "_bucket_members", spy_bucket_members)
    originals = [" ".join(f"{pair}w{n}" for n in range(100)) for pair in range(20)]
    texts = [f"{text} {suffix}" for text in originals for suffix in ("yes", "no")]
    rows = collect_sorted(find_near_duplicates(documents(spark, texts)))
    assert [row["component_id"] for row in rows] == [n - n % 2 for n in range(40)]
    assert memberships == [(n, 2) for n in range(40)]


def test_duplicate_ids_merge_components_and_null_ids_are_ungrouped(cluster):
    rows = [(n // 2, f"{generate_text(n // 2)} end{n}") for n in range(6)]
    rows += [
        (3, generate_text(2)),
        (3, generate_text(2)),
        (3, generate_text(3)),
        (4, f"{generate_text(3)} more"),
    ]
    rows += [(None, generate_text(0)), (5, None), (6, ""), (7, "")]
    ids, texts = map(list, zip(*rows))
    result_df = find_near_duplicates(documents(cluster, texts, doc_id=ids))
    expected = [(n, 2 if n in (3, 4) else n) for n in ids if n is not None]
    assert collect_tuples(result_df, "doc_id", "component_id") == [
        (None, None),
        *expected,
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    exactly_80_percent = ["a b c d e f g h", "a b c d e f g h i"]
    texts = [
        *[generate_text(0)] * 3,
        *exactly_80_percent,
        generate_text(1),
        generate_text(2),
        generate_text(2),
        "",
        "",
        generate_text(0),
    ]
    docs = documents(spark, texts, doc_id=[0, 0, 1, 2, 3, 4, 4, 5, 6, 7, None])
    docs = with_conflicting_columns(docs, "kept", "count", "row")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row["doc_id"] for row in collect_sorted(deduplicated_df)] == [
        0,
        2,
        4,
        6,
        7,
        None,
    ]
