"""Tests for segment and deletion signatures against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from rollbook.operators import edit_distance as search_module
from rollbook.operators.edit_distance import find_similar_pairs
from tests.support.by_hand import edit_distance
from tests.support.results import count_shuffled_rows, collect_tuples

SEARCH_STRATEGIES = {
    "segments": {},
    "deletions": {"crowd_size": 1},
    "both": {"crowd_size": 1, "long_text": 4},
}


@pytest.mark.parametrize("max_edits", [1, 2])
@pytest.mark.parametrize("search", SEARCH_STRATEGIES)
def test_similar_pairs_match_brute_force(spark, search, max_edits):
    rng = random.Random(0)
    texts = sorted(
        {"".join(rng.choices("ab😀", k=rng.randint(1, 9))) for _ in range(250)}
    )
    expected = [
        (a, b, distance)
        for a, b in combinations(texts, 2)
        if (distance := edit_distance(a, b)) <= max_edits
    ]
    df = spark.createDataFrame(pa.table({"text": texts}))
    assert (
        collect_tuples(find_similar_pairs(df, max_edits, **SEARCH_STRATEGIES[search]))
        == expected
    )


@pytest.mark.parametrize("group_size", [3, 300])
def test_texts_in_small_groups_are_shuffled_once(spark, group_size):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=14)) for _ in range(900)
    ]
    texts[1] = texts[0] + "s"
    group_ids = [i // group_size for i in range(len(texts))]
    df = spark.createDataFrame(pa.table({"team": group_ids, "text": texts}))
    pairs_df = find_similar_pairs(df, 2, ["team"])
    assert len(texts) <= count_shuffled_rows(pairs_df, "text") < 1.1 * len(texts)
    assert collect_tuples(pairs_df) == [(0, texts[0], texts[1], 1)]


def test_ignores_nulls_and_duplicates_for_any_group_size(spark):
    rng = random.Random(0)
    pool = sorted(
        {"".join(rng.choices("ab😀", k=rng.randint(1, 7))) for _ in range(300)}
    )
    groups = {
        size: sorted(["", *rng.sample(pool, size)])
        for size in (0, 1, *range(27, 34), 90)
    }
    expected = [
        (group_id, a, b, distance)
        for group_id, texts in groups.items()
        for a, b in combinations(texts, 2)
        if (distance := edit_distance(a, b)) <= 2
    ]
    rows = [
        (group_id, text)
        for group_id, texts in groups.items()
        for text in (*texts, texts[-1], None)
    ]
    df = spark.createDataFrame(
        [*rows, (None, "a"), (None, "b")], "team int, text string"
    )
    assert collect_tuples(find_similar_pairs(df, 2, ["team"])) == expected


def test_repeated_character_texts_are_paired_across_the_length_threshold(spark):
    lengths = range(60, 70)
    df = spark.createDataFrame(pa.table({"text": ["x" * length for length in lengths]}))
    expected = [
        ("x" * a, "x" * b, b - a) for a, b in combinations(lengths, 2) if b - a <= 2
    ]
    assert collect_tuples(find_similar_pairs(df, max_edits=2, crowd_size=1)) == expected


def test_long_common_suffix_does_not_cause_candidate_explosion(spark, monkeypatch):
    def close_pairs_spy(shorter_df, longer_df, *args):
        candidate_counts.append(
            shorter_df.join(longer_df.select("signature"), "signature").count()
        )
        return original_close_pairs(shorter_df, longer_df, *args)

    candidate_counts = []
    original_close_pairs = search_module._close_pairs
    monkeypatch.setattr(search_module, "_close_pairs", close_pairs_spy)
    rng = random.Random(0)
    suffix = ".a-very-long-name-that-all-these-made-up-domains-have.in.common.example"
    texts = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=10)) + suffix
        for _ in range(4000)
    ]
    typos = [texts[0][1:], texts[1][:-1] + "!", texts[2].replace("long", "lung")]
    pairs_df = find_similar_pairs(
        spark.createDataFrame(pa.table({"text": texts + typos})), max_edits=1
    )
    assert collect_tuples(pairs_df) == sorted(
        (*sorted(pair), 1) for pair in zip(texts, typos)
    )
    assert sum(candidate_counts) < 100 * len(texts)
