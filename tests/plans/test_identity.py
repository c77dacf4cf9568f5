"""Tests for fuzzy name matching and domain typo resolution against a brute-force reference."""

from collections import Counter
from itertools import combinations

from rollbook.plans.identity import history, merging, spelling
from tests.support import by_hand
from tests.support.results import assert_same_rows, row_multiset, run_reference_sql
from tests.support.rows import create_df, uuid
from tests.support.runs import parametrize_job_runs


def normalize_text(text):
    return (text or "").strip(" ").lower()


@parametrize_job_runs(spelling.similar_name_pairs)
def test_each_similar_name_pair_is_found_once(run):
    profiles = [
        row
        | {
            "born": by_hand.day(row["birthday"]),
            "name": normalize_text(row["fullname"]),
        }
        for row in sorted(run.given("stored_profiles"), key=lambda row: row["id"])
    ]
    named_profiles = [row for row in profiles if row["name"]]
    valid_profiles = [
        row for row in named_profiles if None not in (row["born"], row["nationality"])
    ]
    expected = {
        (a["id"], b["id"], a["born"], distance): 1
        for block in by_hand.group_rows(valid_profiles, "born", "nationality").values()
        for a, b in combinations(block, 2)
        if (distance := by_hand.edit_distance(a["name"], b["name"])) <= 2
    }
    assert row_multiset(run.rows, "id_a", "id_b", "birth_date", "distance") == expected


def test_identical_names_in_a_skewed_block_are_all_paired(cluster):
    profile = {"fullname": "Test User", "birthday": "1900-01-01", "nationality": "CH"}
    profiles_df = create_df(
        cluster, "stored_profiles", [profile | {"id": uuid(n)} for n in range(250)]
    )
    pairs = row_multiset(
        spelling.find_similar_names(profiles_df).toArrow().to_pylist(), "id_a", "id_b"
    )
    assert pairs == dict.fromkeys(combinations(map(uuid, range(250)), 2), 1)


@parametrize_job_runs(spelling.domain_typo_roots)
def test_typos_resolve_to_their_root_domain(run):
    domains = (
        normalize_text(row["email_domaine"]) for row in run.given("analytics_docs")
    )
    counts = Counter(filter(None, domains))
    ranked_domains = sorted(counts, key=lambda domain: (-counts[domain], domain))
    paths, totals = {}, Counter()
    for domain in ranked_domains:
        more_frequent = (
            other for other in ranked_domains if counts[other] > counts[domain]
        )
        candidates = (
            other
            for other in more_frequent
            if by_hand.edit_distance(domain, other) == 1
        )
        parent = next(candidates, None)
        root, hops = paths[parent] if parent else (domain, -1)
        paths[domain] = root, hops + 1
        totals[root] += counts[domain]
    expected = {
        (domain, counts[domain], root, hops, totals[root]): 1
        for domain, (root, hops) in paths.items()
    }
    columns = ["email_domaine", "documents", "root_domain", "hops", "root_documents"]
    assert row_multiset(run.rows, *columns) == expected


def test_history_is_independent_of_partition_boundaries(cluster, odd_dir, tmp_path):
    cluster.conf.set("spark.sql.shuffle.partitions", "31")
    job = history.profile_version_history
    assert_same_rows(job(cluster, odd_dir, tmp_path), run_reference_sql(job, odd_dir))


@parametrize_job_runs(merging.merge_confirmed_duplicates)
def test_every_stored_id_is_retained_or_mapped_to_a_surviving_id(run):
    surviving = run.written("stored_profiles.parquet")
    retired = run.written("retired_ids.parquet")
    assert row_multiset(surviving, "id") + row_multiset(
        retired, "retired_id"
    ) == row_multiset(run.given("stored_profiles"), "id")
    assert row_multiset(surviving, "id") + row_multiset(retired, "surviving_id") == {
        (row["id"],): row["accounts"] for row in run.rows
    }
