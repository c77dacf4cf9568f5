"""Tests that approximate results stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rollbook.plans.estimates import prefilter, sampling, sketches
from tests.support import by_hand
from tests.support.results import row_multiset, collect_tuples
from tests.support.runs import parametrize_job_runs


def approx_user_count(rows):
    return pytest.approx(len({row["id"] for row in rows}), rel=0.05, abs=2)


def messages_per_id(run):
    return Counter(
        row["id"] for row in by_hand.identified_records(run.given("profile_messages"))
    )


@parametrize_job_runs(sketches.approx_people_per_nationality)
def test_approx_user_count_per_nationality(run):
    groups = by_hand.group_rows(
        by_hand.accepted_records(run.given("profile_messages")), "nationality"
    )
    actual = {
        row["nationality"]: (row["messages"], row["approx_people"]) for row in run.rows
    }
    assert actual == {
        key: (len(rows), approx_user_count(rows)) for key, rows in groups.items()
    }


@parametrize_job_runs(sketches.approx_rolling_weekly_people)
def test_approx_daily_weekly_and_cumulative_user_counts(run):
    accepted = by_hand.accepted_records(run.given("profile_messages"))
    daily_counts = Counter(row["msg_time"].date() for row in accepted)
    assert {row["msg_date"]: row["messages"] for row in run.rows} == daily_counts
    for row in run.rows:
        days_ago = [
            (row["msg_date"] - record["msg_time"].date()).days for record in accepted
        ]
        for column, window_days in {
            "people_day": 1,
            "people_week": 7,
            "people_total": math.inf,
        }.items():
            window_records = [
                record
                for record, days in zip(accepted, days_ago)
                if 0 <= days < window_days
            ]
            assert row[column] == approx_user_count(window_records)


@parametrize_job_runs(sketches.approx_tenure_quantiles)
def test_tenure_quantiles_are_within_rank_error_bound(run):
    dated_docs = [
        row for row in run.given("analytics_docs") if by_hand.day(row["inscription"])
    ]
    groups = by_hand.group_rows(dated_docs, "nationality")
    sizes = {key: len(rows) for key, rows in groups.items()}
    assert {row["nationality"]: row["documents"] for row in run.rows} == sizes
    for row in run.rows:
        registration_dates = (
            by_hand.day(document["inscription"])
            for document in groups[row["nationality"]]
        )
        tenures = sorted((by_hand.TODAY - day).days for day in registration_dates)
        for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            ranks = range(
                bisect_left(tenures, row[column]), bisect_right(tenures, row[column])
            )
            rank_error = min(abs(rank + 1 - quantile * len(tenures)) for rank in ranks)
            assert rank_error <= 0.005 * len(tenures) + 1


@parametrize_job_runs(sketches.approx_frequent_profile_ids)
def test_frequent_ids_include_all_heavy_hitters_and_no_rare_ids(run):
    counts = messages_per_id(run)
    error_bound = 0.001 * counts.total()
    estimates = {row["id"]: row["approx_messages"] for row in run.rows}
    assert {id_ for id_, count in counts.items() if count > 2 * error_bound} <= set(
        estimates
    )
    assert all(
        counts[id_] >= error_bound and abs(estimates[id_] - counts[id_]) <= error_bound
        for id_ in estimates
    )


def test_frequent_ids_stay_accurate_when_sketch_capacity_is_exceeded(spark):
    row_index = F.col("id")
    frequent_id = F.when(row_index % 3 == 0, "flood").when(row_index % 60 == 1, "heavy")
    df = spark.range(120_000).select(
        F.coalesce(frequent_id, row_index.cast("string")).alias("id")
    )
    estimates = dict(collect_tuples(sketches.find_frequent_ids(df, share=0.015)))
    assert estimates == pytest.approx({"flood": 40_000, "heavy": 2000}, abs=900)


@parametrize_job_runs(prefilter.known_id_prefilter)
def test_prefilter_has_no_false_negatives_and_few_false_positives(run):
    stored_ids = {row["id"] for row in run.given("stored_profiles")}
    assert {row["id"]: row["messages"] for row in run.rows} == messages_per_id(run)
    assert all(row["maybe_stored"] for row in run.rows if row["id"] in stored_ids)
    false_positive_flags = [
        row["maybe_stored"] for row in run.rows if row["id"] not in stored_ids
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 3
    assert len(run.written("stored_id_filter.parquet")) <= math.ceil(
        len(stored_ids) / 32
    )


@parametrize_job_runs(sampling.stratified_document_sample, on=["large", "odd", "empty"])
def test_samples_ten_percent_of_each_stratum_uniformly(run):
    documents = run.given("analytics_docs")
    columns = ["object_id", "nationality", "gender", "age", "email_domaine"]
    assert row_multiset(run.rows, *columns) <= row_multiset(documents, *columns)
    samples = by_hand.group_rows(run.rows, "nationality", "gender")
    for key, stratum in by_hand.group_rows(documents, "nationality", "gender").items():
        sample_size = math.ceil(len(stratum) / 10)
        assert [row["weight"] for row in samples[key]] == [
            len(stratum) / sample_size
        ] * sample_size
        if len(stratum) >= 2000:
            median_id = sorted(row["object_id"] for row in stratum)[len(stratum) // 2]
            assert (
                0.35
                <= sum(row["object_id"] < median_id for row in samples[key])
                / sample_size
                <= 0.65
            )


def test_sample_depends_on_seed_but_not_row_order(spark):
    df = spark.range(500).withColumn("group", F.col("id") % 3)

    def collect_sample(source_df, seed):
        return collect_tuples(
            sampling.stratified_sample(source_df, ["group"], "id", 10, seed)
        )

    baseline = collect_sample(df, seed=1)
    assert (
        collect_sample(df.repartition(3).sortWithinPartitions(F.desc("id")), seed=1)
        == baseline
    )
    assert collect_sample(df, seed=2) != baseline
