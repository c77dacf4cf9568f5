"""Tests for report output and for reports that cannot be expressed in SQL."""

from collections import Counter

import pytest

from rollbook.plans.reports import audience, dashboard, incremental, weighting
from rollbook.settings import SAMPLE_SETTINGS
from tests.support.results import assert_same_rows, get_physical_plan, collect_tuples
from tests.support.rows import (
    append_parquet_file,
    make_timestamp,
    envelope,
    create_df,
    make_message,
    profile,
)
from tests.support.runs import run_job, parametrize_job_runs


@parametrize_job_runs(
    dashboard.refresh_dashboard, audience.export_gender_segments, on=["odd"]
)
def test_rerun_overwrites_previous_output(spark, run, tmp_path):
    stale_rows = [
        {
            "object_id": "0",
            "gender": "male",
            "nationality": "XX",
            "email_domaine": "old",
        }
    ]
    append_parquet_file(tmp_path / "earlier", "analytics_docs", stale_rows)
    run_job(spark, run.job, tmp_path / "earlier", tmp_path / "output")
    assert_same_rows(
        run_job(spark, run.job, run.data_dir, tmp_path / "output").result, run.result
    )


@parametrize_job_runs(dashboard.refresh_dashboard, on=["sample", "odd"])
def test_dashboard_tables_are_in_chart_order(run):
    groups = [
        (r["nationality"], r["gender"])
        for r in run.written("nationality_gender.parquet")
    ]
    domains = [
        (-r["count"], r["email_domaine"]) for r in run.written("email_domain.parquet")
    ]
    assert groups == sorted(groups) and domains == sorted(domains)
    assert [r["gender"] for r in run.written("average_age.parquet")] == [
        "All",
        "Male",
        "Female",
    ]


def test_age_summary_scans_two_columns_once(spark, sample_dir):
    plan = get_physical_plan(dashboard.average_age_summary(spark, sample_dir))
    assert plan.count("ReadSchema") == 1
    assert "ReadSchema: struct<age:int,gender:string>" in plan


def test_segment_export_partitions_by_given_column_and_values(spark, odd_dir, tmp_path):
    audience.export_gender_segments(
        spark, odd_dir, tmp_path, "nationality", ["CH", "FR"]
    )
    partition_dirs = {path.name for path in tmp_path.glob("segments.parquet/*=*")}
    assert partition_dirs == {"nationality=CH", "nationality=FR"}


def test_daily_totals_do_not_double_count_redelivered_days(spark, tmp_path):
    def make_increment(*days):
        messages = [
            make_message(envelope(profile()), day, make_timestamp(days=day))
            for day in days
        ]
        return create_df(spark, "profile_messages", messages)

    existing_rows = [
        {"nationality": "CH", "gender": "female", "age": age} for age in (21, None)
    ]
    incremental.save_collection_totals(
        create_df(spark, "analytics_docs", existing_rows), tmp_path
    )
    for increment_df in (
        make_increment(0, 1),
        make_increment(0, 1),
        make_increment(1, 2),
    ):
        totals_df = incremental.merge_daily_totals(
            increment_df, tmp_path, SAMPLE_SETTINGS
        )
    assert collect_tuples(incremental.build_report_from_totals(totals_df)) == [
        ("CH", "female", 5, 3, 35)
    ]


def count_by_cell(rows):
    traits = ((row["nationality"], row["gender"], row["age"]) for row in rows)
    return Counter(
        (nat, gender, age // 10 * 10) for nat, gender, age in filter(is_whole, traits)
    )


def is_whole(traits):
    return None not in traits


def fitted_weights(document_counts, profile_counts, sweeps):
    weights = dict.fromkeys(document_counts, 1.0)
    for margin in [0, 1, 2] * sweeps:
        target_totals = Counter()
        weighted_totals = Counter()
        for cell, count in profile_counts.items():
            target_totals[cell[margin]] += count
        for cell, count in document_counts.items():
            weighted_totals[cell[margin]] += count * weights[cell]
        for cell in document_counts:
            weights[cell] *= (
                target_totals[cell[margin]] / weighted_totals[cell[margin]] or 1
            )
    return weights


@parametrize_job_runs(weighting.rake_document_weights)
def test_weights_match_reference_iterative_proportional_fitting(run):
    document_counts = count_by_cell(run.given("analytics_docs"))
    profile_counts = count_by_cell(run.given("stored_profiles"))
    rows_by_cell = {
        (row["nationality"], row["gender"], row["age_band"]): row for row in run.rows
    }
    assert {
        cell: row["documents"] for cell, row in rows_by_cell.items()
    } == document_counts
    weights = {cell: row["weight"] for cell, row in rows_by_cell.items()}
    assert weights == pytest.approx(
        fitted_weights(document_counts, profile_counts, sweeps=10), rel=1e-9
    )
