"""Tests for the ML jobs, evaluated on held-out data."""

from collections import Counter
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from rollbook.plans.models import anomalies, duplicates, nationality, segments, volume
from rollbook.settings import SAMPLE_SETTINGS
from tests.support import by_hand
from tests.support.results import row_multiset, collect_tuples
from tests.support.rows import (
    envelope,
    create_df,
    make_message,
    profile,
    create_messages_df,
    uuid,
)
from tests.support.runs import parametrize_job_runs

FORECAST_START = datetime(2024, 1, 24, tzinfo=timezone.utc)
FORECAST_DAYS = [FORECAST_START.date() + timedelta(offset) for offset in (-23, 0, 7)]


def hour_range(start, end):
    return [FORECAST_START + timedelta(hours=offset) for offset in range(start, end)]


def messages_per_hour(run):
    timestamps = (row["msg_time"] for row in run.given("profile_messages"))
    return Counter(ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps)


@parametrize_job_runs(nationality.predict_missing_nationality)
def test_predicts_known_nationality_for_unlabelled_and_held_out_profiles(run):
    expected, training_labels = {}, set()
    for row in run.given("stored_profiles"):
        label = (row["nationality"] or "").strip(" ").upper() or None
        if label is None or row["id"].endswith(("0", "1", "2")):
            expected[row["id"], "test" if label else "fill", label] = 1
        else:
            training_labels.add(label)
    assert row_multiset(run.rows, "id", "role", "label") == expected
    assert all(
        row["predicted"] in training_labels and 0 <= row["confidence"] <= 1
        for row in run.rows
    )


@parametrize_job_runs(nationality.predict_missing_nationality, on=["sample", "large"])
def test_nationality_held_out_accuracy_is_at_least_75_percent(run):
    held_out = by_hand.group_rows(run.rows, "role")["test"]
    assert np.mean([row["predicted"] == row["label"] for row in held_out]) >= 0.75


@parametrize_job_runs(nationality.predict_missing_nationality, on=["sample"])
def test_held_out_labels_do_not_leak_into_nationality_predictions(spark, run):
    held_out_ids = {row["id"] for row in run.rows if row["role"] == "test"}
    profiles = run.given("stored_profiles")
    relabelled = [
        row | {"nationality": "ZZ"} if row["id"] in held_out_ids else row
        for row in profiles
    ]
    predictions_df = nationality.predict_nationalities(
        create_df(spark, "stored_profiles", relabelled)
    )
    assert collect_tuples(predictions_df, "id", "predicted") == sorted(
        row_multiset(run.rows, "id", "predicted")
    )


@pytest.mark.parametrize(
    ("known", "answer"), [([], (None, None)), (["FR"], ("FR", 1.0))]
)
def test_nationality_prediction_handles_zero_or_one_training_row(spark, known, answer):
    training_rows = [{"id": uuid(5), "nationality": label} for label in known]
    profiles_df = create_df(
        spark, "stored_profiles", [{"id": uuid(1), "nationality": "CH"}, *training_rows]
    )
    assert collect_tuples(nationality.predict_nationalities(profiles_df)) == [
        (uuid(1), "test", "CH", *answer)
    ]


@parametrize_job_runs(duplicates.score_duplicate_pairs)
def test_scores_unlabelled_and_held_out_pairs_of_stored_profiles(run):
    stored_ids = {row["id"] for row in run.given("stored_profiles")}
    expected = {
        (pair["pair_id"], "open" if pair["same_person"] is None else "test"): 1
        for pair in run.given("reviewed_pairs")
        if {pair["id_a"], pair["id_b"]} <= stored_ids
        and (pair["same_person"] is None or pair["pair_id"] % 5 == 0)
    }
    assert row_multiset(run.rows, "pair_id", "role") == expected
    assert all(0 <= row["score"] <= 1 for row in run.rows)
    assert all(row["predicted"] == (row["score"] >= 0.5) for row in run.rows)


@parametrize_job_runs(duplicates.score_duplicate_pairs, on=["sample", "large"])
def test_duplicate_detection_meets_f1_threshold_on_held_out_pairs(run):
    labels = {
        pair["pair_id"]: pair["same_person"] for pair in run.given("reviewed_pairs")
    }
    held_out = by_hand.group_rows(run.rows, "role")["test"]
    confusion = Counter((labels[row["pair_id"]], row["predicted"]) for row in held_out)
    true_positives = confusion[True, True]
    errors = confusion[True, False] + confusion[False, True]
    assert 2 * true_positives / (2 * true_positives + errors) >= (
        0.85 if len(labels) > 1000 else 0.65
    )


@parametrize_job_runs(duplicates.score_duplicate_pairs, on=["sample"])
def test_pair_scores_ignore_id_order_and_held_out_labels(spark, run):
    held_out_ids = {row["pair_id"] for row in run.rows if row["role"] == "test"}
    pairs = run.given("reviewed_pairs")
    for pair in pairs:
        pair["id_a"], pair["id_b"] = pair["id_b"], pair["id_a"]
        if pair["pair_id"] in held_out_ids:
            pair["same_person"] = not pair["same_person"]
    profiles_df = create_df(spark, "stored_profiles", run.given("stored_profiles"))
    rescored_df = duplicates.score_pairs(
        create_df(spark, "reviewed_pairs", pairs), profiles_df
    )
    expected = {row["pair_id"]: row["score"] for row in run.rows}
    assert dict(collect_tuples(rescored_df, "pair_id", "score")) == pytest.approx(
        expected
    )


@parametrize_job_runs(segments.demographic_segments)
def test_assigns_segment_to_every_valid_document(run):
    expected = {
        (row["object_id"], row["age"], (by_hand.TODAY - registration_date).days): 1
        for row in run.given("analytics_docs")
        if 18 <= (row["age"] or 0) <= 110
        and (registration_date := by_hand.day(row["inscription"]))
    }
    assert row_multiset(run.rows, "object_id", "age", "tenure_days") == expected
    feature_columns = ("age", "tenure_days")
    assert len(row_multiset(run.rows, *feature_columns, "segment")) == len(
        row_multiset(run.rows, *feature_columns)
    )


@parametrize_job_runs(segments.demographic_segments, on=["sample", "odd"])
def test_segments_form_five_compact_clusters_ordered_by_age(run):
    points = np.column_stack([run.result["age"], run.result["tenure_days"]])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = run.result["segment"].to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    assert (np.diff(centroids[:, 0]) >= 0).all()
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.3 * (points**2).sum()
    )


@pytest.mark.parametrize("ages", [[30], [30, 31], [20, 21, 22, 23, 110]])
def test_assigns_one_segment_per_point_for_up_to_five_distinct_points(spark, ages):
    documents = [
        {"object_id": str(i), "age": age, "inscription": "2020-01-01"}
        for i, age in enumerate(ages + ages[:1] * 100)
    ]
    segments_df = segments.assign_segments(
        create_df(spark, "analytics_docs", documents), by_hand.TODAY
    )
    assert set(collect_tuples(segments_df, "segment", "age")) == set(enumerate(ages))


@parametrize_job_runs(volume.forecast_hourly_volume)
def test_forecast_covers_every_hour_of_the_week(run):
    counts = messages_per_hour(run)
    expected = {(hour, counts[hour]): 1 for hour in hour_range(0, 168)}
    assert row_multiset(run.rows, "hour_start", "actual") == expected
    assert all(0 <= row["forecast"] < np.inf for row in run.rows)


@parametrize_job_runs(volume.forecast_hourly_volume, on=["sample", "large"])
def test_forecast_outperforms_historical_mean_baseline(run):
    counts = messages_per_hour(run)
    baseline = np.mean([counts[hour] for hour in hour_range(-23 * 24, 0)])
    actual, forecast = (
        run.result[column].to_numpy() for column in ("actual", "forecast")
    )
    assert np.abs(forecast - actual).mean() <= 0.7 * np.abs(baseline - actual).mean()


@parametrize_job_runs(volume.forecast_hourly_volume, on=["sample"])
def test_forecast_period_does_not_leak_into_training(spark, run):
    history = [
        row for row in run.given("profile_messages") if row["msg_time"] < FORECAST_START
    ]
    forecast_df = volume.forecast_volume(
        create_df(spark, "profile_messages", history), *FORECAST_DAYS
    )
    expected = {row["hour_start"]: row["forecast"] for row in run.rows}
    assert dict(collect_tuples(forecast_df, "hour_start", "forecast")) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("hours_apart", [1, 24])
def test_steady_feed_forecast_is_robust_to_single_spike(spark, hours_apart):
    history_hours = hour_range(-23 * 24, 0)
    messages = [
        make_message(None, 0, hour)
        for hour in history_hours[::hours_apart] + [history_hours[240]] * 5000
    ]
    forecast_df = volume.forecast_volume(
        create_df(spark, "profile_messages", messages), *FORECAST_DAYS
    )
    total = sum(value for (value,) in collect_tuples(forecast_df, "forecast"))
    assert total == pytest.approx(168 / hours_apart, rel=0.1)


@parametrize_job_runs(anomalies.flag_unusual_profiles)
def test_ranks_all_accounts_by_descending_anomaly_score(run):
    counts = Counter(
        row["id"] for row in by_hand.identified_records(run.given("profile_messages"))
    )
    assert {row["id"]: row["messages"] for row in run.rows} == counts
    ranked = sorted(run.rows, key=lambda row: (-row["score"], row["id"]))
    assert [row["position"] for row in ranked] == list(range(1, len(counts) + 1))


@parametrize_job_runs(anomalies.flag_unusual_profiles, on=["sample"])
def test_highest_volume_account_ranks_in_top_three(run):
    busiest_account = max(run.rows, key=lambda row: row["messages"])
    assert busiest_account["position"] <= 3
    assert "message_count" in busiest_account["reasons"]


def test_corrupted_account_ranks_first_with_expected_reasons(spark):
    # The oversized name is synthetic test data.
    corrupted = profile(999, name__first="x" * 3000, dob__date="1900-01-01")
    messages_df = create_messages_df(
        spark, *map(envelope, [*map(profile, range(100)), corrupted])
    )
    ranked_df = anomalies.rank_anomalies(
        anomalies.build_account_features(messages_df, SAMPLE_SETTINGS)
    )
    (_, top_id, reasons), *other_rows = collect_tuples(
        ranked_df, "position", "id", "reasons"
    )
    assert top_id == uuid(999) and {"name_length", "age"} <= set(reasons)
    assert not any(reasons for *_, reasons in other_rows)


def test_nationality_prediction_handles_high_cardinality_labels(spark):
    rows = [
        {
            "id": uuid(10 * label + digit),
            "nationality": f"N{label}",
            "email_domaine": f"d{label}.example",
        }
        for label in range(400)
        for digit in (0, 5, 6)
    ]
    predictions = collect_tuples(
        nationality.predict_nationalities(create_df(spark, "stored_profiles", rows)),
        "label",
        "predicted",
    )
    assert len(predictions) == 400 and all(
        label == predicted for label, predicted in predictions
    )


def test_forecast_handles_sparse_history(spark):
    messages = [
        make_message(None, offset, hour)
        for offset, hour in enumerate(hour_range(-500, 0)[::120])
    ]
    forecast_df = volume.forecast_volume(
        create_df(spark, "profile_messages", messages), *FORECAST_DAYS
    )
    assert 0 < sum(row.forecast for row in forecast_df.collect()) < 20
