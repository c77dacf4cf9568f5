"""Rank accounts by anomaly score, using profile and behavioral features.

The model is one histogram per feature, fitted on all accounts (Goldstein and Dengel,
"Histogram-based Outlier Score", 2012). It is unsupervised, and every score can be explained by its
contributing features.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import DAYS_PER_YEAR, parse_date
from rollbook.functions.fields import is_uuid
from rollbook.functions.literals import literal_array
from rollbook.operators.partitions import with_global_row_number
from rollbook.operators.profiles import read_profiles, filter_valid_ids
from rollbook.schemas import PROFILE_COLUMNS, VERSION_ORDER
from rollbook.settings import SAMPLE_SETTINGS, Settings
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import read_table

# Bin 0 is reserved for nulls. Every feature has this many bins, so the model size is fixed.
_NUM_BINS = 48

# Features binned on a log2 scale, so that extreme values stand out even among rare ones.
_NUMERIC_FEATURES = (
    "message_count",
    "message_rate",
    "supplied_age_error",
    "name_length",
    "address_length",
)

# Report a feature as a reason if its bin is at least this many times rarer than its modal bin.
_REASON_RARITY_THRESHOLD = 30

# Columns that rarely change for a real person.
_STABLE_COLUMNS = ("birthday", "fullname", "gender", "nationality")


def build_account_features(messages: DataFrame, settings: Settings) -> DataFrame:
    """Return each id with its number of ``messages`` and a ``traits`` struct of binned features."""
    columns = [*PROFILE_COLUMNS, "email", "supplied_age"]
    profiles = filter_valid_ids(read_profiles(messages, settings, columns))
    hours_active = (
        F.unix_seconds(F.max("msg_time")) - F.unix_seconds(F.min("msg_time"))
    ) / 3600
    behavior_features = {
        "message_count": F.count("*"),
        "message_rate": F.count("*") / (hours_active + 1),
        **{
            f"{name}_changed": ~F.min(name).eqNullSafe(F.max(name))
            for name in _STABLE_COLUMNS
        },
    }
    accounts = profiles.groupBy("id").agg(
        F.count("*").alias("messages"),
        F.max_by(_bin_features(_profile_features()), F.struct(*VERSION_ORDER)).alias(
            "looks"
        ),
        _bin_features(behavior_features).alias("conduct"),
    )
    return accounts.select(
        "id", "messages", F.struct("conduct.*", "looks.*").alias("traits")
    )


def rank_anomalies(accounts: DataFrame) -> DataFrame:
    """Rank accounts by descending ``score``, listing rare features in ``reasons``, rarest first."""
    accounts = materialize(accounts)
    rarity_scores = {
        feature: F.get(literal_array(bin_scores, "double"), f"traits.{feature}")
        for feature, bin_scores in _fit_rarity_scores(accounts).items()
    }
    # One defect, such as a missing birthday, raises several feature scores slightly. The L2 norm
    # keeps it from outweighing a single extreme feature.
    score = F.sqrt(sum(rarity**2 for rarity in rarity_scores.values()))
    ranked = with_global_row_number(
        accounts.withColumn("score", score), [F.desc("score"), F.asc("id")]
    )
    rare_features = [
        F.when(
            rarity >= math.log(_REASON_RARITY_THRESHOLD),
            F.struct(rarity, F.lit(feature).alias("trait")),
        )
        for feature, rarity in rarity_scores.items()
    ]
    reasons = F.sort_array(F.array_compact(F.array(*rare_features)), asc=False)["trait"]
    return ranked.select(
        "id", "messages", "score", reasons.alias("reasons"), "position"
    )


def flag_unusual_profiles(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Rank the topic's accounts so that likely test, fake or corrupted ones come first.

    Reads ``profile_messages`` without age filtering. Returns every id with its ``score``, its
    1-based ``position``, and its anomalous features as ``reasons``.
    """
    return rank_anomalies(
        build_account_features(
            read_table(spark, data_dir, "profile_messages"), settings
        )
    )


def _profile_features() -> dict[str, Column]:
    """Return the feature expressions for a single profile version."""
    age_at_registration = (
        F.datediff(parse_date("inscription"), parse_date("birthday")) / DAYS_PER_YEAR
    )
    return {
        "id_form": is_uuid(F.col("id")),
        "email_form": F.col("email").rlike(r"\A[^@\s]+@[^@\s]+\z"),
        "phone_form": F.col("phone").rlike("[1-9]"),
        "gender_form": F.col("gender").rlike(r"\A[a-z]+\z"),
        "nationality_form": F.col("nationality").rlike(r"\A[A-Z]{2}\z"),
        "age": F.col("age") / 10 + 1,
        "age_at_registration": age_at_registration / 10 + 1,
        "supplied_age_error": F.abs(F.col("supplied_age").cast("long") - F.col("age")),
        "name_length": F.length("fullname"),
        "address_length": F.length("fulladdress"),
    }


def _bin_features(features: dict[str, Column]) -> Column:
    lower_bound = F.lit(0)
    upper_bound = F.lit(_NUM_BINS - 2)

    def to_bin(name: str, value: Column) -> Column:
        clamped = F.greatest(value.cast("double"), lower_bound)
        bin_index = F.least(
            F.log2(clamped + 1) if name in _NUMERIC_FEATURES else clamped, upper_bound
        ).cast("int")
        return F.when(value.isNull(), 0).otherwise(bin_index + 1).alias(name)

    return F.struct(*(to_bin(name, value) for name, value in features.items()))


def _fit_rarity_scores(accounts: DataFrame) -> dict[str, list[float]]:
    """Compute each feature's per-bin rarity as log(modal bin count / bin count).

    Log-scale features get an extra log(2) for each bin above the mode.
    """
    feature_names = accounts.schema["traits"].dataType.names
    bins = accounts.select(F.posexplode(F.array("traits.*")).alias("trait", "bin"))
    counts = np.ones((len(feature_names), _NUM_BINS))
    for feature_index, bin_index, count in (
        bins.groupBy("trait", "bin").count().collect()
    ):
        counts[feature_index, bin_index] += count
    rarity_scores = np.log(counts.max(axis=1, keepdims=True) / counts)
    for feature_index in map(feature_names.index, _NUMERIC_FEATURES):
        offsets_from_mode = np.arange(_NUM_BINS) - counts[feature_index].argmax()
        rarity_scores[feature_index] += offsets_from_mode.clip(min=0) * math.log(2)
    return dict(zip(feature_names, rarity_scores.tolist()))
