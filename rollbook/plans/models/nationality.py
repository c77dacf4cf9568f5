"""Impute missing nationalities, which the dashboard would otherwise exclude."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.fields import normalize_text
from rollbook.operators.joins import lookup
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import read_table

_HOLDOUT_SUFFIXES = ("0", "1", "2")

# Additive smoothing: each label gets this pseudocount for every feature in the feature space.
_SMOOTHING = 0.01
_FEATURE_SPACE_SIZE = 2**16

# Added to every profile, to count profiles per label and guarantee at least one candidate label.
_BIAS_FEATURE = "anyone:"


def extract_nationality_features(fullname: Column, domain: Column) -> Column:
    """Extract the first name, name suffixes, non-ASCII characters, email domain and its suffix."""
    name = normalize_text(fullname)
    domain = normalize_text(domain)
    features = {
        "first": F.substring_index(name, " ", 1),
        **{f"ending{length}": F.right(name, F.lit(length)) for length in (2, 3, 4)},
        "domain": domain,
        "zone": F.regexp_replace(domain, "^[^.]*", ""),
    }
    tokens = F.array(
        *(F.concat(F.lit(f"{kind}:"), value) for kind, value in features.items())
    )
    non_ascii_chars = F.regexp_extract_all(
        F.coalesce(name, F.lit("")), F.lit(r"[^\p{ASCII}]"), 0
    )
    return F.array_union(F.array_compact(tokens), non_ascii_chars)


def fit_nationality_model(training: DataFrame) -> DataFrame:
    """Fit a naive Bayes model of ``label`` given ``clues``, as a table of observed pairs.

    A label's log odds are its ``prior``, minus its ``cost`` per feature, plus the ``bonus`` of each
    feature observed with it. Unseen pairs need no row, so any number of labels is supported.
    """
    counts = materialize(
        training.select("label", _explode_features()).groupBy("clue", "label").count()
    )
    count = F.col("count")
    is_bias = F.col("clue") == _BIAS_FEATURE
    label_stats = counts.groupBy("label").agg(
        F.log(F.max(count)).alias("prior"),
        F.log((F.sum(count) - F.max(count)) / _SMOOTHING + _FEATURE_SPACE_SIZE).alias(
            "cost"
        ),
    )
    majority_class = counts.filter(is_bias).orderBy(count.desc(), "label").limit(1)
    # Decimal sums are order-independent, so identical features give identical predictions.
    weight = F.log1p(count / _SMOOTHING).cast("decimal(8, 6)").alias("bonus")
    feature_weights = (
        counts.filter(~is_bias).union(majority_class).select("clue", "label", weight)
    )
    return materialize(lookup(feature_weights, label_stats, ["label"], "inner"))


def classify(df: DataFrame, model: DataFrame) -> DataFrame:
    """Replace the ``clues`` feature column with the ``predicted`` label and its ``confidence``.

    Candidates are the labels observed with any of the row's features, plus the majority class.
    """
    keys = df.drop("clues").columns
    features = df.select(*keys, F.size("clues").alias("size"), _explode_features())
    matched = lookup(features, model.withColumnRenamed("label", "candidate"), ["clue"])
    weight_sum = F.sum(
        F.when(F.col("clue") != _BIAS_FEATURE, F.col("bonus")).otherwise(0)
    )
    log_odds = F.max(F.col("prior") - F.col("size") * F.col("cost")) + weight_sum
    scores = matched.groupBy(*keys, "candidate").agg(log_odds.alias("odds"))

    score_gap = F.max("odds").over(Window.partitionBy(*keys)) - F.col("odds")
    predicted = F.min(F.when(F.col("behind") == 0, F.col("candidate"))).alias(
        "predicted"
    )
    total_odds = F.sum(F.exp(-F.col("behind")).cast("decimal(13, 12)")).cast("double")
    confidence = (1 / total_odds).alias("confidence")
    return (
        scores.withColumn("behind", score_gap).groupBy(*keys).agg(predicted, confidence)
    )


def predict_nationalities(profiles: DataFrame) -> DataFrame:
    """Predict nationality for unlabelled profiles (``fill``) and the holdout set (``test``)."""
    label = F.nullif(F.upper(F.trim("nationality")), F.lit(""))
    is_holdout = F.right("id", F.lit(1)).isin(*_HOLDOUT_SUFFIXES)
    rows = profiles.select(
        "id",
        F.when(label.isNull(), "fill")
        .when(is_holdout, "test")
        .otherwise("train")
        .alias("role"),
        label.alias("label"),
        extract_nationality_features(F.col("fullname"), F.col("email_domaine")).alias(
            "clues"
        ),
    )
    training = rows.filter(F.col("role") == "train")
    to_score = rows.filter(F.col("role") != "train")
    return classify(to_score, fit_nationality_model(training))


def predict_missing_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on name and email domain, and predict missing nationalities.

    Reads ``stored_profiles``. Profiles whose id ends in 0, 1 or 2 form a holdout set, and their
    predictions are returned with the true ``label`` for model evaluation.
    """
    return predict_nationalities(read_table(spark, data_dir, "stored_profiles"))


def _explode_features() -> Column:
    return F.explode(F.array_append("clues", _BIAS_FEATURE)).alias("clue")
