"""Train a classifier on labelled pairs to detect duplicate profiles."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import parse_date
from rollbook.functions.fields import normalize_text
from rollbook.operators.joins import lookup, prefilter_by_keys, sample_for_skew
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import read_table

_HOLDOUT_MODULUS = 5
_FUZZY_MATCH_FIELDS = ("name", "first_name", "last_name", "handle", "born")
_EXACT_MATCH_FIELDS = ("born", "handle", "gender", "nationality", "email_domaine")


def build_pair_features(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add symmetric similarity ``features`` to each pair, dropping pairs with a missing profile."""
    profiles = prefilter_by_keys(
        profiles, pairs.select(F.explode(F.array("id_a", "id_b")).alias("id"))
    )
    attributes = materialize(
        profiles.select("id", _comparison_fields().alias("traits"))
    )
    skew_sample = sample_for_skew(pairs)
    for side in ("a", "b"):
        side_attributes = attributes.toDF(f"id_{side}", side)
        pairs = lookup(pairs, side_attributes, [f"id_{side}"], "inner", skew_sample)
    a, b = F.col("a"), F.col("b")
    features = [
        _levenshtein_similarity(a[name], b[name]) for name in _FUZZY_MATCH_FIELDS
    ]
    features += [(a[name] == b[name]).cast("double") for name in _EXACT_MATCH_FIELDS]
    features.append((F.abs(a["age"] - b["age"]) <= 3).cast("double"))
    # Impute nulls with a neutral 0.5, which indicates neither a match nor a mismatch.
    imputed_features = [F.coalesce(feature, F.lit(0.5)) for feature in features]
    return pairs.withColumn("features", F.array(*imputed_features)).drop("a", "b")


def score_pairs(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Predict the match probability of unlabelled (``open``) and held-out (``test``) pairs."""
    is_held_out = F.col("pair_id") % _HOLDOUT_MODULUS == 0
    label = F.col("same_person").cast("double").alias("label")
    split = F.when(label.isNull(), "open").when(is_held_out, "test").otherwise("train")
    dataset = build_pair_features(pairs, profiles).select(
        "pair_id", split.alias("role"), label, "features"
    )
    dataset = materialize(dataset).withColumn(
        "features", array_to_vector(F.col("features"))
    )
    training_set = dataset.filter(F.col("role") == "train")
    scoring_set = dataset.filter(F.col("role") != "train")

    positive_rate = training_set.agg(F.avg("label")).first()[0] or 0.0
    if 0 < positive_rate < 1:
        model = LogisticRegression(regParam=0.003, maxIter=30, tol=1e-4).fit(
            training_set
        )
        match_probability = vector_to_array(F.col("probability"))[1]
        scored = model.transform(scoring_set).withColumn("score", match_probability)
    else:
        scored = scoring_set.withColumn("score", F.lit(positive_rate))
    return scored.select(
        "pair_id", "role", "score", (F.col("score") >= 0.5).alias("predicted")
    )


def score_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled pairs of stored profiles and score the unlabelled pairs.

    Reads ``reviewed_pairs`` and ``stored_profiles``. Labelled pairs whose ``pair_id`` is a multiple
    of five are held out and also scored, for model evaluation. Pairs with a ``score`` of at least
    0.5 are ``predicted`` to be duplicates.
    """
    pairs = read_table(spark, data_dir, "reviewed_pairs")
    return score_pairs(pairs, read_table(spark, data_dir, "stored_profiles"))


def _comparison_fields() -> Column:
    """Build a struct of normalized profile fields for comparison.

    Trailing digits are stripped from usernames because users often change only those.
    """
    name = F.nullif(normalize_text("fullname"), F.lit(""))
    return F.struct(
        name.alias("name"),
        F.substring_index(name, " ", 1).alias("first_name"),
        F.substring_index(name, " ", -1).alias("last_name"),
        F.rtrim(normalize_text("username"), F.lit("0123456789")).alias("handle"),
        parse_date("birthday").cast("string").alias("born"),
        *(
            normalize_text(column).alias(column)
            for column in ("gender", "nationality", "email_domaine")
        ),
        F.col("age").cast("long").alias("age"),
    )


def _levenshtein_similarity(a: Column, b: Column) -> Column:
    return 1 - F.levenshtein(a, b) / F.greatest(F.length(a), F.length(b), F.lit(1))
