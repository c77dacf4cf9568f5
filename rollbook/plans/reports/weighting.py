"""Raking weights that calibrate the per-message collection to the stored user profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.fields import age_band
from rollbook.sources.tables import read_table

_MARGIN_COLUMNS = ["nationality", "gender", "age_band"]


def compute_raking_weights(
    documents: DataFrame, profiles: DataFrame, sweeps: int = 10
) -> DataFrame:
    """Compute the per-document ``weight`` for each nationality, gender and age band cell.

    Runs ``sweeps`` iterations of iterative proportional fitting. Each iteration fits the three
    margins in turn, scaling weights so that each category's weighted document count matches its
    profile count. Categories with no profiles are not adjusted. Both tables are scanned once; the
    iterations operate only on the aggregated cells.
    """
    combined = _select_margin_columns(documents, is_profile=False).unionByName(
        _select_margin_columns(profiles, is_profile=True)
    )
    cells = combined.groupBy(*_MARGIN_COLUMNS).agg(
        F.count_if(~F.col("is_profile")).alias("documents"),
        F.count_if("is_profile").alias("profiles"),
        F.lit(1.0).alias("weight"),
    )
    # The cell count does not grow with the input, so use one partition to avoid further shuffles.
    cells = cells.repartition(1)
    for margin in _MARGIN_COLUMNS * sweeps:
        cells = _fit_margin(cells, margin)
    return cells.filter(F.col("documents") > 0).drop("profiles")


def rake_document_weights(
    spark: SparkSession, data_dir: str, sweeps: int = 10
) -> DataFrame:
    """Weight documents to approximate the profiles' nationality, gender and age marginal totals.

    Reads ``analytics_docs`` and ``stored_profiles``, excluding rows where any of the three is null.
    Returns one row per nationality, gender and ten-year age band, with its ``documents`` count and
    the per-document ``weight``.
    """
    documents = read_table(spark, data_dir, "analytics_docs")
    return compute_raking_weights(
        documents, read_table(spark, data_dir, "stored_profiles"), sweeps
    )


def _select_margin_columns(df: DataFrame, is_profile: bool) -> DataFrame:
    band = age_band(F.col("age")).alias("age_band")
    valid_df = df.select("nationality", "gender", band).dropna()
    return valid_df.withColumn("is_profile", F.lit(is_profile))


def _fit_margin(cells: DataFrame, margin: str) -> DataFrame:
    totals = {"target": F.sum("profiles"), "current": F.expr("sum(documents * weight)")}
    margin_window = Window.partitionBy(margin)
    cells_with_totals = cells.withColumns(
        {name: total.over(margin_window) for name, total in totals.items()}
    )
    weight_expr = (
        "if(target > 0 AND current > 0, weight * target / current, weight) AS weight"
    )
    return cells_with_totals.selectExpr(
        *_MARGIN_COLUMNS, "documents", "profiles", weight_expr
    )
