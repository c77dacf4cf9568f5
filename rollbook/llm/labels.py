"""Document labels for training the filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.sources.scratch import materialize


def clean_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return a materialized table with one ``label``, 0 or 1, per ``doc_id``.

    Rows are deduplicated. Null ids, other label values and ids with conflicting labels are dropped.
    """
    df = labels.select("doc_id", F.col(label_col).try_cast("int").alias("label"))
    df = df.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    consistent_label = F.when(F.min("label") == F.max("label"), F.min("label"))
    return materialize(
        df.groupBy("doc_id").agg(consistent_label.alias("label")).dropna()
    )
