"""Helpers for comparing Spark results with expected results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from io import StringIO
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from rollbook.definitions import get_job_sql
from tests.support import by_hand

_SIGNIFICANT_DIGITS = 9


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    records = df.select(*columns or df.columns).toArrow().to_pylist()
    values = [tuple(row.values()) for row in records]
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def evaluate(
    spark: SparkSession, expression: Column, values: Iterable, dtype=pa.string()
) -> list:
    """Evaluate an expression over the ``value`` column for each input value, in order."""
    input_df = spark.createDataFrame(pa.table({"value": pa.array(list(values), dtype)}))
    return input_df.select(expression.alias("result")).toArrow()["result"].to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute ``df`` and count records written by shuffles whose child plan mentions ``column``."""

    def count_in_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        is_matching_exchange = (
            node.nodeName() == "Exchange" and column in node.child().toString()
        )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if is_matching_exchange
            else 0
        )
        return records_written + sum(
            count_in_subtree(node.children().apply(n))
            for n in range(node.children().size())
        )

    df.toArrow()
    return count_in_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


def row_multiset(rows: Iterable[dict], *columns: str) -> Counter:
    """Count occurrences of each row, or of each combination of values in the given columns."""
    return Counter(tuple(row[name] for name in columns or sorted(row)) for row in rows)


def run_reference_sql(job: Callable, data_dir: str | Path) -> pa.Table:
    """Run a job's reference SQL in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            source = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(source)).create_view(table_path.stem)
        return connection.sql(get_job_sql(job)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = _count_rows(actual)
    expected_rows = _count_rows(expected)
    unexpected = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert not (
        unexpected or missing
    ), f"surplus {list(unexpected)[:3]}, missing {list(missing)[:3]}"


def assert_contacts_hashed(
    actual: list[dict], plaintext_rows: Iterable[dict], *key_columns: str
) -> None:
    """Assert that rows match ``plaintext_rows``, with each contact value hashed and uniquely salted."""
    expected = by_hand.group_rows(plaintext_rows, *key_columns)
    assert by_hand.group_rows(actual, *key_columns).keys() == expected.keys() and len(
        actual
    ) == len(expected)
    salts = []
    for row in actual:
        (expected_row,) = expected[itemgetter(*key_columns)(row)]
        for column, value in row.items():
            if column in ("phone", "fulladdress") and value is not None:
                assert by_hand.is_hash_of(
                    value, expected_row[column]
                ), f"{column} of {expected_row}"
                salts.append(by_hand.parse_hash_parameters(value)["salt"])
            else:
                assert (
                    value == expected_row[column]
                ), f"{column} is {value!r} for {expected_row}"
    assert len(set(salts)) == len(salts)


def _get_column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(column.name, column.type.id) for column in table.schema]


def _count_rows(table: pa.Table) -> Counter:
    return Counter(tuple(map(comparable, row.values())) for row in table.to_pylist())


def comparable(value: object) -> object:
    """Normalize a value for comparison: round floats to significant digits, make lists hashable."""
    if isinstance(value, float):
        return f"{value:.{_SIGNIFICANT_DIGITS}g}"
    return tuple(value) if isinstance(value, list) else value
