"""Helpers for comparing Spark results with expected rows and reference SQL queries."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.sources.schemas import TABLE_SCHEMAS


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, converting timestamps to naive UTC datetimes."""
    table = _strip_timezones(result)
    return list(zip(*[column.to_pylist() for column in table.columns], strict=True))


def assert_rows_equal(
    result: DataFrame | pa.Table, expected_rows: Iterable[Sequence]
) -> None:
    """Assert that the result has exactly the expected rows, in any order. Floats are compared with a tolerance."""
    actual = sorted(collect_rows(result), key=_sort_key)
    expected = sorted(map(tuple, expected_rows), key=_sort_key)
    for left, right in zip(actual, expected, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} is not {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_tables_equal(
    result: DataFrame, expected_table: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns, types and rows."""
    actual = _strip_timezones(result)
    expected = _strip_timezones(expected_table)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert_rows_equal(actual, collect_rows(expected))


def largest_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        row[0] for row in collect_rows(df.select(F.spark_partition_id(), "*"))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def _strip_timezones(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (2,) if value is None else (1,) if value != value else (0, value)
        for value in row
    ]


def _values_match(found: object, sought: object) -> bool:
    if isinstance(found, float) and isinstance(sought, float):
        return math.isclose(found, sought, rel_tol=1e-12) or (
            math.isnan(found) and math.isnan(sought)
        )
    return found == sought
