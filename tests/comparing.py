"""Helpers for comparing results with each other and with reference SQL queries."""

import math

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tallyflow.plans.catalog import JOBS
from tallyflow.plans.expected_sql import load_sql
from tallyflow.sources.tables import TABLE_SCHEMAS, table_path


def has_sql(name: str) -> bool:
    try:
        return bool(load_sql(name))
    except FileNotFoundError:
        return False


JOBS_WITH_SQL = [name for name in JOBS if has_sql(name)]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            # Load through Arrow: Parquet statistics exclude NaN, and DuckDB would use them to simplify range checks.
            connection.register(table, pq.read_table(table_path(data_dir, table)))
        return connection.sql(sql).to_arrow_table()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` as tuples (or scalars for a single column), sorted with nulls first."""
    rows = [tuple(row.values()) for row in collect_rows(df.select(*columns))]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return rows if len(columns) > 1 else [value for (value,) in rows]


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the SQL result, ignoring order and floating-point rounding."""
    expected = run_sql(sql, data_dir)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert dict(df.dtypes) == {
        field.name: field.dataType.simpleString() for field in expected_schema
    }
    assert_same_rows(collect_rows(df), expected.to_pylist())


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    non_float_key = [
        "number" if isinstance(value, float) else repr(value) for value in values
    ]
    return non_float_key, [
        f"{value + 0.0:.6g}" for value in values if isinstance(value, float)
    ]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    if isinstance(found, dict) and isinstance(wanted, dict):
        return found.keys() == wanted.keys() and all(
            _values_match(found[name], wanted[name]) for name in found
        )
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    return found == wanted
