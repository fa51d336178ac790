"""Helpers for running reports on small synthetic inputs, to compare against hand-calculated results."""

from collections.abc import Iterable, Mapping
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from tallyflow.plans.catalog import REPORTS
from tests.builders import make_stored_row, write_tables
from tests.comparing import collect_sorted_values

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in (1, 2, 3, 4))


def day(offset: int) -> date:
    """Return the date ``offset`` days after 2024-01-01."""
    return JANUARY + timedelta(days=offset)


def make_ledger(columns: str, *rows: tuple) -> list[dict]:
    """Build stored transactions numbered from 0, overriding the defaults in ``columns`` with each row's values."""
    return [
        make_stored_row(index, **dict(zip(columns.split(), row, strict=True)))
        for index, row in enumerate(rows)
    ]


def report(
    spark: SparkSession,
    folder: Path,
    name: str,
    columns: str,
    **tables: Iterable[Mapping]
) -> list:
    """Run a report on the given tables and return the selected columns as sorted rows."""
    return collect_sorted_values(
        REPORTS[name](spark, write_tables(folder, **tables)), *columns.split()
    )
