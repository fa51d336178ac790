"""Joins on nullable or skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping only the left side's key columns.

    Use this to join per-group aggregates back to their source rows. A window would send each group to a single
    task, as would a plain equi-join, which reuses the aggregation's shuffle. This join has its own shuffle
    on both sides, which lets adaptive query execution split a skewed key across tasks.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {right_key}" for key, right_key in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())
