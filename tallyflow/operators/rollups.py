"""Amount aggregations: rollups by key, time-window aggregates and running totals.

All of them expect deduplicated input with one row per transaction. On line-item rows they would
count each amount once per item.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window

from tallyflow import schemas
from tallyflow.functions.columns import alias_columns
from tallyflow.functions.money import from_cents, money_mean, money_sum, to_cents
from tallyflow.functions.times import interval_text, to_instant, window_bounds
from tallyflow.operators.joins import null_safe_join
from tallyflow.operators.ordered import ordered_window, running_sum

DAY = timedelta(days=1)

ACCOUNT_WINDOW_SCHEMA = schemas.struct(
    window_start=schemas.UTC_TIME,
    window_end=schemas.UTC_TIME,
    account_number=schemas.STRING,
    total_amount=schemas.DOUBLE,
    avg_amount=schemas.DOUBLE,
    transaction_count=schemas.LONG,
)


def rollup(transactions: DataFrame, key: str = "merchant_category") -> DataFrame:
    """Group by ``key``, summing amounts and counting transactions with a non-null id."""
    return transactions.groupBy(key).agg(
        money_sum("amount").alias("total_amount"),
        count("transaction_id").alias("transaction_count"),
    )


def sum_subtotals(subtotals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns, treating doubles as monetary amounts."""
    measures = [(name, dtype) for name, dtype in subtotals.dtypes if name not in keys]
    sums = {
        name: money_sum(name) if dtype == "double" else F.sum(name)
        for name, dtype in measures
    }
    return subtotals.groupBy(*keys).agg(*alias_columns(sums))


def transaction_instant() -> Column:
    """Return the transaction date as a timestamp at midnight UTC."""
    return to_instant(col("transaction_date").cast("timestamp_ntz"))


def aggregate_account_windows(
    transactions: DataFrame, duration: timedelta = DAY
) -> DataFrame:
    """Compute total, mean and count per account and tumbling window. Rows with a null transaction date are excluded."""
    return totals_per_window(
        transactions.withColumn(
            "window", window(transaction_instant(), interval_text(duration))
        )
    )


def totals_per_window(windowed_df: DataFrame) -> DataFrame:
    """Compute total, mean and count per account and existing ``window`` column. Supports streaming input."""
    return (
        windowed_df.groupBy("window", "account_number")
        .agg(
            money_sum("amount").alias("total_amount"),
            money_mean("amount").alias("avg_amount"),
            count("transaction_id").alias("transaction_count"),
        )
        .select(
            *window_bounds(),
            "account_number",
            "total_amount",
            "avg_amount",
            "transaction_count"
        )
    )


def running_total_by_date(transactions: DataFrame) -> DataFrame:
    """Add running_total: the account's cumulative amount through the row's date, with null dates sorted first.

    The window runs over daily subtotals, so each partition has one row per day regardless of transaction volume.
    ``transactions`` is read twice; materialize it first if it is expensive to compute.
    """
    keys = ["account_number", "transaction_date"]
    cumulative_window = Window.partitionBy("account_number").orderBy("transaction_date")
    totals = (
        transactions.groupBy(*keys)
        .agg(F.sum(to_cents("amount")).alias("cents"))
        .select(
            *keys,
            from_cents(F.sum("cents").over(cumulative_window)).alias("running_total")
        )
    )
    return null_safe_join(transactions, totals, keys)


def running_total_by_entry(
    transactions: DataFrame, tiebreak_cols: Sequence[str]
) -> DataFrame:
    """Add running_total: the account's cumulative amount through this row, ordered by date, then ``tiebreak_cols``."""
    order_cols = ["transaction_date", *tiebreak_cols]
    totals = ordered_window(
        transactions,
        ["account_number"],
        order_cols,
        running_total=running_sum(to_cents("amount")),
    )
    return totals.withColumn("running_total", from_cents("running_total"))
