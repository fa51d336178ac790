"""Totals and balances per account and currency over time.

Each job pre-aggregates transactions to one row per day or month before applying window functions,
so window partition size is bounded by the date range regardless of an account's transaction volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    greatest,
    last,
    last_day,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    transform,
    unix_date,
    when,
)

from tallyflow.functions.money import (
    finite_or_null,
    from_cents,
    is_finite,
    money_sum,
    from_cents_rounded,
    or_zero,
    to_cents,
)
from tallyflow.functions.times import month_start, calendar_months_between
from tallyflow.schemas import LEDGER_ORDER, TRANSACTION_TYPES
from tallyflow.sources.tables import read_table

LEDGER_KEY = ["account_number", "currency"]


def account_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals by transaction type and the closing balance per account, currency and active month.

    Months with no valid reported balance are forward-filled with the previous closing balance.
    """
    known_type = when(
        col("transaction_type").isin(*TRANSACTION_TYPES), col("transaction_type")
    )
    type_conditions = {f"{name}s": known_type == name for name in TRANSACTION_TYPES} | {
        "other_amount": known_type.isNull()
    }
    balance = finite_or_null("balance_after_transaction")
    cumulative_window = Window.partitionBy(*LEDGER_KEY).orderBy("month")
    return (
        _read_dated_transactions(spark, data_dir)
        .groupBy(*LEDGER_KEY, month_start("transaction_date").alias("month"))
        .agg(
            *[
                money_sum(or_zero(when(condition, col("amount")))).alias(name)
                for name, condition in type_conditions.items()
            ],
            count("*").alias("transaction_count"),
            max_by(balance, when(balance.isNotNull(), struct(*LEDGER_ORDER))).alias(
                "closing_balance"
            ),
        )
        .withColumn(
            "closing_balance",
            last("closing_balance", ignorenulls=True).over(cumulative_window),
        )
    )


def account_rolling_totals(
    spark: SparkSession, data_dir: str, spans: tuple[int, ...] = (7, 30)
) -> DataFrame:
    """Compute amounts and counts over trailing windows of ``spans`` days, per account, currency and active day."""
    daily_window = Window.partitionBy(*LEDGER_KEY).orderBy("day_no")
    trailing_windows = {days: daily_window.rangeBetween(1 - days, 0) for days in spans}
    return (
        _read_dated_transactions(spark, data_dir)
        .groupBy(*LEDGER_KEY, "transaction_date")
        .agg(
            F.sum(to_cents(or_zero("amount"))).alias("cents"),
            count("*").alias("entries"),
        )
        .withColumn("day_no", unix_date("transaction_date"))
        .select(
            *LEDGER_KEY,
            "transaction_date",
            from_cents_rounded("cents").alias("day_amount"),
            *[
                from_cents_rounded(F.sum("cents").over(window)).alias(f"amount_{days}d")
                for days, window in trailing_windows.items()
            ],
            *[
                F.sum("entries").over(window).alias(f"count_{days}d")
                for days, window in trailing_windows.items()
            ],
        )
    )


def average_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average and minimum end-of-day balance per account, currency and month.

    Each balance is carried forward until the next reported one, and the last until the latest date in the table.
    Balances are weighted by their days in effect, which avoids generating a row per calendar day.
    """
    reported_balances = _read_dated_transactions(spark, data_dir).filter(
        is_finite("balance_after_transaction")
    )
    last_date = reported_balances.agg(F.max("transaction_date")).scalar()
    month_offsets = sequence(lit(0), calendar_months_between("since", "until"))
    months = transform(
        month_offsets, lambda offset: add_months(month_start("since"), offset)
    )
    days_in_effect = (
        datediff(least("until", last_day("month")), greatest("since", "month")) + 1
    )
    return (
        reported_balances.groupBy(*LEDGER_KEY, col("transaction_date").alias("since"))
        .agg(
            max_by("balance_after_transaction", struct(*LEDGER_ORDER)).alias("balance")
        )
        .withColumn(
            "next_report",
            lead("since").over(Window.partitionBy(*LEDGER_KEY).orderBy("since")),
        )
        .withColumn("until", coalesce(date_sub("next_report", 1), last_date))
        .withColumn("month", explode(months))
        .groupBy(*LEDGER_KEY, "month")
        .agg(
            F.sum(days_in_effect).cast("int").alias("day_count"),
            from_cents(
                F.sum(to_cents("balance") * days_in_effect) / F.sum(days_in_effect)
            ).alias("average_balance"),
            F.min("balance").alias("lowest_balance"),
        )
    )


def _read_dated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    transactions = read_table(spark, data_dir, "stored_transactions")
    return transactions.filter(
        "account_number IS NOT NULL AND transaction_date IS NOT NULL"
    )
