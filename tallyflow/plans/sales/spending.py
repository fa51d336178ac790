"""Spending by month, category and merchant."""

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    grouping_id,
    lag,
    last,
    lit,
    max_by,
    when,
)

from tallyflow.functions.money import (
    from_cents,
    is_positive,
    money_sum,
    or_zero,
    to_cents,
)
from tallyflow.functions.text import normalize
from tallyflow.functions.times import month_start
from tallyflow.operators.joins import null_safe_join
from tallyflow.sources.tables import read_table

CUBE_DIMENSIONS = ("month", "merchant_category", "transaction_type")


def spending_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals per currency for every subset of month, merchant category and transaction type.

    The rolled_up bitmask distinguishes subtotals from real nulls: 4, 2 and 1 mark those dimensions as rolled up.
    """
    subset_sizes = range(len(CUBE_DIMENSIONS) + 1)
    subsets = [
        subset
        for size in subset_sizes
        for subset in itertools.combinations(CUBE_DIMENSIONS, size)
    ]
    measures = ["transaction_count", "total_amount", "avg_amount", "account_count"]
    # Pre-aggregate to one row per account and cube cell before the grouping sets multiply the row count.
    return (
        read_table(spark, data_dir, "stored_transactions")
        .withColumn("month", month_start("transaction_date"))
        .groupBy("account_number", "currency", *CUBE_DIMENSIONS)
        .agg(
            count("*").alias("entries"),
            F.sum(to_cents(or_zero("amount"))).alias("cents"),
        )
        .groupingSets(
            [["currency", *subset] for subset in subsets], "currency", *CUBE_DIMENSIONS
        )
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("entries").alias("transaction_count"),
            from_cents(F.sum("cents")).alias("total_amount"),
            from_cents(F.sum("cents") / F.sum("entries")).alias("avg_amount"),
            count_distinct("account_number").alias("account_count"),
        )
        .select("currency", "rolled_up", *CUBE_DIMENSIONS, *measures)
    )


def category_totals_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly USD totals per merchant category, using the FX rate effective on each transaction date.

    Transactions with no rate are excluded from the total and counted as unconverted.
    """
    transactions = read_table(spark, data_dir, "stored_transactions")
    keys = ["currency", "transaction_date"]
    rates = get_effective_fx_rates(
        transactions.select(*keys).dropna().distinct(),
        read_table(spark, data_dir, "fx_rates"),
    )
    rate = when(col("currency") == "USD", 1.0).otherwise(col("usd_per_unit"))
    return (
        transactions.groupBy(*keys, "merchant_category")
        .agg(money_sum(or_zero("amount")).alias("amount"), count("*").alias("entries"))
        .join(rates, keys, "left")
        .groupBy(month_start("transaction_date").alias("month"), "merchant_category")
        .agg(
            coalesce(F.sum(col("amount") * rate), lit(0.0)).alias("total_usd"),
            F.sum("entries").alias("transaction_count"),
            F.sum(when(rate.isNull(), col("entries")).otherwise(0)).alias(
                "unconverted_count"
            ),
        )
    )


def get_effective_fx_rates(currency_dates: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Return the latest valid rate as of each currency and transaction_date in ``currency_dates``, or null if none.

    This as-of join unions the rates with the requested dates, then forward-fills the rate within each currency.
    """
    daily_rates = (
        fx_rates.filter(is_positive("usd_per_unit"))
        .groupBy("currency", col("rate_date").alias("transaction_date"))
        .agg(max_by("usd_per_unit", "published_at").alias("fixing"))
    )
    by_date = Window.partitionBy("currency").orderBy("transaction_date")
    return (
        currency_dates.unionByName(daily_rates, allowMissingColumns=True)
        .withColumn("usd_per_unit", last("fixing", ignorenulls=True).over(by_date))
        .filter("fixing IS NULL")
        .drop("fixing")
    )


def merchant_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's revenue, market share and month-over-month growth per currency and month.

    Merchant names are normalized for case and whitespace before grouping.
    """
    market_key = ["currency", "month"]
    sales = (
        read_table(spark, data_dir, "stored_transactions")
        .filter("merchant_name IS NOT NULL AND transaction_date IS NOT NULL")
        .filter(is_positive("amount"))
        .withColumns(
            {
                "merchant": normalize("merchant_name"),
                "month": month_start("transaction_date"),
            }
        )
    )
    merchant_totals = sales.groupBy("merchant", *market_key).agg(
        money_sum("amount").alias("total_amount"), count("*").alias("transaction_count")
    )
    market_totals = sales.groupBy(*market_key).agg(
        money_sum("amount").alias("market_amount")
    )
    by_month = Window.partitionBy("merchant", "currency").orderBy("month")
    is_consecutive_month = lag("month").over(by_month) == add_months("month", -1)
    previous_month_amount = when(
        is_consecutive_month, lag("total_amount").over(by_month)
    )
    return null_safe_join(merchant_totals, market_totals, market_key).select(
        *merchant_totals.columns,
        (col("total_amount") / col("market_amount")).alias("market_share"),
        (col("total_amount") / previous_month_amount).alias("growth_factor"),
    )
