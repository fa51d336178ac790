"""Account behavior analysis: cohort retention and recurring payments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    datediff,
    explode,
    lag,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from tallyflow.functions.money import is_positive
from tallyflow.functions.times import month_start, calendar_months_between
from tallyflow.schemas import OUTFLOW_TYPES
from tallyflow.sources.tables import read_table

MONTHLY_INTERVAL_DAYS = (28, 32)


def account_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for accounts grouped by first active month, including months with no activity."""
    activity = (
        read_table(spark, data_dir, "stored_transactions")
        .filter("account_number IS NOT NULL AND transaction_date IS NOT NULL")
        .select("account_number", month_start("transaction_date").alias("month"))
    )
    # Both collections below hold at most one entry per calendar month.
    cohort_activity = (
        activity.groupBy("account_number")
        .agg(collect_set("month").alias("months"))
        .select(
            array_min("months").alias("cohort_month"), explode("months").alias("month")
        )
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("months_since"),
        )
        .count()
        .groupBy("cohort_month")
        .agg(
            map_from_entries(collect_list(struct("months_since", "count"))).alias(
                "active"
            )
        )
    )
    cohort_size = col("active")[0]
    active_accounts = coalesce(try_element_at("active", "months_since"), lit(0))
    return (
        cohort_activity.withColumn("last_month", activity.agg(F.max("month")).scalar())
        .withColumn(
            "months_since",
            explode(
                sequence(lit(0), calendar_months_between("cohort_month", "last_month"))
            ),
        )
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            active_accounts.alias("active_accounts"),
            (active_accounts / cohort_size).alias("retention"),
        )
    )


def recurring_payments(
    spark: SparkSession, data_dir: str, min_payments: int = 3
) -> DataFrame:
    """Detect subscriptions: series of equal payments from one account to one merchant, 28 to 32 days apart."""
    payment_keys = ["account_number", "merchant_name", "currency", "amount"]
    payment_window = Window.partitionBy(*payment_keys).orderBy("transaction_date")
    continues_series = datediff(
        "transaction_date", lag("transaction_date").over(payment_window)
    ).between(*MONTHLY_INTERVAL_DAYS)
    return (
        read_table(spark, data_dir, "stored_transactions")
        .filter(col("transaction_type").isin(*OUTFLOW_TYPES) & is_positive("amount"))
        .filter(
            "account_number IS NOT NULL AND merchant_name IS NOT NULL AND transaction_date IS NOT NULL"
        )
        .select(*payment_keys, "transaction_date")
        .distinct()
        .withColumn(
            "series_start",
            when(continues_series, None).otherwise(col("transaction_date")),
        )
        .withColumn("first_date", F.max("series_start").over(payment_window))
        .groupBy(*payment_keys, "first_date")
        .agg(
            F.max("transaction_date").alias("last_date"),
            count("*").alias("payment_count"),
        )
        .filter(col("payment_count") >= min_payments)
    )
