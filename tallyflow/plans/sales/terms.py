"""Shipping and discount reports: costs, lead times and customer feedback."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, try_divide, when

from tallyflow.functions.items import basket_cents
from tallyflow.functions.money import finite_or_null, from_cents, to_cents
from tallyflow.functions.times import month_start
from tallyflow.operators.dedup import latest_documents
from tallyflow.operators.documents import is_transaction
from tallyflow.sources.tables import read_table


def shipping_method_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report average cost and estimated lead time percentiles per month and shipping method.

    The median and 90th percentile are exact. They are computed from a histogram of lead times in days, which avoids
    sorting each group's transactions. Negative lead times are excluded from the percentiles and counted separately.
    """
    group_cols = ["month", "shipping_method"]
    cost = finite_or_null("shipping_cost")
    lead_days = col("lead_days")
    histogram = (
        read_table(spark, data_dir, "stored_transactions")
        .filter("transaction_date IS NOT NULL")
        .withColumn("month", month_start("transaction_date"))
        .withColumn("lead_days", datediff("estimated_delivery", "transaction_date"))
        .groupBy(*group_cols, "lead_days")
        .agg(
            count("*").alias("entries"),
            count(cost).alias("costs"),
            F.sum(to_cents(cost)).alias("cents"),
        )
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("entries")).otherwise(0))

    def lead_time_percentile(percentile: int) -> Column:
        return F.min(
            when(
                (lead_days >= 0)
                & (col("reached") * 100 >= col("possible") * percentile),
                lead_days,
            )
        )

    window = Window.partitionBy(*group_cols)
    valid_count = count_where(lead_days >= 0)
    return (
        histogram.withColumns(
            {
                "reached": valid_count.over(window.orderBy(lead_days)),
                "possible": valid_count.over(window),
            }
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("entries").alias("transaction_count"),
            from_cents(try_divide(F.sum("cents"), F.sum("costs"))).alias(
                "avg_shipping_cost"
            ),
            count_where(lead_days.isNull()).alias("no_estimate_count"),
            count_where(lead_days < 0).alias("impossible_count"),
            lead_time_percentile(50).alias("median_lead_days"),
            lead_time_percentile(90).alias("p90_lead_days"),
        )
    )


def discount_feedback_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report average basket value and positive feedback rate by category, currency and discount flag."""
    group_cols = ["merchant_category", "currency", "discount_applied"]
    columns = [
        *group_cols,
        "customer_feedback",
        basket_cents().alias("cents"),
        is_transaction().alias("counts"),
    ]
    return (
        latest_documents(read_table(spark, data_dir, "transaction_docs"), *columns)
        .filter("counts")
        .groupBy(*group_cols)
        .agg(
            count("*").alias("transaction_count"),
            from_cents(avg(finite_or_null("cents"))).alias("avg_basket_value"),
            count("customer_feedback").alias("answered_count"),
            avg(col("customer_feedback").cast("int")).alias("feedback_rate"),
        )
    )
