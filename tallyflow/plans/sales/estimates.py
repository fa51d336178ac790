"""Approximate aggregations using fixed-size sketches, trading a small documented error for a much smaller shuffle."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    unix_date,
    xxhash64,
)

from tallyflow.functions.items import NAMES, product_names
from tallyflow.functions.money import is_finite
from tallyflow.operators.documents import decode_transactions
from tallyflow.sources.tables import read_messages, read_table

# 2**14 HyperLogLog registers give a standard error of 0.8%, so a 5% error is six standard errors.
_DISTINCT_SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 5_000
# Tracking this many products keeps the count error below 0.05% of all line items.
_MAX_TRACKED_PRODUCTS = 6_000
# Per-task product sketches are first merged into this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 256


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 30-day distinct accounts per merchant category, to within 5%.

    One sketch is built per day; the trailing estimate comes from the union of the daily sketches.
    """
    trailing = (
        Window.partitionBy("merchant_category")
        .orderBy(unix_date("transaction_date"))
        .rangeBetween(-29, 0)
    )
    # Hash first, because the sketch ignores empty strings.
    account_sketch = hll_sketch_agg(xxhash64("account_number"), _DISTINCT_SKETCH_BITS)
    return (
        read_table(spark, data_dir, "stored_transactions")
        .filter("account_number IS NOT NULL AND transaction_date IS NOT NULL")
        .groupBy("merchant_category", "transaction_date")
        .agg(count("*").alias("transaction_count"), account_sketch.alias("accounts"))
        .withColumn("daily_accounts", hll_sketch_estimate("accounts"))
        .withColumn(
            "accounts_30d",
            hll_sketch_estimate(hll_union_agg("accounts").over(trailing)),
        )
        .drop("accounts")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 amounts per merchant category and currency, with the exact minimum and maximum."""
    percents = (50, 90, 99)
    quantiles = percentile_approx(
        "amount", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    return (
        read_table(spark, data_dir, "stored_transactions")
        .filter(is_finite("amount"))
        .groupBy("merchant_category", "currency")
        .agg(
            count("*").alias("transaction_count"),
            F.min("amount").alias("min_amount"),
            *[
                quantiles[index].alias(f"p{percent}")
                for index, percent in enumerate(percents)
            ],
            F.max("amount").alias("max_amount"),
        )
    )


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that make up at least 0.5% of the topic's line items, in one pass and with estimated counts.

    The threshold is 0.45% to allow for sketch error, so no such product is missed and none under 0.4% is reported.
    """
    threshold = 0.0045
    sketch = expr(f"approx_top_k_accumulate(product_name, {_MAX_TRACKED_PRODUCTS})")
    merged_sketch = expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_PRODUCTS})")
    top_products = expr(f"approx_top_k_estimate(sketch, {int(2 / threshold)})")
    return (
        decode_transactions(read_messages(spark, data_dir), [NAMES])
        .select(explode(product_names()).alias("product_name"))
        .groupBy((spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .agg(sketch.alias("sketch"), count("*").alias("lines"))
        # Without a grouping key, a task that has no input would emit an empty sketch, which Spark fails to serialize.
        .groupBy(lit(True).alias("all_groups"))
        .agg(merged_sketch.alias("sketch"), F.sum("lines").alias("total_lines"))
        .select(
            inline(top_products).alias("product_name", "estimated_lines"), "total_lines"
        )
        .filter(col("estimated_lines") >= threshold * col("total_lines"))
    )
