"""Audits that find and explain discrepancies between the keyed table and the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    expr,
    lit,
    lower,
    max_by,
    struct,
    when,
)

from tallyflow import schemas
from tallyflow.functions.columns import matching_condition_names
from tallyflow.functions.items import BASKET_TOTAL_FIELDS, basket_cents, basket_quantity
from tallyflow.functions.money import from_cents, or_zero
from tallyflow.operators.dedup import last_per_key, with_digest
from tallyflow.operators.documents import decode_transactions, flatten_shipping
from tallyflow.sources.tables import read_messages, read_table

RECONCILED_COLUMNS = [
    "account_number",
    "amount",
    "currency",
    "merchant_category",
    "transaction_date",
]


def reconcile_topic_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest transaction on the topic for each id with its stored row.

    The status is only_in_topic, only_in_store, same or different. For rows that differ, differing_columns lists
    the mismatched columns.
    """
    topic_df = (
        decode_transactions(
            read_messages(spark, data_dir), ["transaction_id", *RECONCILED_COLUMNS]
        )
        .filter("transaction_id IS NOT NULL")
        .withColumns(
            {
                "transaction_id": lower("transaction_id"),
                "topic": struct(*RECONCILED_COLUMNS),
            }
        )
        .select("transaction_id", "topic", *schemas.MESSAGE_ORDER)
    )
    stored_df = (
        read_table(spark, data_dir, "stored_transactions")
        .withColumn("amount", or_zero("amount"))
        .select("transaction_id", struct(*RECONCILED_COLUMNS).alias("store"))
    )
    mismatches = {
        name: expr(f"topic.{name} IS DISTINCT FROM store.{name}")
        for name in RECONCILED_COLUMNS
    }
    status = (
        when(col("store").isNull(), "only_in_topic")
        .when(col("topic").isNull(), "only_in_store")
        .when(col("topic").eqNullSafe(col("store")), "same")
        .otherwise("different")
    )
    return (
        last_per_key(topic_df, ["transaction_id"], schemas.MESSAGE_ORDER)
        .join(stored_df, "transaction_id", "full")
        .select(
            "transaction_id",
            status.alias("status"),
            when(
                status == "different",
                array_join(matching_condition_names(mismatches), ","),
            ).alias("differing_columns"),
            col("topic.amount").alias("topic_amount"),
            col("store.amount").alias("stored_amount"),
        )
    )


def conflicting_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that arrive with conflicting details, where the upsert silently keeps only the latest variant.

    Duplicates and messages that differ only in their items count as one variant. Ids are lowercased for grouping.
    """
    detail_fields = [*schemas.PAYMENT.names, "shipping_info", *schemas.FLAGS.names]
    variants = (
        flatten_shipping(
            decode_transactions(read_messages(spark, data_dir), detail_fields)
        )
        .filter("transaction_id IS NOT NULL")
        .groupBy(*schemas.DETAILS.names)
        .agg(
            count("*").alias("messages"),
            F.min("received_at").alias("first_received_at"),
            F.max(struct(*schemas.MESSAGE_ORDER)).alias("last_arrival"),
        )
    )
    return (
        variants.groupBy(lower("transaction_id").alias("transaction_id"))
        .agg(
            count("*").alias("variant_count"),
            F.sum("messages").alias("message_count"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            max_by("amount", "last_arrival").alias("last_amount"),
            F.min("first_received_at").alias("first_received_at"),
            F.max("last_arrival.received_at").alias("last_received_at"),
        )
        .filter("variant_count > 1")
    )


def redelivery_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much redelivered messages inflate the live consumer's item totals for each affected account."""
    distinct_messages = (
        decode_transactions(
            with_digest(read_messages(spark, data_dir)),
            ["account_number", *BASKET_TOTAL_FIELDS],
        )
        .groupBy(
            "digest",
            "account_number",
            coalesce(basket_cents(), lit(0.0)).alias("cents"),
            coalesce(basket_quantity(), lit(0)).alias("quantity"),
        )
        .agg(count("*").alias("copies"))
    )
    delivery_count = col("copies")
    redelivery_count = when(delivery_count > 1, delivery_count - 1)
    return (
        distinct_messages.groupBy("account_number")
        .agg(
            F.sum(delivery_count).alias("message_count"),
            F.sum(redelivery_count).alias("redelivery_count"),
            from_cents(F.sum(delivery_count * col("cents"))).alias("counted_price"),
            from_cents(F.sum(redelivery_count * col("cents"))).alias("excess_price"),
            F.sum(redelivery_count * col("quantity")).alias("excess_quantity"),
        )
        .filter("redelivery_count > 0")
    )
