"""Serialization of rows to JSON messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    sort_array,
    struct,
    to_json,
)

from tallyflow import schemas
from tallyflow.functions.items import ITEMS


def nest_documents(
    transactions: DataFrame, items: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Build one nested document per row of a producer's flat ``transactions``, without cleaning or filtering.

    Items are sorted by line_no, and a transaction without items gets an empty array. Item and shipment
    rows are deduplicated, and those without a matching transaction are dropped.
    """
    sorted_lines = sort_array(
        collect_set(struct("line_no", struct(*schemas.ITEM.names).alias("item")))
    )
    item_lists = items.groupBy("transaction_id").agg(sorted_lines["item"].alias(ITEMS))
    shipping = shipments.select(
        "transaction_id", struct(*schemas.SHIPPING.names).alias("shipping_info")
    )
    return (
        transactions.join(item_lists, "transaction_id", "left")
        .join(shipping.dropDuplicates(["transaction_id"]), "transaction_id", "left")
        .withColumn(ITEMS, coalesce(ITEMS, array()))
        .select(*schemas.DOCUMENT.names)
    )


def to_json_records(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Serialize each row to a record with its ``key`` and a single-line JSON ``value`` that omits null fields."""
    options = {"ignoreNullFields": "true", "dateFormat": "yyyy-MM-dd"}
    return df.select(
        col(key).alias("key"), to_json(struct("*"), options).alias("value")
    )
