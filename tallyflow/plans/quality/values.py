"""Validation of landed documents against the producer's allowed values and the keyed table's column types."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tallyflow import schemas
from tallyflow.functions.items import ITEMS, basket_quantity
from tallyflow.functions.times import strict_date
from tallyflow.operators.conform import TARGET_CONVERSIONS
from tallyflow.operators.documents import flatten_shipping
from tallyflow.sources.tables import read_table

ALLOWED_VALUES = {
    "transaction_type": schemas.TRANSACTION_TYPES,
    "currency": schemas.CURRENCIES,
    "merchant_category": schemas.MERCHANT_CATEGORIES,
    "shipping_method": schemas.SHIPPING_METHODS,
}


def target_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before a load, list every value that cannot be converted to the keyed table's UUID, date and integer types.

    A missing or invalid transaction_id rejects the whole row; any other invalid value would be stored as null.
    """
    violations = []
    for name, convert in (
        TARGET_CONVERSIONS | {"transaction_date": strict_date}
    ).items():
        value = col(name)
        is_key = name == "transaction_id"
        violation = struct(
            lit(name).alias("column_name"),
            value.cast("string").alias("raw_value"),
            lit("row_rejected" if is_key else "stored_as_null").alias("outcome"),
        )
        violations.append(
            when(convert(value).isNull() & (value.isNotNull() | is_key), violation)
        )
    return (
        flatten_shipping(read_table(spark, data_dir, "transaction_docs"))
        .withColumn("total_quantity_bought", basket_quantity())
        .select("doc_id", inline(array(*violations)))
        .filter("column_name IS NOT NULL")
    )


def value_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values, nulls and allowed-set or range violations per constrained field, with an example document."""
    documents = read_table(spark, data_dir, "transaction_docs")
    constrained_fields = [*ALLOWED_VALUES, *schemas.VALUE_RANGES]
    item_fields = [name for name in constrained_fields if name in schemas.ITEM.names]
    document_fields = [name for name in constrained_fields if name not in item_fields]
    item_structs = arrays_zip(
        *[col(f"{ITEMS}.{name}").alias(name) for name in item_fields]
    )
    items = documents.select("doc_id", inline(item_structs))
    return _count_violations(flatten_shipping(documents), document_fields).union(
        _count_violations(items, item_fields)
    )


def _count_violations(df: DataFrame, fields: list[str]) -> DataFrame:
    counts = [
        struct(
            lit(name).alias("field_name"),
            count("*").alias("value_count"),
            count_if(col(name).isNull()).alias("null_count"),
            count_if(~_is_allowed(name)).alias("violation_count"),
            F.min(when(~_is_allowed(name), col("doc_id"))).alias("example_doc_id"),
        )
        for name in fields
    ]
    return df.agg(array(*counts).alias("counts")).select(inline("counts"))


def _is_allowed(name: str) -> Column:
    if name in ALLOWED_VALUES:
        return col(name).isin(*ALLOWED_VALUES[name])
    return col(name).between(*schemas.VALUE_RANGES[name])
