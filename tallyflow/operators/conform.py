"""Message validation and schema conformance for the keyed transactions table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, from_json, length, to_json, when

from tallyflow import schemas
from tallyflow.functions.columns import struct_of
from tallyflow.functions.items import ITEM_COUNT_FIELDS, has_items
from tallyflow.functions.text import is_uuid, to_uuid
from tallyflow.functions.times import strict_date
from tallyflow.operators.decode import parse
from tallyflow.operators.dedup import last_per_key
from tallyflow.operators.summaries import summarize_latest_versions
from tallyflow.schemas import DETAILS

QUARANTINE_SCHEMA = schemas.struct(
    schemas.MESSAGE_ID,
    received_at=schemas.UTC_TIME,
    reason=schemas.STRING,
    transaction_id=schemas.STRING,
    value=schemas.BINARY,
)

ACCEPTED, REJECTED = "accepted", "rejected"
CONFORMED_SCHEMA = schemas.struct(
    schemas.TARGET, raw_details=schemas.STRING, outcome=schemas.STRING
)
# Accepted rows are keyed by id. Rejected rows have no id, so they are keyed by their raw details.
ROW_KEY = ("transaction_id", "raw_details", "outcome")

# Columns with stricter types in the target table than in a summary. Each conversion returns null for invalid values.
TARGET_CONVERSIONS = {
    "transaction_id": to_uuid,
    "tracking_number": to_uuid,
    "estimated_delivery": strict_date,
    "total_quantity_bought": lambda quantity: quantity.try_cast("int"),
}


def validate_messages(
    messages: DataFrame, fields: list[str] | None = None
) -> DataFrame:
    """Parse ``fields`` from each message and add a rejection ``reason``, which is null for valid messages."""
    required_fields = (
        None
        if fields is None
        else [*fields, "transaction_id", "transaction_type", *ITEM_COUNT_FIELDS]
    )
    return parse(messages, required_fields).withColumn("reason", first_failed_check())


def get_quarantined_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that fail validation, with the reason and their original bytes."""
    return (
        validate_messages(messages, fields=[])
        .filter("reason IS NOT NULL")
        .select(*QUARANTINE_SCHEMA.names)
    )


def conform(summaries: DataFrame) -> DataFrame:
    """Cast summaries to the target types and add ``outcome``. UUIDs are lowercased and invalid values become null.

    A summary whose id is not a valid UUID is rejected, with its original details kept as JSON in ``raw_details``.
    Accepted and rejected rows share one DataFrame so that they can be written in a single pass.
    """
    has_valid_id = is_uuid("transaction_id")
    outcome_columns = {
        "outcome": when(has_valid_id, ACCEPTED).otherwise(REJECTED),
        "raw_details": when(~has_valid_id, _raw_details()),
    }
    return summaries.withColumns(
        outcome_columns
        | {name: convert(col(name)) for name, convert in TARGET_CONVERSIONS.items()}
    )


def build_table_rows(baskets: DataFrame) -> DataFrame:
    """Build one conformed row per key from message baskets, using the summary with the key's latest message."""
    return conform(
        summarize_latest_versions(
            baskets, coalesce(to_uuid("transaction_id"), _raw_details())
        )
    )


def conform_latest_per_key(summaries: DataFrame) -> DataFrame:
    """Conform summaries and deduplicate by key, keeping the entire row with the latest message."""
    return last_per_key(conform(summaries), ROW_KEY, schemas.MESSAGE_ORDER)


def accepted(conformed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the accepted rows with the target table's columns and ``extra_columns``."""
    return conformed.filter(col("outcome") == ACCEPTED).selectExpr(
        *schemas.TARGET.names, *extra_columns
    )


def get_rejected_rows(conformed: DataFrame) -> DataFrame:
    """Return the rejected rows with their original details."""
    details = from_json("raw_details", DETAILS)
    rejected = conformed.filter(col("outcome") == REJECTED).withColumn(
        "details", details
    )
    return rejected.select("details.*", *schemas.BASKET_TOTALS.names)


def first_failed_check() -> Column:
    """Return the first validation failure for a parsed message, or null if it is valid."""
    return (
        when(col("value").isNull() | (length("value") == 0), "empty")
        .when(~col("readable"), "malformed")
        .when(~has_items(), "no_items")
        .when(col("transaction_type").isNull(), "no_type")
        .when(col("transaction_id").isNull(), "no_id")
        .when(~is_uuid("transaction_id"), "bad_id")
    )


def _raw_details() -> Column:
    # Adding zero normalizes -0.0 to 0.0, so equal amounts serialize identically.
    fields = (
        (
            f"{field.name} + 0 AS {field.name}"
            if field.dataType == schemas.DOUBLE
            else field.name
        )
        for field in DETAILS
    )
    return to_json(struct_of(fields))
