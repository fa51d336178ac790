"""Schemas for the transaction document, related records and the keyed table."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
# Timestamps are UTC and stored without a time zone, so the session time zone never shifts them.
UTC_TIME = TimestampNTZType()


def struct(*bases: StructType, **fields: DataType) -> StructType:
    """Build a struct from ``bases``, then ``fields``. A repeated name keeps its position and takes the last type."""
    field_types = {
        field.name: field.dataType for base in bases for field in base
    } | fields
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def subset(schema: StructType, paths: Iterable[str]) -> StructType:
    """Prune ``schema`` to the distinct fields at ``paths``, in the order given. Dotted paths select nested fields."""
    paths_by_field: dict[str, list[str]] = {}
    for path in paths:
        name, _, subpath = path.partition(".")
        paths_by_field.setdefault(name, []).append(subpath)
    return struct(
        **{
            name: _prune_type(schema[name].dataType, subpaths)
            for name, subpaths in paths_by_field.items()
        }
    )


def _prune_type(data_type: DataType, paths: list[str]) -> DataType:
    """Prune a type to the fields at ``paths``; an empty path selects the entire type."""
    if "" in paths:
        return data_type
    if isinstance(data_type, ArrayType):
        return ArrayType(_prune_type(data_type.elementType, paths))
    return subset(data_type, paths)


ITEM = struct(item_id=STRING, product_name=STRING, quantity=INT, unit_price=DOUBLE)

SHIPMENT = struct(
    shipping_method=STRING,
    shipping_cost=DOUBLE,
    estimated_delivery=STRING,
    tracking_number=STRING,
)
SHIPPING = struct(struct(address=STRING), SHIPMENT)

PAYMENT = struct(
    transaction_id=STRING,
    account_number=STRING,
    account_holder=STRING,
    transaction_type=STRING,
    amount=DOUBLE,
    currency=STRING,
    transaction_date=STRING,
    merchant_name=STRING,
    merchant_category=STRING,
    location=STRING,
    balance_after_transaction=DOUBLE,
)
FLAGS = struct(customer_feedback=BOOLEAN, discount_applied=BOOLEAN)

# A raw transaction as published by senders.
DOCUMENT = struct(
    PAYMENT, struct(transaction_items=ArrayType(ITEM), shipping_info=SHIPPING), FLAGS
)

# All fields of a cleaned transaction except its items. Used as the grouping key when aggregating messages.
DETAILS = struct(
    PAYMENT, struct(shipping_address=STRING), SHIPMENT, FLAGS, transaction_date=DATE
)
BASKET_TOTALS = struct(
    products_list=STRING, total_price_spent=DOUBLE, total_quantity_bought=LONG
)
SUMMARY = struct(DETAILS, BASKET_TOTALS)

# The keyed table of transactions; its primary key is transaction_id.
TARGET = struct(SUMMARY, estimated_delivery=DATE, total_quantity_bought=INT)
STORED = struct(TARGET, written_at=UTC_TIME)
CHANGE = struct(STORED, epoch_id=LONG)

MESSAGE_ID = struct(partition_id=LONG, log_offset=LONG)
MESSAGE = struct(MESSAGE_ID, received_at=UTC_TIME, value=BINARY)
# A message with its full broker metadata.
TOPIC_RECORD = struct(MESSAGE, topic=STRING, message_key=STRING)
DECODED_MESSAGE = struct(MESSAGE_ID, struct(received_at=UTC_TIME), DOCUMENT)
DOCUMENT_ID = struct(doc_id=LONG)
LANDED_DOCUMENT = struct(DOCUMENT_ID, struct(received_at=UTC_TIME), DOCUMENT)
SAVED_OFFSET = struct(
    partition_id=LONG, saved_at=UTC_TIME, next_offset=LONG, is_committed=BOOLEAN
)

OUTBOX_TRANSACTION = struct(PAYMENT, FLAGS, account_number=LONG, transaction_date=DATE)
OUTBOX_ITEM = struct(struct(transaction_id=STRING, line_no=INT), ITEM)
OUTBOX_SHIPMENT = struct(
    struct(transaction_id=STRING), SHIPPING, estimated_delivery=DATE
)

FX_RATE = struct(
    rate_date=DATE, currency=STRING, published_at=UTC_TIME, usd_per_unit=DOUBLE
)
FRAUD_REPORT = struct(
    report_id=LONG, transaction_id=STRING, reported_at=UTC_TIME, verdict=STRING
)

# Sort keys that define a total order for each record type, used to pick the first or last record.
MESSAGE_ORDER = ("received_at", "partition_id", "log_offset")
DOCUMENT_ORDER = ("received_at", "doc_id")
CHANGE_ORDER = ("epoch_id", "transaction_id")
REPORT_ORDER = ("reported_at", "report_id")
LEDGER_ORDER = ("transaction_date", "written_at", "transaction_id")

# Records that match on these fields after cleaning are duplicates of the same transaction.
DEDUP_KEY = ("transaction_id", "merchant_name", "transaction_date", "amount")

# The values and inclusive ranges that senders are expected to use.
TRANSACTION_TYPES = ("deposit", "withdrawal", "transfer")
CURRENCIES = ("USD", "EUR", "GBP")
MERCHANT_CATEGORIES = ("Retail", "Food", "Entertainment")
SHIPPING_METHODS = ("Standard", "Express", "Overnight")
VALUE_RANGES = {
    "amount": (1, 10_000),
    "balance_after_transaction": (1_000, 50_000),
    "shipping_cost": (5, 100),
    "quantity": (1, 5),
    "unit_price": (5, 500),
}

# Transaction types that debit an account.
OUTFLOW_TYPES = ("withdrawal", "transfer")
