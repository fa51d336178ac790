"""Row-level transformations on decoded documents: filtering, cleaning, flattening and pricing.

All are stateless and need no shuffle, so they support both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode, posexplode_outer

from tallyflow import schemas
from tallyflow.functions.items import ITEM_COUNT_FIELDS, ITEMS, has_items, line_cents
from tallyflow.functions.money import from_cents, or_zero
from tallyflow.functions.times import strict_date
from tallyflow.operators.decode import decode

PRICED_ITEM_SCHEMA = schemas.struct(
    schemas.struct(item_position=schemas.INT),
    schemas.struct(schemas.PAYMENT, transaction_date=schemas.DATE),
    schemas.struct(schemas.ITEM, shipping_address=schemas.STRING),
    schemas.SHIPMENT,
    schemas.FLAGS,
    total_item_price=schemas.DOUBLE,
)

_CLEANERS = {
    "amount": or_zero,
    "balance_after_transaction": or_zero,
    "transaction_date": strict_date,
}
_SHIPPING_COLUMNS = {name: name for name in schemas.SHIPPING.names} | {
    "address": "shipping_address"
}


def is_transaction() -> Column:
    """Return whether a document is a transaction: it has a type and at least one item."""
    return col("transaction_type").isNotNull() & has_items()


def clean_documents(documents: DataFrame) -> DataFrame:
    """Set null or NaN amounts and balances to 0 and parse the date strictly. Missing columns are skipped."""
    existing_columns = set(documents.columns)
    return documents.withColumns(
        {
            name: cleaner(name)
            for name, cleaner in _CLEANERS.items()
            if name in existing_columns
        }
    )


def extract_transactions(documents: DataFrame) -> DataFrame:
    """Filter documents to transactions and clean them."""
    return clean_documents(documents.filter(is_transaction()))


def decode_transactions(
    messages: DataFrame, fields: list[str] | None = None
) -> DataFrame:
    """Decode raw messages into cleaned transactions. Pass the required ``fields`` to skip decoding the others."""
    return extract_transactions(
        decode(messages, fields and [*fields, "transaction_type", *ITEM_COUNT_FIELDS])
    )


def shipping_columns() -> list[Column]:
    """Return the shipping_info fields as columns, with address renamed to shipping_address."""
    return [
        col(f"shipping_info.{field}").alias(name)
        for field, name in _SHIPPING_COLUMNS.items()
    ]


def flatten_shipping(documents: DataFrame) -> DataFrame:
    """Flatten the shipping_info struct into five top-level columns."""
    return documents.select("*", *shipping_columns()).drop("shipping_info")


def explode_line_items(
    documents: DataFrame, id_columns: list[str], keep_empty: bool = False
) -> DataFrame:
    """Explode documents into one flat row per item, identified by ``id_columns`` and a zero-based item_position.

    A document without items is dropped, unless ``keep_empty`` is set, which keeps one row with null item columns.
    """
    explode = posexplode_outer if keep_empty else posexplode
    return documents.select("*", explode(ITEMS).alias("item_position", "_item")).select(
        *id_columns,
        "item_position",
        *schemas.PAYMENT.names,
        "_item.*",
        *shipping_columns(),
        *schemas.FLAGS.names,
    )


def price_items(items: DataFrame) -> DataFrame:
    """Add total_item_price to flat item rows: quantity times unit price, null if either is null."""
    return items.withColumn(
        "total_item_price", from_cents(line_cents(col("quantity"), col("unit_price")))
    )
