"""Aggregations over a document's item array, computed with array functions to avoid an explode or shuffle.

They reference individual item fields rather than the whole array, which enables nested column pruning in Parquet scans.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_max,
    array_size,
    coalesce,
    col,
    lit,
    when,
    zip_with,
)

from tallyflow.functions.money import to_cents

ITEMS = "transaction_items"
NAMES = f"{ITEMS}.product_name"
QUANTITIES = f"{ITEMS}.quantity"
PRICES = f"{ITEMS}.unit_price"

# Item fields that must be decoded to compute item counts and basket totals.
ITEM_COUNT_FIELDS = (QUANTITIES,)
BASKET_TOTAL_FIELDS = (NAMES, QUANTITIES, PRICES)


def has_items() -> Column:
    """Return whether the item array is non-empty; false for a null array."""
    return coalesce(array_size(QUANTITIES) > 0, lit(False))


def product_names() -> Column:
    """Return the non-null product names, in item order."""
    return array_compact(NAMES)


def joined_product_names() -> Column:
    """Join the product names with commas. Return null if there are none, since the empty string is a valid name."""
    return when(array_max(NAMES).isNotNull(), array_join(NAMES, ","))


def line_cents(quantity: Column, unit_price: Column) -> Column:
    """Return the line item total in cents."""
    return quantity * to_cents(unit_price)


def basket_cents() -> Column:
    """Return the basket total in cents, skipping items with a null quantity or price; null if none remain."""
    return _array_sum(zip_with(QUANTITIES, PRICES, line_cents), "double")


def basket_quantity() -> Column:
    """Return the sum of the non-null quantities, or null if there are none."""
    return _array_sum(col(QUANTITIES), "long")


def _array_sum(values: Column, result_type: str) -> Column:
    return aggregate(
        values, lit(None).cast(result_type), lambda acc, x: coalesce(acc + x, acc, x)
    )
