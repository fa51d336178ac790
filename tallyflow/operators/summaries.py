"""Product lists and item totals per message, per transaction and per account.

Each document's items are first reduced to one *basket*: concatenated product names, total price in cents
and total quantity. Only baskets are shuffled, never line-item rows.

An account may have a very large number of baskets, so they are aggregated in two stages. Consecutive *pages* of
bounded length are concatenated in separate tasks. The account's final task then receives one string per page,
so its input is no larger than the product list it returns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, floor, lit

from tallyflow import schemas
from tallyflow.functions.columns import alias_columns, struct_of
from tallyflow.functions.items import (
    basket_cents,
    basket_quantity,
    joined_product_names,
)
from tallyflow.functions.money import from_cents
from tallyflow.operators.dedup import deduplicate_transactions
from tallyflow.operators.documents import flatten_shipping
from tallyflow.operators.ordered import ordered_window, running_sum
from tallyflow.storage import materialize

BASKET_SCHEMA = schemas.struct(
    names=schemas.STRING, cents=schemas.DOUBLE, quantity=schemas.LONG
)
MESSAGE_BASKET_SCHEMA = schemas.struct(
    schemas.subset(schemas.MESSAGE, schemas.MESSAGE_ORDER),
    schemas.DETAILS,
    BASKET_SCHEMA,
)
PAGE_CHARS = 2**20

# These detail fields form a single struct grouping key, which Spark copies in one operation. The id is excluded so it
# stays the leading sort key, and doubles are excluded because Spark would rebuild the struct to normalize them.
_PACKED_FIELDS = [
    field.name for field in schemas.DETAILS[1:] if field.dataType != schemas.DOUBLE
]


def basket_columns() -> list[Column]:
    """Return the expressions that compute a document's basket."""
    return alias_columns(
        {
            "names": joined_product_names(),
            "cents": basket_cents(),
            "quantity": basket_quantity(),
        }
    )


def basket_totals() -> list[Column]:
    """Return a basket's output columns: products_list, total_price_spent and total_quantity_bought."""
    return alias_columns(
        {
            "products_list": coalesce("names", lit("")),
            "total_price_spent": from_cents("cents"),
            "total_quantity_bought": col("quantity"),
        }
    )


def finalize_baskets(baskets: DataFrame) -> DataFrame:
    return baskets.select("*", *basket_totals()).drop(*BASKET_SCHEMA.names)


def aggregate_baskets(
    baskets: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Merge baskets per key, concatenating names by ``order_cols`` and keeping those columns from the last row.

    Only names and their sort keys are collected, so memory use per key is proportional to its output list.
    """
    order_sql = ", ".join(order_cols)
    return (
        baskets.groupBy(*keys)
        .agg(
            expr(
                f"sort_array(collect_list(IF(names IS NULL, NULL, struct({order_sql}, names)))).names AS parts"
            ),
            expr(f"max(struct({order_sql})) AS last"),
            F.sum("cents").alias("cents"),
            F.sum("quantity").alias("quantity"),
        )
        .selectExpr(
            *keys,
            "last.*",
            "IF(size(parts) > 0, array_join(parts, ','), NULL) AS names",
            "cents",
            "quantity",
        )
    )


def paginate_baskets(
    baskets: DataFrame, keys: Sequence[str], order_cols: Sequence[str], page_chars: int
) -> DataFrame:
    """Aggregate baskets per key and ``page``. A page exceeds ``page_chars`` by at most its last basket.

    A basket's page is its starting character offset divided by ``page_chars``. ``baskets`` is read more than once.
    """
    length = coalesce(F.length("names") + 1, lit(0))
    with_offsets = ordered_window(
        baskets, keys, order_cols, text_end=running_sum(length)
    )
    with_pages = with_offsets.withColumn(
        "page", floor((col("text_end") - length) / page_chars)
    )
    return aggregate_baskets(with_pages, [*keys, "page"], order_cols).drop(*order_cols)


def message_baskets(transactions: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` along with each message's detail and basket columns."""
    flattened = flatten_shipping(transactions).select("*", *basket_columns())
    return flattened.selectExpr(
        *passthrough_cols, *schemas.DETAILS.names, *BASKET_SCHEMA.names
    )


def summarize_messages(transactions: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Return one summary per message, identified by ``id_cols``. Requires no shuffle or streaming state."""
    return finalize_baskets(message_baskets(transactions, *id_cols))


def summarize_transactions(transactions: DataFrame) -> DataFrame:
    """Return one summary per distinct set of details, with the arrival-order columns of its latest message.

    Messages with identical details are summed, so a message sent twice counts twice. This is a single aggregation,
    so it also supports streaming in update mode.
    """
    detail_cols = schemas.DETAILS.names
    order_cols = schemas.MESSAGE_ORDER
    keys = [*[name for name in detail_cols if name not in _PACKED_FIELDS], "packed"]
    baskets = (
        message_baskets(transactions, *order_cols)
        .withColumn("packed", struct_of(_PACKED_FIELDS))
        .drop(*_PACKED_FIELDS)
    )
    unpacked_cols = [
        f"packed.{name}" if name in _PACKED_FIELDS else name for name in detail_cols
    ]
    return finalize_baskets(
        aggregate_baskets(baskets, keys, order_cols).selectExpr(
            *unpacked_cols, *order_cols, *BASKET_SCHEMA.names
        )
    )


def summarize_latest_versions(baskets: DataFrame, key: Column) -> DataFrame:
    """Summarize the latest version of each ``key`` from per-message baskets in a single aggregation.

    Each key's baskets are collected with a hash of their details, and those matching the latest message are summed.
    The result does not depend on the order in which a stream delivers them.
    """
    detail_cols = schemas.DETAILS.names
    order_sql = ", ".join(schemas.MESSAGE_ORDER)
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    version_hash = expr(
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in detail_cols)})"
    )
    totals = [
        f"aggregate(parts.{name}, CAST(NULL AS {dtype}), (total, part) -> coalesce(total + part, total, part)) AS {name}"
        for name, dtype in (("cents", "DOUBLE"), ("quantity", "BIGINT"))
    ]
    return finalize_baskets(
        baskets.withColumn("version", version_hash)
        .groupBy(key.alias("key"))
        .agg(
            expr(
                f"max_by(struct({', '.join(detail_cols)}, {order_sql}, version), struct({order_sql})) AS last"
            ),
            expr(
                f"collect_list(struct({order_sql}, version, names, cents, quantity)) AS parts"
            ),
        )
        .selectExpr(
            "last.*",
            "sort_array(filter(parts, part -> part.version = last.version)) AS parts",
        )
        .selectExpr(
            *detail_cols,
            *schemas.MESSAGE_ORDER,
            "array_join(parts.names, ',') AS names",
            *totals,
        )
    )


def summarize_accounts(
    transactions: DataFrame, arrival_order: Sequence[str]
) -> DataFrame:
    """Return each account's totals and product list, ordered by date and transaction id. Redeliveries count once."""
    pages = _build_account_pages(transactions, arrival_order, PAGE_CHARS)
    return finalize_baskets(
        aggregate_baskets(pages, ["account_number"], ["page"])
    ).drop("page")


def summarize_account_pages(
    transactions: DataFrame, arrival_order: Sequence[str], page_chars: int
) -> DataFrame:
    """Return account summaries split into rows of about ``page_chars`` characters, sequenced by ``page``."""
    return finalize_baskets(
        _build_account_pages(transactions, arrival_order, page_chars)
    )


def _build_account_pages(
    transactions: DataFrame, arrival_order: Sequence[str], page_chars: int
) -> DataFrame:
    order_cols = ["transaction_date", "transaction_id", *arrival_order]
    deduplicated = deduplicate_transactions(
        transactions, arrival_order, "account_number", *basket_columns()
    )
    baskets = materialize(
        deduplicated.select("account_number", *order_cols, *BASKET_SCHEMA.names)
    )
    return paginate_baskets(baskets, ["account_number"], order_cols, page_chars)
