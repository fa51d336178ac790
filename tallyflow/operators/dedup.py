"""Deterministic deduplication to one row per key.

Uses aggregations instead of window functions: partial aggregation reduces each input task to one row per
key, so even a heavily duplicated key shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, sha2, unhex

from tallyflow import schemas
from tallyflow.functions.columns import alias_columns, struct_of


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the entire first row per key by ``order_by``, plus any per-key ``aggregates``. Null keys are equal."""
    return _one_per_key(min_by, df, keys, order_by, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the entire last row per key by ``order_by``, plus any per-key ``aggregates``. Null keys are equal."""
    return _one_per_key(max_by, df, keys, order_by, aggregates)


def deduplicate_transactions(
    transactions: DataFrame, order_by: Sequence[str], *extra_columns: Column | str
) -> DataFrame:
    """Keep each cleaned transaction's first delivery, with only the deduplication key, ``order_by`` and ``extra_columns``."""
    return first_per_key(
        transactions.select(*schemas.DEDUP_KEY, *order_by, *extra_columns),
        schemas.DEDUP_KEY,
        order_by,
    )


def with_digest(messages: DataFrame) -> DataFrame:
    """Add a ``digest`` of each message's payload, used to detect redeliveries without shuffling the payload."""
    return messages.withColumn("digest", unhex(sha2("value", 256)))


def latest_documents(documents: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return the most recently ingested document per transaction id, so corrections supersede earlier versions.

    Documents without an id are dropped. Only the id, the arrival order and ``extra_columns`` are shuffled and returned.
    """
    documents_with_id = documents.filter("transaction_id IS NOT NULL").select(
        "transaction_id", *schemas.DOCUMENT_ORDER, *extra_columns
    )
    return last_per_key(documents_with_id, ["transaction_id"], schemas.DOCUMENT_ORDER)


def _one_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    columns = df.columns
    selected_row = agg_func(
        struct_of(name for name in columns if name not in keys), struct_of(order_by)
    )
    return (
        df.groupBy(*keys)
        .agg(selected_row.alias("_chosen"), *alias_columns(aggregates))
        .selectExpr(
            *[name if name in keys else f"_chosen.{name}" for name in columns],
            *aggregates,
        )
    )
