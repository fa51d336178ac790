"""Daily ingestion control totals and the impact of late and duplicate data."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    greatest,
    length,
    lit,
    struct,
    when,
)

from tallyflow.functions.items import ITEM_COUNT_FIELDS, ITEMS, has_items
from tallyflow.functions.money import from_cents, money_sum, to_cents
from tallyflow.operators.decode import parse
from tallyflow.operators.documents import clean_documents
from tallyflow.operators.ordered import ordered_window, previous_row
from tallyflow.schemas import DOCUMENT_ORDER, DEDUP_KEY, MESSAGE_ORDER
from tallyflow.sources.tables import read_messages, read_table
from tallyflow.storage import materialize


def daily_ingest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's messages by outcome: unreadable, missing items, missing type, duplicate or kept."""
    outcome = (
        when(~col("readable"), "unreadable")
        .when(~has_items(), "no_items")
        .when(col("transaction_type").isNull(), "no_type")
        .otherwise("transaction")
    )
    parsed = parse(
        read_messages(spark, data_dir),
        [*DEDUP_KEY, "transaction_type", *ITEM_COUNT_FIELDS],
    )
    first_message = F.min(struct(*MESSAGE_ORDER, "item_count"))
    # Grouping sets produce both the counts per day and outcome and the deduplicated transactions in a single pass.
    groups = (
        clean_documents(parsed)
        .withColumns(
            {
                "outcome": outcome,
                "day": col("received_at").cast("date"),
                "item_count": array_size(ITEMS),
            }
        )
        .groupingSets(
            [["day", "outcome"], [*DEDUP_KEY, "outcome"]], *DEDUP_KEY, "day", "outcome"
        )
        .agg(count("*").alias("messages"), first_message.alias("first"))
    )
    is_daily_total = col("day").isNotNull()
    is_kept = ~is_daily_total & (col("outcome") == "transaction")

    def count_outcome(name: str) -> Column:
        return F.sum(
            _value_or_zero(is_daily_total & (col("outcome") == name), "messages")
        )

    return groups.groupBy(
        col("first.received_at").cast("date").alias("arrival_date")
    ).agg(
        F.sum(_value_or_zero(is_daily_total, "messages")).alias("message_count"),
        *[
            count_outcome(name).alias(f"{name}_count")
            for name in ("unreadable", "no_items", "no_type")
        ],
        (count_outcome("transaction") - count_if(is_kept)).alias("duplicate_count"),
        count_if(is_kept).alias("kept_count"),
        money_sum(_value_or_zero(is_kept, "amount")).alias("kept_amount"),
        F.sum(_value_or_zero(is_kept, "first.item_count")).alias("kept_items"),
    )


def late_arrival_audit(
    spark: SparkSession, data_dir: str, late_days: int = 1
) -> DataFrame:
    """Report, per arrival date, the documents and amount that daily windows with a ``late_days`` watermark could drop.

    A document's lag is the number of days between its transaction date and the maximum date seen up to its arrival.
    """
    is_late = col("lag_days") > late_days
    return (
        _read_documents_with_lag(spark, data_dir)
        .groupBy("arrival_date")
        .agg(
            count("*").alias("document_count"),
            count_if(is_late).alias("late_count"),
            money_sum(_value_or_zero(is_late, "amount")).alias("late_amount"),
            F.max("lag_days").alias("max_lag_days"),
        )
    )


def allowed_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the document count and amount that each candidate watermark delay would drop.

    There is one row per observed lag, since the loss only changes there. Lag is defined in ``late_arrival_audit``.
    """
    return _count_exceeding_limits(
        _read_documents_with_lag(spark, data_dir), col("lag_days"), "delay_days", "lost"
    )


def repeat_memory_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate count and amount that each candidate deduplication state TTL would miss.

    A duplicate is detected if its transaction id was last seen within the TTL. TTLs double starting from one minute.
    A TTL gets a row if it is the shortest that detects some duplicates; document_count is the number of those.
    """
    documents = (
        clean_documents(read_table(spark, data_dir, "transaction_docs"))
        .filter("transaction_id IS NOT NULL")
        .select("transaction_id", *DOCUMENT_ORDER, "amount")
    )
    with_previous = ordered_window(
        documents,
        ["transaction_id"],
        DOCUMENT_ORDER,
        before=previous_row("received_at"),
    )
    gap_minutes = ceil(
        (col("received_at") - col("before.received_at")).cast("decimal(18, 6)") / 60
    )
    # Round up to a power of two using the bit length, which is exact; log2 can be imprecise at powers of two.
    ttl_minutes = when(gap_minutes <= 1, 1).otherwise(
        F.pow(2, length(F.bin(gap_minutes - 1))).cast("long")
    )
    return _count_exceeding_limits(
        with_previous.filter("before IS NOT NULL"),
        ttl_minutes,
        "memory_minutes",
        "passed",
    )


def _count_exceeding_limits(
    documents: DataFrame, required_limit: Column, limit_name: str, prefix: str
) -> DataFrame:
    """Count documents per ``required_limit``, along with the count, share and amount of those needing a higher one."""
    # These unpartitioned windows hold one row per limit, so their size is bounded by the date range.
    by_limit = Window.orderBy(desc(limit_name))
    higher_limits = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    all_limits = by_limit.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    exceeding_count = coalesce(F.sum("document_count").over(higher_limits), lit(0))
    return (
        documents.groupBy(required_limit.alias(limit_name))
        .agg(
            count("*").alias("document_count"), F.sum(to_cents("amount")).alias("cents")
        )
        .select(
            limit_name,
            "document_count",
            exceeding_count.alias(f"{prefix}_count"),
            (exceeding_count / F.sum("document_count").over(all_limits)).alias(
                f"{prefix}_share"
            ),
            from_cents(coalesce(F.sum("cents").over(higher_limits), lit(0.0))).alias(
                f"{prefix}_amount"
            ),
        )
    )


def _read_documents_with_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dated documents with their arrival_date and lag_days.

    The newest date seen rises only now and then. Those moments are found by an aggregation and looked up
    per arrival day, so the documents are never sorted.
    """
    documents = (
        clean_documents(read_table(spark, data_dir, "transaction_docs"))
        .filter("transaction_date IS NOT NULL")
        .withColumns(
            {
                "arrival_date": col("received_at").cast("date"),
                "arrival": struct(*DOCUMENT_ORDER),
            }
        )
    )
    advances_so_far = F.filter(
        "rises", lambda advance: advance["since"] <= col("arrival")
    )
    max_date = greatest("newest_before", array_max(advances_so_far["transaction_date"]))
    with_advances = documents.join(
        materialize(_get_max_date_advances(documents)), "arrival_date"
    )
    return with_advances.withColumn("lag_days", datediff(max_date, "transaction_date"))


def _get_max_date_advances(documents: DataFrame) -> DataFrame:
    """Return each arrival day's advances in maximum transaction date (``rises``) and the maximum over prior days."""
    # Both windows hold at most one row per calendar day.
    within_day = Window.partitionBy("arrival_date").orderBy("since")
    prior_days = Window.orderBy("arrival_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        documents.groupBy("arrival_date", "transaction_date")
        .agg(F.min("arrival").alias("since"))
        .withColumn("newest", F.max("transaction_date").over(within_day))
        .filter("transaction_date = newest")
        .groupBy("arrival_date")
        .agg(
            collect_list(struct("since", "transaction_date")).alias("rises"),
            F.max("newest").alias("newest"),
        )
        .select(
            "arrival_date",
            "rises",
            F.max("newest").over(prior_days).alias("newest_before"),
        )
    )


def _value_or_zero(condition: Column, column_name: str) -> Column:
    return when(condition, col(column_name)).otherwise(0)
