"""Streaming aggregations: per category, per account and day, per minute, and the daily merchant leaderboard."""

from dataclasses import dataclass
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    lit,
    when,
    window,
)

from tallyflow import schemas
from tallyflow.functions.money import money_mean, money_sum, or_zero
from tallyflow.functions.times import interval_text, window_bounds
from tallyflow.operators.decode import parse
from tallyflow.operators.dedup import first_per_key
from tallyflow.operators.documents import decode_transactions, extract_transactions
from tallyflow.operators.ranking import top_n_per_group
from tallyflow.operators.rollups import (
    ACCOUNT_WINDOW_SCHEMA,
    DAY,
    rollup,
    totals_per_window,
    transaction_instant,
)
from tallyflow.schemas import (
    DATE,
    DOUBLE,
    DEDUP_KEY,
    INT,
    LONG,
    MESSAGE_ORDER,
    STRING,
    UTC_TIME,
)
from tallyflow.sinks.tables import KeyedTable, SnapshotTable, TotalsTable
from tallyflow.streaming.first_seen import (
    with_arrival_windows,
    first_seen,
    drop_local_duplicates,
)
from tallyflow.streaming.job import AppendJob, ForeachBatchJob, DeduplicatingJob

_TOTALS_SCHEMA = schemas.struct(total_amount=DOUBLE, transaction_count=LONG)
_TRAFFIC_SCHEMA = schemas.struct(
    window_start=UTC_TIME,
    window_end=UTC_TIME,
    message_count=LONG,
    byte_count=LONG,
    unreadable_count=LONG,
    total_amount=DOUBLE,
    avg_amount=DOUBLE,
)
_DATED_AMOUNT_SCHEMA = schemas.subset(
    schemas.DETAILS, ["transaction_id", "account_number", "transaction_date", "amount"]
)
_OUT_OF_WINDOW_SCHEMA = schemas.struct(
    schemas.MESSAGE_ID,
    schemas.struct(received_at=UTC_TIME),
    _DATED_AMOUNT_SCHEMA,
    days_late=INT,
)
_LEADERBOARD_SCHEMA = schemas.struct(
    transaction_date=DATE,
    merchant_rank=INT,
    merchant_name=STRING,
    transaction_count=LONG,
)


@dataclass
class CategoryTotals(DeduplicatingJob):
    """Maintains the total amount and count of deduplicated transactions, grouped by ``key``.

    Ordering only determines which duplicate is kept when they differ in ``key``, so late messages are not excluded.
    """

    key: Literal[
        "merchant_category", "merchant_name", "transaction_type", "currency"
    ] = "merchant_category"

    def __post_init__(self):
        schema = schemas.struct(schemas.struct(**{self.key: STRING}), _TOTALS_SCHEMA)
        self.table = TotalsTable(self.spark, self.path, schema, [self.key])

    @property
    def takes_late_rows(self) -> bool:
        return self.remember is None

    def transform(self, stream: DataFrame) -> DataFrame:
        transactions_df = decode_transactions(stream, [*DEDUP_KEY, self.key])
        projected_df = transactions_df.select(
            *dict.fromkeys([*DEDUP_KEY, self.key, *MESSAGE_ORDER])
        )
        return first_seen(projected_df, DEDUP_KEY, MESSAGE_ORDER, self.remember)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.table.add(rollup(batch_df, self.key), label)


@dataclass
class AccountDailyWindows(AppendJob):
    """Appends each account's daily total, mean and count when the window closes, then evicts the window's state.

    A transaction is included if it arrives on its date or up to ``late_days`` after it. A window closes when an
    included transaction is dated more than ``late_days`` later. Lateness is based on the message's arrival time
    rather than the watermark, so it is independent of batching and an invalid future date cannot close a window.
    """

    late_days: int = 1

    schema = ACCOUNT_WINDOW_SCHEMA

    def transform(self, stream: DataFrame) -> DataFrame:
        fields = [*DEDUP_KEY, "account_number"]
        on_time_df = (
            decode_transactions(stream, fields)
            .filter(_days_late().between(0, self.late_days))
            .withColumn("midnight", transaction_instant())
            .withWatermark("midnight", interval_text(self.late_days * DAY))
            .select(window("midnight", interval_text(DAY)), *fields, *MESSAGE_ORDER)
        )
        return totals_per_window(
            first_per_key(on_time_df, [*DEDUP_KEY, "window"], MESSAGE_ORDER)
        )


@dataclass
class OutOfWindowTransactions(AppendJob):
    """Appends the messages excluded from daily windows with the same ``late_days``, to identify days to restate.

    days_late is negative if the transaction is dated after its arrival, and null if it has no date.
    """

    late_days: int = 1

    schema = _OUT_OF_WINDOW_SCHEMA
    needs_order = False

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            decode_transactions(stream, _DATED_AMOUNT_SCHEMA.names)
            .withColumn("days_late", _days_late())
            .filter(
                col("days_late").isNull() | ~col("days_late").between(0, self.late_days)
            )
            .select(*_OUT_OF_WINDOW_SCHEMA.names)
        )


@dataclass
class TrafficWindows(ForeachBatchJob):
    """Maintains amounts and message, byte and unreadable counts per arrival-time window, including the open one."""

    length: timedelta = timedelta(minutes=1)

    def __post_init__(self):
        self.table = KeyedTable(
            self.spark, self.path, _TRAFFIC_SCHEMA, ["window_start"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        metrics_df = parse(stream, ["amount"]).select(
            "received_at",
            "readable",
            coalesce(F.length("value"), lit(0)).alias("bytes"),
            when(col("readable"), or_zero("amount")).alias("amount"),
        )
        return (
            with_arrival_windows(metrics_df, self.length)
            .groupBy("window")
            .agg(
                count("*").alias("message_count"),
                F.sum("bytes").alias("byte_count"),
                count_if(~col("readable")).alias("unreadable_count"),
                money_sum("amount").alias("total_amount"),
                money_mean("amount").alias("avg_amount"),
            )
            .select("*", *window_bounds())
            .drop("window")
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.table.upsert(batch_df, label)


@dataclass
class MerchantLeaderboard(ForeachBatchJob):
    """Maintains the top ``size`` merchants per transaction date, ranked by number of distinct transaction ids."""

    size: int = 10

    reads = "documents"
    needs_order = False

    def __post_init__(self):
        self.table = SnapshotTable(self.spark, self.path, _LEADERBOARD_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        transactions_df = (
            extract_transactions(stream)
            .select("transaction_id", "transaction_date", "merchant_name")
            .dropna()
        )
        return (
            drop_local_duplicates(transactions_df)
            .dropDuplicates()
            .groupBy("transaction_date", "merchant_name")
            .agg(count("*").alias("transaction_count"))
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        # Counts only increase, so only a day's previous top N and the merchants updated in this batch need ranking.
        candidates_df = (
            batch_df.unionByName(self.table.read(before=label).drop("merchant_rank"))
            .groupBy("transaction_date", "merchant_name")
            .agg(F.max("transaction_count").alias("transaction_count"))
        )
        order_by = [desc("transaction_count"), "merchant_name"]
        self.table.replace(
            top_n_per_group(
                candidates_df,
                ["transaction_date"],
                order_by,
                self.size,
                "merchant_rank",
            ),
            label,
        )


def _days_late() -> Column:
    return datediff(col("received_at").cast("date"), "transaction_date")
