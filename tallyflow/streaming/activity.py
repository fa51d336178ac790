"""Streaming sessionization and account inactivity detection.

Both jobs pre-aggregate each batch to one row per account and time bucket, with the bucket size equal to the gap
threshold. A gap above the threshold cannot fall within one bucket, so later steps only process buckets, which are
few even for the busiest account. Spark's ``session_window`` would instead sort all of an account's rows in one task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    explode,
    lag,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyflow import schemas
from tallyflow.functions.times import time_bucket, to_instant, to_utc_time
from tallyflow.operators.joins import null_safe_join
from tallyflow.schemas import LONG, STRING, UTC_TIME
from tallyflow.sinks.tables import AppendTable, KeyedTable, SnapshotTable
from tallyflow.storage import materialize
from tallyflow.streaming.job import ForeachBatchJob
from tallyflow.streaming.state import pre_aggregate

_SESSION_KEY_SCHEMA = schemas.struct(account_number=STRING, session_start=UTC_TIME)
_SESSION_SCHEMA = schemas.struct(
    _SESSION_KEY_SCHEMA,
    session_end=UTC_TIME,
    document_count=LONG,
    transaction_count=LONG,
    merchant_count=LONG,
)
# One distinct value seen in a session, and the name of the count column it contributes to.
_SESSION_MEMBER_SCHEMA = schemas.struct(
    _SESSION_KEY_SCHEMA, counted_in=STRING, member=STRING
)
_DISTINCT_COUNT_COLUMNS = {
    "transaction_count": "transaction_id",
    "merchant_count": "merchant_name",
}

_LAST_SEEN_SCHEMA = schemas.struct(account_number=STRING, last_seen_at=UTC_TIME)
_INACTIVITY_SCHEMA = schemas.struct(_LAST_SEEN_SCHEMA, resumed_at=UTC_TIME)
_INACTIVITY_MICROS_SCHEMA = schemas.struct(
    _INACTIVITY_SCHEMA, last_seen_at=LONG, resumed_at=LONG
)
_INACTIVITY_STATE_SCHEMA = schemas.struct(
    last_seen_at=LONG, is_announced=schemas.BOOLEAN
)
# Watermark delay, so that rows whose timestamp ties with the previous batch are not dropped as late.
_TIMER_MARGIN_MILLIS = 2


@dataclass
class AccountSessions(ForeachBatchJob):
    """Maintains a table of open and closed account sessions. A session ends after more than ``gap`` of inactivity.

    A busy account's session may never end, so its distinct transaction ids and merchants are stored as rows
    in a state table rather than in a single value. State is retained only for open sessions and their members.
    """

    gap: timedelta = timedelta(minutes=30)

    reads = "documents"

    def __post_init__(self):
        self.table = KeyedTable(
            self.spark, self.path, _SESSION_SCHEMA, _SESSION_KEY_SCHEMA.names
        )
        self.open_sessions = self.carried(SnapshotTable, "open", _SESSION_SCHEMA)
        self.open_members = self.carried(AppendTable, "members", _SESSION_MEMBER_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        bucket = time_bucket("received_at", self.gap).alias("slot")
        valid_df = stream.where("account_number IS NOT NULL")
        return valid_df.select(
            "account_number", "received_at", bucket, *_DISTINCT_COUNT_COLUMNS.values()
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        previously_open = self.open_sessions.read(before=label)
        buckets = _aggregate_active_slots(batch_df)
        partial_sessions = materialize(
            self._link(buckets.unionByName(previously_open, allowMissingColumns=True))
        )
        members = _get_session_members(batch_df, partial_sessions)
        new_members = materialize(
            members.join(
                self.open_members.read(before=label),
                _SESSION_MEMBER_SCHEMA.names,
                "left_anti",
            )
        )
        sessions = materialize(_merge_partial_sessions(partial_sessions, new_members))
        max_event_time = sessions.agg(F.max("session_end")).scalar()
        still_open = sessions.where(col("session_end") + self.gap >= max_event_time)

        self.table.upsert(sessions.where("changed"), label)
        self.open_sessions.replace(still_open, label)
        self.open_members.append(
            new_members.join(still_open, _SESSION_KEY_SCHEMA.names, "left_semi"),
            label,
            keep=lambda existing_df: existing_df.join(
                previously_open, _SESSION_KEY_SCHEMA.names, "left_semi"
            ),
        )

    def _link(self, partial_sessions: DataFrame) -> DataFrame:
        """Assign each partial session (an active bucket or a previously open session) its merged session's start."""
        account_window = Window.partitionBy("account_number").orderBy(
            "session_start", "slot"
        )
        continues_session = (
            col("session_start") <= lag("session_end").over(account_window) + self.gap
        )
        starts_df = partial_sessions.withColumn(
            "start", when(continues_session, None).otherwise(col("session_start"))
        )
        return starts_df.withColumn(
            "session_start", F.max("start").over(account_window)
        ).drop("start")


@dataclass
class DormantAccounts(ForeachBatchJob):
    """Maintains a table of periods in which an account was inactive for longer than ``silence``.

    A period is recorded as soon as any document advances event time past the threshold, and its
    resumed_at is set when the account becomes active again. Processing time is not used.
    """

    silence: timedelta = timedelta(days=14)

    reads = "documents"

    def __post_init__(self):
        self.table = KeyedTable(
            self.spark, self.path, _INACTIVITY_SCHEMA, _LAST_SEEN_SCHEMA.names
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        # Also emit every document under a null account key, whose last_seen_at tracks the stream's max event time.
        account = explode(array("account_number", lit(None))).alias("account_number")
        received_micros = unix_micros(to_instant("received_at"))
        bucket = time_bucket("received_at", self.silence).alias("slot")
        events = stream.select(
            account,
            bucket,
            received_micros.alias("first"),
            received_micros.alias("last"),
        )
        buckets = pre_aggregate(
            events, ["account_number", "slot"], {"first": "min", "last": "max"}
        )
        timestamp_cols = {
            name: to_utc_time(timestamp_micros(name))
            for name in ("last_seen_at", "resumed_at")
        }
        return _detect_inactivity_gaps(
            buckets, self.silence // timedelta.resolution
        ).withColumns(timestamp_cols)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.table.upsert(batch_df, label)

    def read(self) -> DataFrame:
        gaps = self.table.read()
        max_event_time = (
            gaps.where("account_number IS NULL").agg(F.max("last_seen_at")).scalar()
        )
        exceeds_threshold = (
            coalesce("resumed_at", max_event_time) > col("last_seen_at") + self.silence
        )
        return gaps.where("account_number IS NOT NULL").where(exceeds_threshold)


def _detect_inactivity_gaps(buckets: DataFrame, threshold_micros: int) -> DataFrame:
    """Emit each account's candidate inactivity gaps when its state times out and again when activity resumes.

    Timeouts have millisecond precision, so they are set slightly early. The exact threshold is applied on read.
    """

    def update_account_state(
        key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        last_seen, gap_emitted = state.get if state.exists else (None, False)
        gaps = []
        for first, last in sorted(
            span for pdf in pdfs for span in pdf[["first", "last"]].to_numpy().tolist()
        ):
            if last_seen is not None and (
                gap_emitted or first > last_seen + threshold_micros
            ):
                gaps.append([*key, last_seen, first])
            last_seen = last if last_seen is None else max(last_seen, last)
            gap_emitted = False
        if state.hasTimedOut or key == (None,):
            gaps.append([*key, last_seen, None])
        state.update((last_seen, state.hasTimedOut))
        if not state.hasTimedOut:
            timeout_millis = (
                (last_seen + threshold_micros) // 1000 - _TIMER_MARGIN_MILLIS - 1
            )
            state.setTimeoutTimestamp(
                max(timeout_millis, state.getCurrentWatermarkMs() + 1)
            )
        if gaps:
            yield pd.DataFrame(
                gaps, columns=_INACTIVITY_MICROS_SCHEMA.names, dtype=object
            )

    timestamped_df = buckets.withColumn("arrival", timestamp_micros("last"))
    by_account = timestamped_df.withWatermark(
        "arrival", f"{_TIMER_MARGIN_MILLIS} milliseconds"
    ).groupBy("account_number")
    return by_account.applyInPandasWithState(
        update_account_state,
        _INACTIVITY_MICROS_SCHEMA,
        _INACTIVITY_STATE_SCHEMA,
        "update",
        GroupStateTimeout.EventTimeTimeout,
    )


def _aggregate_active_slots(documents: DataFrame) -> DataFrame:
    return documents.groupBy("account_number", "slot").agg(
        F.min("received_at").alias("session_start"),
        F.max("received_at").alias("session_end"),
        count("*").alias("document_count"),
    )


def _get_session_members(
    documents: DataFrame, partial_sessions: DataFrame
) -> DataFrame:
    """Return the distinct transaction ids and merchants in ``documents`` for each session."""
    join_keys = ["account_number", "slot"]
    member_map = create_map(
        *[
            arg
            for count_col, source_col in _DISTINCT_COUNT_COLUMNS.items()
            for arg in (lit(count_col), source_col)
        ]
    )
    return (
        null_safe_join(
            documents, partial_sessions.select(*join_keys, "session_start"), join_keys
        )
        .select(
            *_SESSION_KEY_SCHEMA.names,
            explode(member_map).alias("counted_in", "member"),
        )
        .where("member IS NOT NULL")
        .distinct()
    )


def _merge_partial_sessions(
    partial_sessions: DataFrame, new_members: DataFrame
) -> DataFrame:
    """Aggregate partial sessions to one row per session, flagged as ``changed`` if the batch added to it."""
    increments = [
        (col("counted_in") == count_col).cast(LONG).alias(count_col)
        for count_col in _DISTINCT_COUNT_COLUMNS
    ]
    counts = [
        coalesce(F.sum(count_col), lit(0)).alias(count_col)
        for count_col in ("document_count", *_DISTINCT_COUNT_COLUMNS)
    ]
    return (
        partial_sessions.unionByName(
            new_members.select(*_SESSION_KEY_SCHEMA.names, *increments),
            allowMissingColumns=True,
        )
        .groupBy(*_SESSION_KEY_SCHEMA.names)
        .agg(
            F.max("session_end").alias("session_end"),
            *counts,
            (count("slot") > 0).alias("changed"),
        )
    )
