"""Streaming checks for fraud review: transaction velocity, pass-through payments, new locations and anomaly scores."""

from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    lower,
    struct,
    trim,
)

from tallyflow import schemas
from tallyflow.functions.money import is_positive
from tallyflow.functions.times import pane_start, time_bucket, window_bounds
from tallyflow.operators import anomalies
from tallyflow.operators.anomalies import (
    CATEGORICAL_FEATURES,
    BASELINE_SCHEMAS,
    SCORED_SCHEMA,
    SCORED_FIELDS,
)
from tallyflow.operators.decode import decode
from tallyflow.operators.documents import decode_transactions
from tallyflow.operators.joins import null_safe_join
from tallyflow.schemas import (
    DOUBLE,
    LONG,
    MESSAGE_ORDER,
    OUTFLOW_TYPES,
    STRING,
    UTC_TIME,
)
from tallyflow.sinks.tables import AppendTable, KeyedTable, SnapshotTable
from tallyflow.storage import materialize
from tallyflow.streaming.first_seen import (
    with_arrival_windows,
    first_seen,
    first_seen_with_lookup,
    drop_local_duplicates,
)
from tallyflow.streaming.job import ForeachBatchJob, DeduplicatingJob

_VELOCITY_KEY_SCHEMA = schemas.struct(account_number=STRING, window_start=UTC_TIME)
_VELOCITY_ALERT_SCHEMA = schemas.struct(
    _VELOCITY_KEY_SCHEMA,
    window_end=UTC_TIME,
    transaction_count=LONG,
    location_count=LONG,
)

_PAIR_JOIN_KEY_SCHEMA = schemas.struct(
    account_number=STRING, currency=STRING, amount=DOUBLE
)
_CASH_FLOW_SCHEMA = schemas.struct(
    _PAIR_JOIN_KEY_SCHEMA,
    transaction_id=STRING,
    transaction_type=STRING,
    received_at=UTC_TIME,
)
_PAIR_SCHEMA = schemas.struct(
    schemas.struct(deposit_id=STRING, outflow_id=STRING),
    _PAIR_JOIN_KEY_SCHEMA,
    deposit_at=UTC_TIME,
    outflow_at=UTC_TIME,
)

_ACCOUNT_TOWN_SCHEMA = schemas.struct(account_number=STRING, town=STRING)
_NEW_TOWN_SCHEMA = schemas.struct(
    _ACCOUNT_TOWN_SCHEMA,
    transaction_id=STRING,
    received_at=UTC_TIME,
    known_town_count=LONG,
)
# One row per account and town, plus one row per account with a null town that holds the town count.
_KNOWN_TOWN_SCHEMA = schemas.struct(_ACCOUNT_TOWN_SCHEMA, known_town_count=LONG)

# One row per account and categorical feature value, plus one with a null habit that holds account-level statistics.
_BASELINE_SCHEMA = schemas.struct(
    BASELINE_SCHEMAS["habits"], BASELINE_SCHEMAS["accounts"]
)


@dataclass
class VelocityAlerts(ForeachBatchJob):
    """Alerts when an account has ``threshold`` or more distinct transactions within a sliding window.

    An alert is written as soon as the threshold is reached, and its counts are updated while the window is open.
    Each distinct value has its own state row, so a busy account's window is distributed across the cluster.
    """

    threshold: int = 4
    length: timedelta = timedelta(minutes=10)
    slide: timedelta = timedelta(minutes=5)

    reads = "documents"

    def __post_init__(self):
        self.table = KeyedTable(
            self.spark, self.path, _VELOCITY_ALERT_SCHEMA, _VELOCITY_KEY_SCHEMA.names
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        stacked_values = expr(
            "stack(2, transaction_id, NULL, NULL, location) AS (transaction_id, location)"
        )
        valid_df = stream.filter(
            "account_number IS NOT NULL AND transaction_id IS NOT NULL"
        )
        pane = pane_start("received_at", self.length, self.slide).alias("received_at")
        events = drop_local_duplicates(
            valid_df.select("account_number", pane, stacked_values)
        )
        return (
            with_arrival_windows(events, self.length, self.slide)
            .select("account_number", "window", "transaction_id", "location")
            .dropDuplicates()
            .groupBy("account_number", "window")
            .agg(
                count("transaction_id").alias("transaction_count"),
                count("location").alias("location_count"),
            )
            .filter(col("transaction_count") >= self.threshold)
            .select(
                "account_number",
                *window_bounds(),
                "transaction_count",
                "location_count",
            )
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.table.upsert(batch_df, label)


@dataclass
class DepositOutflowPairs(DeduplicatingJob):
    """Appends each pair of a deposit and an equal outflow from the same account at most ``within`` later.

    Only the first document per transaction id is used. Cash flows are retained in state while they can still match.
    """

    within: timedelta = timedelta(hours=1)

    reads = "documents"

    def __post_init__(self):
        self.table = AppendTable(self.spark, self.path, _PAIR_SCHEMA)
        self._recent = self.carried(AppendTable, "movements", _CASH_FLOW_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        valid_df = stream.filter("transaction_id IS NOT NULL").select(
            *_CASH_FLOW_SCHEMA.names, *self.identity.names
        )
        return (
            first_seen(valid_df, ["transaction_id"], self.arrival_order, self.remember)
            .filter("account_number IS NOT NULL AND currency IS NOT NULL")
            .filter(
                is_positive("amount")
                & col("transaction_type").isin("deposit", *OUTFLOW_TYPES)
            )
            .select(*_CASH_FLOW_SCHEMA.names)
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        new_df = materialize(batch_df)
        lookback_start = new_df.agg(F.min("received_at") - self.within).scalar()
        previous_df = self._recent.read(before=label).filter(
            col("received_at") >= lookback_start
        )
        # Every pair has at least one side from this batch, so none can have been written before.
        self.table.append(
            self._pairs(new_df.union(previous_df), new_df).union(
                self._pairs(new_df, previous_df)
            ),
            label,
        )
        self._recent.append(
            self._still_pairable(new_df), label, keep=self._still_pairable
        )

    def _pairs(
        self, deposit_candidates: DataFrame, outflow_candidates: DataFrame
    ) -> DataFrame:
        """Range-join deposits to outflows, limiting each deposit's candidates to its own time bucket and the next."""
        bucket = time_bucket("received_at", self.within)
        deposits = deposit_candidates.filter("transaction_type = 'deposit'").select(
            *_PAIR_JOIN_KEY_SCHEMA.names,
            col("transaction_id").alias("deposit_id"),
            col("received_at").alias("deposit_at"),
            explode(array(bucket, bucket + 1)).alias("slot"),
        )
        outflows = outflow_candidates.filter(
            col("transaction_type").isin(*OUTFLOW_TYPES)
        ).select(
            *_PAIR_JOIN_KEY_SCHEMA.names,
            col("transaction_id").alias("outflow_id"),
            col("received_at").alias("outflow_at"),
            bucket.alias("slot"),
        )
        return (
            deposits.join(outflows, [*_PAIR_JOIN_KEY_SCHEMA.names, "slot"])
            .filter(
                col("outflow_at").between(
                    col("deposit_at"), col("deposit_at") + self.within
                )
            )
            .select(*_PAIR_SCHEMA.names)
        )

    def _still_pairable(self, cash_flows: DataFrame) -> DataFrame:
        return cash_flows.filter(
            col("received_at")
            >= cash_flows.agg(F.max("received_at") - self.within).scalar()
        )


@dataclass
class NewLocationAlerts(ForeachBatchJob):
    """Alerts the first time an account is seen in a town that is not in its stored history.

    Known towns are loaded once, on the first start, from the stored table at ``history``.
    Accounts with no known towns raise no alerts.
    """

    history: str = field(kw_only=True)

    def __post_init__(self):
        self.table = AppendTable(self.spark, self.path, _NEW_TOWN_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        with_town_df = _with_town(
            decode(stream, ["account_number", "location", "transaction_id"])
        )
        events = with_town_df.select(
            *_ACCOUNT_TOWN_SCHEMA.names, "transaction_id", *MESSAGE_ORDER
        )
        known_towns = self.seed(self.history, _get_known_towns, _KNOWN_TOWN_SCHEMA)
        requested_keys = array(
            struct("account_number", "town"),
            struct("account_number", lit(None).alias("town")),
        )
        return first_seen_with_lookup(
            events,
            _ACCOUNT_TOWN_SCHEMA.names,
            MESSAGE_ORDER,
            known_towns,
            _ACCOUNT_TOWN_SCHEMA.names,
            requested_keys,
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        events, known_towns = _split_first_seen_and_lookup(batch_df)
        new_towns = events.join(known_towns, _ACCOUNT_TOWN_SCHEMA.names, "left_anti")
        self.table.append(
            null_safe_join(
                new_towns,
                known_towns.filter("town IS NULL").drop("town"),
                ["account_number"],
            ),
            label,
        )


@dataclass
class AnomalyScores(ForeachBatchJob):
    """Appends every new transaction with an anomaly score relative to its account's history.

    Baselines are fitted once, on the first start, from the stored table at ``history``.
    """

    history: str = field(kw_only=True)

    def __post_init__(self):
        self.table = AppendTable(self.spark, self.path, SCORED_SCHEMA)
        self._everyone = self.carried(
            SnapshotTable, "everyone", BASELINE_SCHEMAS["everyone"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        fields = [*schemas.DEDUP_KEY, *SCORED_FIELDS]
        lookup_key_cols = ["account_number", "habit", "value"]
        transactions = decode_transactions(stream, fields).select(
            *fields, *MESSAGE_ORDER
        )
        feature_values = {
            feature: anomalies.feature_value(feature)
            for feature in CATEGORICAL_FEATURES
        } | {None: lit(None)}
        requested_keys = array(
            *[
                struct("account_number", lit(feature), value)
                for feature, value in feature_values.items()
            ]
        )
        baselines = self.seed(self.history, self._learn, _BASELINE_SCHEMA)
        return first_seen_with_lookup(
            transactions,
            schemas.DEDUP_KEY,
            MESSAGE_ORDER,
            baselines,
            lookup_key_cols,
            requested_keys,
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        new_df, lookup_df = _split_first_seen_and_lookup(batch_df)
        account_baselines = lookup_df.filter("habit IS NULL").select(
            *BASELINE_SCHEMAS["accounts"].names
        )
        baselines = anomalies.Baselines(
            lookup_df, account_baselines, self._everyone.read()
        )
        self.table.append(anomalies.score_anomalies(new_df, baselines), label)

    def _learn(self, stored: DataFrame) -> DataFrame:
        baselines = anomalies.fit_baselines(stored)
        self._everyone.replace(baselines.everyone)
        return baselines.habits.unionByName(
            baselines.accounts, allowMissingColumns=True
        )


def _split_first_seen_and_lookup(batch_df: DataFrame) -> list[DataFrame]:
    materialized_df = materialize(batch_df)
    return [
        materialized_df.filter(col(struct_col).isNotNull()).select(f"{struct_col}.*")
        for struct_col in ("first", "fact")
    ]


def _get_known_towns(stored: DataFrame) -> DataFrame:
    towns = _with_town(stored).select(*_ACCOUNT_TOWN_SCHEMA.names).distinct()
    counts = towns.groupBy("account_number").agg(count("*").alias("known_town_count"))
    return towns.unionByName(counts, allowMissingColumns=True)


def _with_town(df: DataFrame) -> DataFrame:
    with_town_df = df.withColumn("town", trim(lower("location"))).drop("location")
    return with_town_df.filter("account_number IS NOT NULL AND town <> ''")
