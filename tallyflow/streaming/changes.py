"""Incremental totals over an upsert changelog, retracting the contribution of each superseded version."""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct, when

from tallyflow import schemas
from tallyflow.functions.money import INFINITY, finite_or_null, or_zero
from tallyflow.functions.times import month_start
from tallyflow.schemas import DATE, DOUBLE, LONG, STRING
from tallyflow.sinks.tables import TotalsTable
from tallyflow.streaming.job import ForeachBatchJob
from tallyflow.streaming.state import (
    aggregate_by_key,
    decode_version_payload,
    encode_version,
)

_GROUP_KEY_SCHEMA = schemas.struct(month=DATE, merchant_category=STRING)
_GROUP_AMOUNT_SCHEMA = schemas.struct(_GROUP_KEY_SCHEMA, amount=DOUBLE)
_VERSION_SCHEMA = schemas.struct(transaction_id=STRING, version=STRING)
# Infinite amounts are counted rather than summed, because infinity cannot be retracted from a sum by subtraction.
_TOTALS_SCHEMA = schemas.struct(
    _GROUP_KEY_SCHEMA,
    finite_amount=DOUBLE,
    transaction_count=LONG,
    plus_infinite=LONG,
    minus_infinite=LONG,
)


@dataclass
class MonthlyTotalsFromChanges(ForeachBatchJob):
    """Maintains the total amount and count per month and category over each transaction's current version.

    The totals are seeded once from the stored table at ``history``. A change is applied if its epoch is greater
    than the current version's, so duplicate and out-of-order changes are safe.
    """

    history: str = field(kw_only=True)

    reads = "changes"
    needs_order = False

    def __post_init__(self):
        self.table = TotalsTable(
            self.spark, self.path, _TOTALS_SCHEMA, _GROUP_KEY_SCHEMA.names
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        seed_df = self.seed(
            self.history,
            lambda df: _to_versioned_rows(df, lit(-(2**63))),
            _VERSION_SCHEMA,
        )
        return aggregate_by_key(
            seed_df.union(_to_versioned_rows(stream, col("epoch_id"))),
            "transaction_id",
            "max",
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        deltas = array_compact(
            array(
                _totals_delta("after.version", 1), _totals_delta("before.version", -1)
            )
        )
        self.table.add(batch_df.select(inline(deltas)), label)

    def read(self) -> DataFrame:
        total = (
            F.round("finite_amount", 2)
            + when(col("plus_infinite") > 0, INFINITY).otherwise(0)
            - when(col("minus_infinite") > 0, INFINITY).otherwise(0)
        )
        non_empty_groups = self.table.read().filter("transaction_count > 0")
        return non_empty_groups.select(
            *_GROUP_KEY_SCHEMA.names, total.alias("total_amount"), "transaction_count"
        )


def _to_versioned_rows(df: DataFrame, epoch: Column) -> DataFrame:
    payload = struct(
        month_start("transaction_date"), "merchant_category", or_zero("amount")
    ).cast(_GROUP_AMOUNT_SCHEMA)
    return df.select(
        "transaction_id", encode_version([epoch], payload).alias("version")
    )


def _totals_delta(version_col: str, sign: int) -> Column:
    """Return a version's delta to its group's totals (a retraction if ``sign`` is -1), or null for a null version."""
    payload = decode_version_payload(col(version_col), _GROUP_AMOUNT_SCHEMA)
    amount = payload["amount"]
    infinity_counts = [
        when(amount == infinity, sign).otherwise(0)
        for infinity in (INFINITY, -INFINITY)
    ]
    group_keys = [payload[name] for name in _GROUP_KEY_SCHEMA.names]
    delta = struct(
        *group_keys, or_zero(finite_or_null(amount)) * sign, lit(sign), *infinity_counts
    )
    return when(col(version_col).isNotNull(), delta.cast(_TOTALS_SCHEMA))
