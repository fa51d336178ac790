"""Fraud rates computed incrementally from two streams: transactions and their fraud review verdicts."""

from dataclasses import KW_ONLY, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    lit,
    lower,
    struct,
    try_divide,
    unix_micros,
    when,
)

from tallyflow import schemas
from tallyflow.functions.money import finite_or_null, or_zero
from tallyflow.functions.times import to_instant
from tallyflow.operators.decode import decode
from tallyflow.schemas import BOOLEAN, DOUBLE, LONG, MESSAGE_ORDER, REPORT_ORDER, STRING
from tallyflow.sinks.tables import TotalsTable
from tallyflow.sources.replay import to_literal_glob
from tallyflow.streaming.job import ForeachBatchJob
from tallyflow.streaming.state import (
    aggregate_by_key,
    decode_version_payload,
    encode_version,
)

_GROUP_KEY_SCHEMA = schemas.struct(merchant_name=STRING, currency=STRING)
_CHARGE_SCHEMA = schemas.struct(_GROUP_KEY_SCHEMA, amount=DOUBLE)
_VERDICT_SCHEMA = schemas.struct(is_fraud=BOOLEAN)
_TOTALS_SCHEMA = schemas.struct(
    _GROUP_KEY_SCHEMA, transaction_count=LONG, fraud_count=LONG, fraud_amount=DOUBLE
)


@dataclass
class MerchantFraudRates(ForeachBatchJob):
    """Maintains the fraud rate and amount per merchant and currency, streaming verdicts from the ``reports`` path.

    Each lowercased transaction id uses its latest document and latest verdict. Either may arrive first, and when one is
    superseded, its contribution is retracted.
    """

    _: KW_ONLY
    reports: str
    max_report_files: int = 1000

    needs_order = False

    def __post_init__(self):
        self.table = TotalsTable(
            self.spark, self.path, _TOTALS_SCHEMA, _GROUP_KEY_SCHEMA.names
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        key = lower("transaction_id").alias("transaction_id")
        charge = struct(
            *_GROUP_KEY_SCHEMA.names, or_zero(finite_or_null("amount")).alias("amount")
        )
        charges = decode(stream, ["transaction_id", *_CHARGE_SCHEMA.names]).select(
            key,
            encode_version(_numeric_sort_keys(*MESSAGE_ORDER), charge).alias("charge"),
        )
        reader = self.spark.readStream.schema(schemas.FRAUD_REPORT).option(
            "maxFilesPerTrigger", self.max_report_files
        )
        verdict = encode_version(
            _numeric_sort_keys(*REPORT_ORDER),
            struct((col("verdict") == "fraud").alias("is_fraud")),
        )
        verdicts = reader.parquet(to_literal_glob(self.reports)).filter(
            "verdict IS NOT NULL"
        )
        combined_df = charges.unionByName(
            verdicts.select(key, verdict.alias("verdict")), allowMissingColumns=True
        )
        return aggregate_by_key(
            combined_df.filter("transaction_id IS NOT NULL"), "transaction_id", "max"
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        deltas = array_compact(
            array(_totals_delta("after", 1), _totals_delta("before", -1))
        )
        self.table.add(batch_df.select(inline(deltas)), label)

    def read(self) -> DataFrame:
        rate = try_divide("fraud_count", "transaction_count").alias("fraud_rate")
        amount = F.round("fraud_amount", 2).alias("fraud_amount")
        non_empty_groups = self.table.read().filter("transaction_count > 0")
        return non_empty_groups.select(
            *_GROUP_KEY_SCHEMA.names, "transaction_count", "fraud_count", rate, amount
        )


def _numeric_sort_keys(time_col: str, *tiebreakers: str) -> list[Column]:
    return [unix_micros(to_instant(time_col)), *map(col, tiebreakers)]


def _totals_delta(state_col: str, sign: int) -> Column:
    """Return a transaction's contribution to its group's totals times ``sign``, or null if it has no document yet."""
    charge = decode_version_payload(col(f"{state_col}.charge"), _CHARGE_SCHEMA)
    verdict = decode_version_payload(col(f"{state_col}.verdict"), _VERDICT_SCHEMA)
    fraud_count_delta = when(verdict["is_fraud"], sign).otherwise(0)
    delta = struct(
        *[charge[name] for name in _GROUP_KEY_SCHEMA.names],
        lit(sign),
        fraud_count_delta,
        fraud_count_delta * charge["amount"],
    )
    return when(col(f"{state_col}.charge").isNotNull(), delta.cast(_TOTALS_SCHEMA))
