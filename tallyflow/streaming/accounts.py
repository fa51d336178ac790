"""Streaming aggregations per account.

Data may be heavily skewed by account, so none of these jobs shuffles all of an account's rows to a single task.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tallyflow import schemas
from tallyflow.functions.items import BASKET_TOTAL_FIELDS
from tallyflow.functions.money import is_finite, from_cents_rounded, to_cents
from tallyflow.functions.times import strict_date
from tallyflow.operators.decode import decode
from tallyflow.operators.dedup import last_per_key
from tallyflow.operators.documents import decode_transactions, extract_transactions
from tallyflow.operators.joins import null_safe_join
from tallyflow.operators.ordered import ordered_window, running_sum
from tallyflow.operators.summaries import (
    BASKET_SCHEMA,
    PAGE_CHARS,
    aggregate_baskets,
    basket_columns,
    paginate_baskets,
    finalize_baskets,
)
from tallyflow.schemas import (
    DATE,
    DOUBLE,
    DEDUP_KEY,
    LONG,
    MESSAGE_ORDER,
    STRING,
    UTC_TIME,
)
from tallyflow.sinks.tables import AppendTable, KeyedTable, TotalsTable
from tallyflow.storage import materialize
from tallyflow.streaming.first_seen import first_seen_unaggregated
from tallyflow.streaming.job import ForeachBatchJob, DeduplicatingJob
from tallyflow.streaming.state import aggregate_by_key

_ACCOUNT_KEY_SCHEMA = schemas.struct(account_number=STRING)
_ITEM_TOTALS_SCHEMA = schemas.struct(
    _ACCOUNT_KEY_SCHEMA, total_price_spent=DOUBLE, total_quantity_bought=LONG
)
_ACCOUNT_BASKET_SCHEMA = schemas.struct(
    _ACCOUNT_KEY_SCHEMA, schemas.subset(schemas.MESSAGE, MESSAGE_ORDER), BASKET_SCHEMA
)
_RUNNING_TOTAL_SCHEMA = schemas.struct(
    schemas.subset(
        schemas.LANDED_DOCUMENT, ["transaction_id", "account_number", "amount"]
    ),
    running_total=DOUBLE,
    running_count=LONG,
)
_BALANCE_SCHEMA = schemas.struct(
    _ACCOUNT_KEY_SCHEMA,
    currency=STRING,
    balance=DOUBLE,
    transaction_id=STRING,
    transaction_date=DATE,
    received_at=UTC_TIME,
)


@dataclass
class AccountSummaries(ForeachBatchJob):
    """Maintains each account's totals and product list, in arrival order. Messages are not deduplicated.

    Each batch increments the totals of the affected accounts and appends its baskets. Product lists are unbounded,
    so they are assembled from the baskets at read time instead of being rewritten.
    """

    needs_order = False

    def __post_init__(self):
        self.table = TotalsTable(
            self.spark,
            f"{self.path}/totals",
            _ITEM_TOTALS_SCHEMA,
            _ACCOUNT_KEY_SCHEMA.names,
        )
        self._baskets = AppendTable(
            self.spark, f"{self.path}/baskets", _ACCOUNT_BASKET_SCHEMA
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        decoded_df = decode_transactions(
            stream_df, [*_ACCOUNT_KEY_SCHEMA.names, *BASKET_TOTAL_FIELDS]
        )
        return decoded_df.select(
            *_ACCOUNT_KEY_SCHEMA.names, *MESSAGE_ORDER, *basket_columns()
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        baskets_df = materialize(batch_df)
        self._baskets.append(baskets_df, label)
        self.table.add(finalize_baskets(baskets_df), label)

    def read(self) -> DataFrame:
        products_df = aggregate_baskets(
            self._pages(PAGE_CHARS), _ACCOUNT_KEY_SCHEMA.names, ["page"]
        )
        return (
            null_safe_join(
                self.table.read(),
                products_df.select(*_ACCOUNT_KEY_SCHEMA.names, "names"),
                _ACCOUNT_KEY_SCHEMA.names,
            )
            .withColumn("products_list", coalesce("names", lit("")))
            .select(*_ACCOUNT_KEY_SCHEMA.names, *schemas.BASKET_TOTALS.names)
        )

    def read_pages(self, page_chars: int = PAGE_CHARS) -> DataFrame:
        """Return the summaries in bounded pages, for product lists that exceed the 2 GB limit on a single value."""
        return finalize_baskets(self._pages(page_chars))

    def _pages(self, page_chars: int) -> DataFrame:
        return paginate_baskets(
            self._baskets.read(), _ACCOUNT_KEY_SCHEMA.names, MESSAGE_ORDER, page_chars
        )


@dataclass
class RunningTotals(DeduplicatingJob):
    """Appends each deduplicated transaction with its account's running total and count, in arrival order."""

    reads = "documents"

    def __post_init__(self):
        self.table = AppendTable(
            self.spark, self.path, schemas.struct(self.identity, _RUNNING_TOTAL_SCHEMA)
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        transactions_df = extract_transactions(stream_df).select(
            *DEDUP_KEY, *self.arrival_order, *_ACCOUNT_KEY_SCHEMA.names
        )
        deduped_df = first_seen_unaggregated(
            transactions_df, DEDUP_KEY, self.arrival_order, self.remember
        )
        entries_df = deduped_df.withColumns(
            {"cents": to_cents("amount"), "entries": lit(1).cast(LONG)}
        )
        totals_df = aggregate_by_key(
            entries_df.select("account_number", "cents", "entries"),
            "account_number",
            "sum",
        )
        # Restore NaN totals (from summing +inf and -inf), which the pandas conversion turns into null.
        opening_cents = coalesce("before.cents", lit(math.nan)).alias("cents")
        opening_totals_df = totals_df.where("before.entries > 0").select(
            "account_number", opening_cents, "before.entries"
        )
        return entries_df.drop("merchant_name", "transaction_date").unionByName(
            opening_totals_df, allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        # An account's opening totals row has a null arrival time, so it sorts before the new transactions.
        running_totals_df = ordered_window(
            materialize(batch_df),
            _ACCOUNT_KEY_SCHEMA.names,
            self.arrival_order,
            running_total=running_sum("cents"),
            running_count=running_sum("entries"),
        )
        new_transactions_df = running_totals_df.where("received_at IS NOT NULL")
        self.table.append(
            new_transactions_df.withColumn(
                "running_total", from_cents_rounded("running_total")
            ),
            label,
        )


@dataclass
class LatestBalances(ForeachBatchJob):
    """Maintains the latest balance per account and currency by transaction date, so late data cannot roll it back."""

    needs_order = False

    def __post_init__(self):
        self.table = KeyedTable(
            self.spark, self.path, _BALANCE_SCHEMA, ["account_number", "currency"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        keys = self.table.keys
        balances_df = (
            decode(
                stream_df,
                [
                    *keys,
                    "transaction_id",
                    "transaction_date",
                    "balance_after_transaction",
                ],
            )
            .withColumnRenamed("balance_after_transaction", "balance")
            .withColumn("transaction_date", strict_date("transaction_date"))
            .where(is_finite("balance"))
            .where("account_number IS NOT NULL AND transaction_date IS NOT NULL")
            .select(*_BALANCE_SCHEMA.names, *schemas.MESSAGE_ID.names)
        )
        return last_per_key(balances_df, keys, ["transaction_date", *MESSAGE_ORDER])

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.table.upsert(batch_df, label)
