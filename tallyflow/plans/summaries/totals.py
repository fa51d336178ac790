"""Amount totals, always computed over deduplicated transactions."""

from pyspark.sql import DataFrame, SparkSession

from tallyflow.operators import rollups
from tallyflow.operators.dedup import deduplicate_transactions
from tallyflow.operators.documents import decode_transactions, extract_transactions
from tallyflow.schemas import DEDUP_KEY, MESSAGE_ID, MESSAGE_ORDER
from tallyflow.sinks.tables import PeriodTable
from tallyflow.sources.tables import read_messages, read_table
from tallyflow.storage import materialize, new_folder


def merchant_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total amount and transaction count per merchant from the landed documents."""
    transactions = extract_transactions(read_table(spark, data_dir, "transaction_docs"))
    return rollups.rollup(transactions.select(*DEDUP_KEY).distinct(), "merchant_name")


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total amount and transaction count per merchant category from the topic, to validate live totals."""
    return rollups.rollup(
        _read_distinct_transactions(spark, data_dir, "merchant_category"),
        "merchant_category",
    )


def restate_account_daily_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute each account's daily total, mean and count, including late messages and open windows.

    Days present in the topic are overwritten in the table at ``output_dir``; other days are left unchanged.
    """
    path = output_dir or new_folder(spark, "daily_windows")
    table = PeriodTable(
        spark, path, rollups.ACCOUNT_WINDOW_SCHEMA, period="window_start"
    )
    table.replace_periods(
        rollups.aggregate_account_windows(
            _read_distinct_transactions(spark, data_dir, "account_number")
        )
    )
    return table.read()


def account_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction on the topic with its account's running total up to and including its date."""
    return rollups.running_total_by_date(_materialize_account_entries(spark, data_dir))


def account_running_total_by_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account's running total after each transaction, ordering same-day transactions by id."""
    return rollups.running_total_by_entry(
        _materialize_account_entries(spark, data_dir),
        ["transaction_id", *MESSAGE_ID.names],
    )


def _materialize_account_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the required columns of the deduplicated transactions, because a running total reads them twice."""
    columns = [
        *MESSAGE_ID.names,
        "transaction_id",
        "account_number",
        "transaction_date",
        "amount",
    ]
    return materialize(
        _read_distinct_transactions(spark, data_dir, "account_number").select(*columns)
    )


def _read_distinct_transactions(
    spark: SparkSession, data_dir: str, extra_col: str
) -> DataFrame:
    transactions = decode_transactions(
        read_messages(spark, data_dir), [*DEDUP_KEY, extra_col]
    )
    return deduplicate_transactions(transactions, MESSAGE_ORDER, extra_col)
