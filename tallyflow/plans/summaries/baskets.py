"""Basket summaries: product lists and item totals."""

from pyspark.sql import DataFrame, SparkSession

from tallyflow.operators.dedup import first_per_key
from tallyflow.operators.documents import decode_transactions, extract_transactions
from tallyflow.operators.summaries import (
    PAGE_CHARS,
    summarize_account_pages,
    summarize_accounts,
    summarize_messages,
    summarize_transactions,
)
from tallyflow.schemas import DOCUMENT_ORDER, DEDUP_KEY, MESSAGE_ID, MESSAGE_ORDER
from tallyflow.sources.tables import read_messages, read_table


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one priced summary per transaction from raw messages, running the consumer's full transform in batch.

    Messages that match on all non-item fields are aggregated together, so a duplicate message is counted twice.
    """
    return summarize_transactions(
        decode_transactions(read_messages(spark, data_dir))
    ).drop(*MESSAGE_ORDER)


def message_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one priced summary per message without aggregating; cheaper for feeds that send each transaction once."""
    return summarize_messages(
        decode_transactions(read_messages(spark, data_dir)), MESSAGE_ID.names
    )


def first_delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first priced summary per merchant, date, amount and transaction id, to avoid double-counting items."""
    summaries = summarize_messages(
        decode_transactions(read_messages(spark, data_dir)), MESSAGE_ORDER
    )
    return first_per_key(summaries, DEDUP_KEY, MESSAGE_ORDER).drop("received_at")


def account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's products in date order, total spent and total quantity, with redeliveries deduplicated."""
    return summarize_accounts(
        extract_transactions(read_table(spark, data_dir, "transaction_docs")),
        DOCUMENT_ORDER,
    )


def account_summary_pages(
    spark: SparkSession, data_dir: str, page_chars: int = PAGE_CHARS
) -> DataFrame:
    """Paginate the account summary by length, for product lists that exceed the 2 GB limit on a single value."""
    documents = read_table(spark, data_dir, "transaction_docs")
    return summarize_account_pages(
        extract_transactions(documents), DOCUMENT_ORDER, page_chars
    )
