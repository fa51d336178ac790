"""Replay archived tables through streaming jobs and return the resulting output.

All functions accept the keyword arguments of ``replay_into``, including ``output_dir`` (reuse it to resume from the
checkpoint) and ``max_batch_rows``. For a live source, configure the same outputs in the consumer's settings.
"""

from collections.abc import Mapping
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallyflow import schemas
from tallyflow.consumer import OUTPUTS, Consumer, ConsumerSettings
from tallyflow.functions.money import money_sum
from tallyflow.operators.frames import empty_dataframe
from tallyflow.sources.streams import ArchiveSource
from tallyflow.sources.tables import table_path
from tallyflow.storage import new_folder

_ARCHIVE_TABLES = {
    "messages": "topic_messages",
    "documents": "transaction_docs",
    "changes": "summary_changes",
}


def replay_into(
    spark: SparkSession,
    data_dir: str,
    outputs: Mapping[str, Mapping[str, Any]],
    output_dir: str | None = None,
    max_batch_rows: int | None = None,
    saved_offsets: str | None = None,
    records: str | None = None,
) -> Consumer:
    """Run a consumer with the configured ``outputs`` over the archive table for the record type ``records``."""
    work_dir = output_dir or new_folder(spark, "replay")
    records = records or OUTPUTS[next(iter(outputs))].reads
    source = ArchiveSource(
        table_path(data_dir, _ARCHIVE_TABLES[records]),
        records,
        saved_offsets,
        max_batch_rows,
    )
    output_configs = {
        name: {"path": f"{work_dir}/{name}", **job_kwargs}
        for name, job_kwargs in outputs.items()
    }
    consumer = Consumer(
        spark, ConsumerSettings(source, f"{work_dir}/checkpoints", output_configs)
    )
    consumer.run(until_caught_up=True)
    return consumer


def _replay_and_read(
    spark: SparkSession,
    data_dir: str,
    output_name: str,
    options: dict,
    **job_kwargs: Any,
) -> DataFrame:
    return (
        replay_into(spark, data_dir, {output_name: job_kwargs}, **options)
        .jobs[output_name]
        .read()
    )


def stream_upsert_transactions(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Run the live consumer's job: price each transaction's items and upsert one summary per id into the keyed table."""
    return _replay_and_read(spark, data_dir, "table", options)


def stream_upsert_bounded_state(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Upsert with bounded state by storing each message's basket and aggregating on read."""
    return _replay_and_read(spark, data_dir, "basket_table", options)


def stream_upsert_last_message(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Run a stateless upsert of the latest message per id, so redeliveries are not double-counted."""
    return _replay_and_read(spark, data_dir, "last_message_table", options)


def stream_summaries_to_json(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Publish new and updated summaries as JSON records; return the latest record for each."""
    return _replay_and_read(spark, data_dir, "json", options)


def stream_summaries_to_csv(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Append a priced summary of each message to CSV files; return their contents."""
    return _replay_and_read(spark, data_dir, "csv", options)


def stream_all_outputs(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Run the table, JSON, CSV and quarantine outputs together; return control totals for each."""
    consumer = replay_into(
        spark,
        data_dir,
        {"table": {}, "json": {}, "csv": {}, "quarantine": {}},
        **options,
    )
    totals = [
        job.read()
        .unionByName(
            empty_dataframe(spark, schemas.BASKET_TOTALS), allowMissingColumns=True
        )
        .agg(
            lit(name).alias("output_name"),
            count("*").alias("row_count"),
            money_sum("total_price_spent").alias("total_price_spent"),
            F.sum("total_quantity_bought").alias("total_quantity_bought"),
        )
        for name, job in consumer.jobs.items()
    ]
    return reduce(DataFrame.union, totals)


def resume_from_saved_offsets(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Resume from a stopped consumer's committed offsets and compute totals for each message in the backlog."""
    saved_offsets = table_path(data_dir, "consumer_offsets")
    return _replay_and_read(
        spark, data_dir, "message_totals", {"saved_offsets": saved_offsets, **options}
    )


def stream_archive_topic(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Archive every raw message by arrival date and compact the files; return the archive manifest."""
    job = replay_into(spark, data_dir, {"archive": {}}, **options).jobs["archive"]
    job.archive.compact(job.archive.folders())
    return job.write_manifest()


def stream_decoded_messages(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Write each parseable message as a typed, nested document as it arrives."""
    return _replay_and_read(spark, data_dir, "decoded_messages", options)


def stream_priced_items(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Append each incoming transaction's items to the table of cleaned, priced line items."""
    return _replay_and_read(spark, data_dir, "priced_items", options)


def stream_category_rollup(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Maintain the total amount and count of deduplicated transactions per merchant category."""
    return _replay_and_read(spark, data_dir, "category_totals", options)


def stream_merchant_rollup(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Maintain the total amount and count of deduplicated transactions per merchant."""
    return _replay_and_read(
        spark, data_dir, "category_totals", options, key="merchant_name"
    )


def stream_account_daily_windows(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Emit each account's daily total, mean and count once the window closes, with one day of allowed lateness."""
    return _replay_and_read(spark, data_dir, "daily_windows", options)


def stream_untimely_transactions(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """List the transactions excluded from the daily windows because they are late, undated or future-dated."""
    return _replay_and_read(spark, data_dir, "untimely_transactions", options)


def stream_minute_windows(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Aggregate topic traffic in one-minute windows: messages, bytes, unparseable messages and amounts."""
    return _replay_and_read(spark, data_dir, "traffic_windows", options)


def stream_daily_top_merchants(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Maintain each day's top ten merchants by transaction count, updating them as late documents arrive."""
    return _replay_and_read(spark, data_dir, "merchant_leaderboard", options)


def stream_rollup_from_changes(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Update the stored table's monthly category totals as upserts replace its rows."""
    return _replay_and_read(
        spark,
        data_dir,
        "monthly_totals",
        options,
        history=table_path(data_dir, "stored_transactions"),
    )


def stream_account_summary(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Maintain each account's product list, total spent and total quantity."""
    return _replay_and_read(spark, data_dir, "account_summaries", options)


def stream_running_total(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Emit each account's running total with every new transaction, in arrival order."""
    return _replay_and_read(spark, data_dir, "running_totals", options)


def stream_topic_running_total(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Emit each account's running total directly from the topic, keyed by message partition and offset."""
    return _replay_and_read(
        spark, data_dir, "running_totals", {"records": "messages", **options}
    )


def stream_latest_balance(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Maintain the latest balance per account and currency; late messages never overwrite a newer balance."""
    return _replay_and_read(spark, data_dir, "latest_balances", options)


def stream_account_sessions(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Sessionize each account's documents with a 30-minute inactivity gap."""
    return _replay_and_read(spark, data_dir, "sessions", options)


def stream_dormant_accounts(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Record accounts that have been inactive for more than 14 days, and when they became active again."""
    return _replay_and_read(spark, data_dir, "dormant_accounts", options)


def stream_dedup_by_id(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Deduplicate documents, dropping those whose transaction id was seen within the last day."""
    return _replay_and_read(spark, data_dir, "repeat_filter", options)


def stream_velocity_alerts(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Alert when an account makes four or more transactions within a sliding ten-minute window."""
    return _replay_and_read(spark, data_dir, "velocity_alerts", options)


def stream_deposit_outflow_pairs(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Match deposits with withdrawals or transfers of the same amount from the same account within an hour."""
    return _replay_and_read(spark, data_dir, "deposit_outflow_pairs", options)


def stream_new_location_alerts(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Alert the first time an account from the stored table transacts in a new location."""
    history_path = table_path(data_dir, "stored_transactions")
    return _replay_and_read(
        spark, data_dir, "new_location_alerts", options, history=history_path
    )


def stream_merchant_fraud_rates(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Maintain each merchant's fraud rate and losses as transactions and new or revised verdicts arrive."""
    return _replay_and_read(
        spark,
        data_dir,
        "fraud_rates",
        options,
        reports=table_path(data_dir, "fraud_reports"),
    )


def stream_anomaly_scores(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Score each incoming transaction against its account's stored history for fraud review."""
    return _replay_and_read(
        spark,
        data_dir,
        "anomaly_scores",
        options,
        history=table_path(data_dir, "stored_transactions"),
    )
