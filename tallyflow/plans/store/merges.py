"""Merges that write new snapshots of the keyed table atomically, without modifying their inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyflow import schemas
from tallyflow.operators import conform
from tallyflow.operators.dedup import first_per_key, last_per_key, with_digest
from tallyflow.operators.documents import decode_transactions
from tallyflow.operators.summaries import message_baskets
from tallyflow.schemas import MESSAGE_ORDER
from tallyflow.sinks.tables import SnapshotTable
from tallyflow.sources.tables import read_messages, read_table
from tallyflow.storage import materialize, new_folder

MERGED_SCHEMA = schemas.struct(conform.CONFORMED_SCHEMA, merge_action=schemas.STRING)


def backfill_merge_into_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the topic in batch, deduplicate redelivered messages and merge the result into the stored table.

    Each row of the merged table has a merge_action of inserted, updated or kept. Summaries whose id is not a valid
    UUID are quarantined in a separate partition within the same commit.
    """
    transactions = decode_transactions(with_digest(read_messages(spark, data_dir)))
    first_deliveries = first_per_key(
        message_baskets(transactions, "digest", *MESSAGE_ORDER),
        ["digest"],
        MESSAGE_ORDER,
    )
    source_df = materialize(conform.build_table_rows(first_deliveries))
    table = SnapshotTable(
        spark,
        output_dir or new_folder(spark, "backfill"),
        MERGED_SCHEMA,
        partition_by=["outcome"],
    )
    table.replace(
        merge_rows(read_table(spark, data_dir, "stored_transactions"), source_df)
    )
    return conform.accepted(table.read(), "merge_action")


def merge_rows(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Upsert the conformed ``source_df`` rows into ``target_df`` and tag each result row with its merge_action.

    There is no aggregation, and each side joins only to the other's ids. ``source_df`` is read twice, so pass it
    materialized. That also lets Spark broadcast its ids when there are few, avoiding a shuffle of the target rows.
    """
    unchanged = target_df.select(*schemas.TARGET.names).join(
        source_df.select("transaction_id"), "transaction_id", "left_anti"
    )
    target_ids = target_df.select(
        "transaction_id", lit("updated").alias("merge_action")
    )
    upserts = source_df.join(target_ids, "transaction_id", "left").fillna(
        {"merge_action": "inserted"}
    )
    status_cols = {"outcome": lit(conform.ACCEPTED), "merge_action": lit("kept")}
    return upserts.unionByName(
        unchanged.withColumns(status_cols), allowMissingColumns=True
    )


class CompactedTable:
    """Snapshots of the keyed table with the change log applied, each committed together with its last epoch."""

    def __init__(self, spark: SparkSession, path: str):
        self._snapshots = SnapshotTable(spark, path, schemas.CHANGE)

    def last_epoch(self) -> int | None:
        """Return the highest epoch applied so far, if any."""
        label = self._snapshots.latest_label()
        return int(label) if label else None

    def fold(self, stored_df: DataFrame, changes: DataFrame) -> None:
        """Apply the epochs after ``last_epoch``. They must be complete. Only the first compaction reads ``stored_df``."""
        last_applied_epoch = self.last_epoch()
        max_epoch = changes.agg(F.max("epoch_id")).first()[0]
        if last_applied_epoch is None:
            base_df = stored_df.withColumn("epoch_id", lit(None).cast("long"))
        elif max_epoch is not None and max_epoch > last_applied_epoch:
            base_df = self.read()
            changes = changes.filter(col("epoch_id") > last_applied_epoch)
        else:
            return
        latest_changes = last_per_key(changes, ["transaction_id"], ["epoch_id"])
        unchanged = base_df.join(latest_changes, "transaction_id", "left_anti")
        self._snapshots.replace(
            unchanged.unionByName(latest_changes),
            label="" if max_epoch is None else str(max_epoch),
        )

    def read(self) -> DataFrame:
        return self._snapshots.read()


def compact_change_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the change log to the stored table and return the current row for every transaction.

    The version with the highest epoch replaces the entire row. Reruns on the same ``output_dir`` apply only newer epochs.
    """
    table = CompactedTable(spark, output_dir or new_folder(spark, "compacted"))
    table.fold(
        read_table(spark, data_dir, "stored_transactions"),
        read_table(spark, data_dir, "summary_changes"),
    )
    return table.read()
