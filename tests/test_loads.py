"""Batch jobs that write tables are idempotent and do not modify their inputs."""

from datetime import datetime
from pathlib import Path

from tallyflow import schemas
from tallyflow.operators.conform import get_rejected_rows
from tallyflow.plans.expected_sql import load_sql
from tallyflow.plans.ingest.landing import (
    ValidatedMessageTables,
    quarantine_bad_messages,
)
from tallyflow.plans.store.merges import (
    MERGED_SCHEMA,
    CompactedTable,
    backfill_merge_into_store,
    compact_change_log,
)
from tallyflow.plans.summaries.totals import restate_account_daily_windows
from tallyflow.sinks.tables import SnapshotTable
from tests.builders import (
    at,
    make_document,
    make_messages,
    make_stored_row,
    make_uuid,
    write_tables,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    collect_sorted_values,
)


def test_restatement_overwrites_only_recomputed_days(spark, tmp_path):
    original_docs = [
        make_document(1, transaction_date="2024-12-01"),
        make_document(2, transaction_date="2024-12-02"),
    ]
    corrected_docs = [
        make_document(2, transaction_date="2024-12-02", account_number="200")
    ]
    for run, docs in enumerate([original_docs, corrected_docs, corrected_docs]):
        data_dir = write_tables(
            tmp_path / f"tables{run}", topic_messages=make_messages(*docs)
        )
        windows_df = restate_account_daily_windows(
            spark, data_dir, str(tmp_path / "windows")
        )
    actual = collect_sorted_values(
        windows_df, "window_start", "account_number", "total_amount"
    )
    assert actual == [
        (datetime(2024, 12, 1), "100", 10.0),
        (datetime(2024, 12, 2), "200", 10.0),
    ]


def test_incremental_compaction_matches_full_compaction(
    spark, odd_tables, odd_dir, tmp_path
):
    earlier_changes = [
        row for row in odd_tables["summary_changes"] if row["epoch_id"] <= 20
    ]
    earlier_dir = write_tables(
        tmp_path / "earlier", **odd_tables | {"summary_changes": earlier_changes}
    )
    output_dir = str(tmp_path / "compacted")
    for data_dir, changes in [
        (earlier_dir, earlier_changes),
        *[(odd_dir, odd_tables["summary_changes"])] * 2,
    ]:
        assert_matches_sql(
            compact_change_log(spark, data_dir, output_dir),
            load_sql("compact_change_log"),
            data_dir,
        )
        assert CompactedTable(spark, output_dir).last_epoch() == max(
            row["epoch_id"] for row in changes
        )
    assert len(list(Path(output_dir).iterdir())) == 2


def test_backfill_deduplicates_redeliveries_and_is_idempotent(spark, tmp_path):
    messages = make_messages(
        make_document(1),
        make_document(1),
        make_document(2),
        make_document(transaction_id="abc"),
    )
    data_dir = write_tables(
        tmp_path / "tables",
        topic_messages=messages,
        stored_transactions=[make_stored_row(2), make_stored_row(3)],
    )
    input_snapshot = {file: file.read_bytes() for file in Path(data_dir).iterdir()}
    merged_df = backfill_merge_into_store(spark, data_dir, str(tmp_path / "merged"))

    assert collect_sorted_values(
        merged_df, "transaction_id", "total_price_spent", "merge_action"
    ) == [
        (make_uuid(1), 5.2, "inserted"),
        (make_uuid(2), 5.2, "updated"),
        (make_uuid(3), 5.0, "kept"),
    ]
    rejected_df = get_rejected_rows(
        SnapshotTable(spark, str(tmp_path / "merged"), MERGED_SCHEMA).read()
    )
    assert collect_sorted_values(rejected_df, "transaction_id") == ["abc"]
    assert {
        file: file.read_bytes() for file in Path(data_dir).iterdir()
    } == input_snapshot

    merged_rows = collect_rows(merged_df.drop("merge_action"))
    stored_rows = [row | {"written_at": at()} for row in merged_rows]
    rerun_dir = write_tables(
        tmp_path / "again", topic_messages=messages, stored_transactions=stored_rows
    )
    assert_same_rows(
        collect_rows(backfill_merge_into_store(spark, rerun_dir).drop("merge_action")),
        merged_rows,
    )


def test_every_message_is_either_accepted_or_quarantined(
    spark, odd_tables, odd_dir, tmp_path
):
    quarantined_df = quarantine_bad_messages(spark, odd_dir, str(tmp_path))
    accepted_df = ValidatedMessageTables(spark, str(tmp_path)).accepted()
    key_columns = schemas.MESSAGE_ID.names
    actual = collect_sorted_values(accepted_df, *key_columns) + collect_sorted_values(
        quarantined_df, *key_columns
    )
    assert sorted(actual) == sorted(
        (row["partition_id"], row["log_offset"]) for row in odd_tables["topic_messages"]
    )
