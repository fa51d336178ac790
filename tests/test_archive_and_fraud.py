"""Tests for archive date partitioning and compaction, and for fraud rates after verdict and document updates."""

import zlib
from datetime import date

from tallyflow import schemas
from tallyflow.sinks.archive import MessageArchive
from tests.builders import (
    at,
    make_document,
    make_df,
    land_file,
    make_message,
    make_uuid,
)
from tests.comparing import collect_sorted_values
from tests.streaming import Feed

FIRST = date(2024, 12, 1)
SECOND = date(2024, 12, 2)


def test_compacted_partition_accepts_late_messages_and_ignores_replayed_batches(
    spark, tmp_path
):
    def append_batch(batch_label, *rows):
        MessageArchive(spark, str(tmp_path)).append(
            make_df(spark, rows, schemas.TOPIC_RECORD), batch_label
        )

    append_batch(
        "batch-0", make_message(None, 0), make_message(b"b", 1, received_at=at(days=1))
    )
    append_batch("batch-1", make_message(b"", 2, received_at=at(days=1, seconds=-1e-6)))
    archive = MessageArchive(spark, str(tmp_path))
    second_day_files = archive.read([SECOND]).inputFiles()
    archive.compact([FIRST])
    assert (
        len(archive.read([FIRST]).inputFiles()) == 1
        and archive.read([SECOND]).inputFiles() == second_day_files
    )

    append_batch("batch-1", make_message(b"", 2))
    append_batch("batch-2", make_message(b"\xff", 3))
    assert collect_sorted_values(archive.read([FIRST]), "log_offset", "value") == [
        (0, None),
        (2, b""),
        (3, b"\xff"),
    ]
    manifest_df = archive.manifest()
    assert collect_sorted_values(manifest_df, *manifest_df.columns) == [
        (FIRST, 0, 3, 1, 0, 3, 1, zlib.crc32(b"\xff")),
        (SECOND, 0, 1, 0, 1, 1, 1, zlib.crc32(b"b")),
    ]


def test_fraud_rates_handle_early_verdicts_and_retract_superseded_records(
    spark, tmp_path
):
    def write_fraud_report(report_id, number, verdict):
        row = {
            "transaction_id": make_uuid(number).upper(),
            "reported_at": at(),
            "verdict": verdict,
        }
        land_file(
            tmp_path / "reports", [row | {"report_id": report_id}], schemas.FRAUD_REPORT
        )

    def run_and_collect_rates():
        return collect_sorted_values(
            feed.run().read("fraud_rates"),
            "merchant_name",
            "fraud_rate",
            "fraud_amount",
        )

    feed = Feed(
        spark,
        tmp_path,
        "messages",
        {"fraud_rates": {"reports": str(tmp_path / "reports")}},
    ).land([])
    write_fraud_report(5, 1, "fraud")
    assert run_and_collect_rates() == []
    feed.land([make_message(make_document(1), 0), make_message(make_document(2), 1)])
    write_fraud_report(6, 1, None)
    write_fraud_report(4, 1, "cleared")
    assert run_and_collect_rates() == [("Corner Shop", 0.5, 10.0)]
    feed.land(
        [
            make_message(
                make_document(number, merchant_name="Big Mart", amount=0.25), 1 + number
            )
            for number in (1, 2)
        ]
    )
    assert run_and_collect_rates() == [("Big Mart", 0.5, 0.25)]
    write_fraud_report(7, 1, "cleared")
    assert run_and_collect_rates() == [("Big Mart", 0.0, 0.0)]
