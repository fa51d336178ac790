"""Table writes are atomic and idempotent on replay, and cleanup removes only the table's own superseded commits."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from tallyflow import schemas
from tallyflow.sinks.json_records import JsonRecordSink
from tallyflow.sinks.tables import (
    AppendTable,
    KeyedTable,
    PeriodTable,
    SnapshotTable,
    Table,
    TotalsTable,
)
from tallyflow.storage import materialize, get_shared_root, temporary_tables
from tests.builders import make_df
from tests.comparing import collect_sorted_values

SCHEMA = schemas.struct(key=schemas.STRING, value=schemas.INT)
ZERO_DURATION = timedelta(0)


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(
        spark, [{"key": key, "value": value} for key, value in pairs], SCHEMA
    )


@pytest.fixture
def merge_often(monkeypatch):
    monkeypatch.setattr(Table, "merge_factor", 2)


def _held(table: Table, **read_options) -> list[tuple]:
    return collect_sorted_values(table.read(**read_options), "key", "value")


def test_upsert_replaces_entire_rows_and_matches_null_keys(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    assert _held(table) == []
    table.upsert(rows(("a", 1), ("b", 2), (None, 3)))
    table.upsert(rows(("a", None), (None, 4)))
    assert _held(table) == [(None, 4), ("a", None), ("b", 2)]


def test_partitioned_table_is_readable_when_all_commits_are_empty(
    spark, tmp_path, rows
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], partition_by=["key"])
    table.upsert(rows())
    table.upsert(rows())
    assert _held(table) == []
    table.upsert(rows(("a", 1)))
    assert _held(table) == [("a", 1)]


def test_older_version_does_not_overwrite_newer_row(spark, tmp_path, rows, merge_often):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], version=["value"])
    for version in (2, 5, 1, 4):
        table.upsert(rows(("a", version)))
    assert _held(table) == [("a", 5)]


def test_replayed_write_is_idempotent_and_reads_same_snapshot(spark, tmp_path, rows):
    original_table = AppendTable(spark, str(tmp_path), SCHEMA)
    original_table.append(rows(("a", 1)), "batch-0")
    original_table.append(rows(("b", 2)), "batch-1")
    reopened_table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert _held(reopened_table, before="batch-1") == [("a", 1)]
    reopened_table.append(rows(("b", 2)), "batch-1")
    assert (
        _held(reopened_table)
        == _held(reopened_table, before="batch-2")
        == [("a", 1), ("b", 2)]
    )


def test_partial_write_is_not_visible(spark, tmp_path, rows):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    table.replace(rows(("a", 1)))
    failing_expr = when(col("id") < 7, col("id").cast("int")).otherwise(
        raise_error("lost")
    )
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(8, numPartitions=8).select(
                lit("b").alias("key"), failing_expr.alias("value")
            )
        )
    assert _held(table) == [("a", 1)]
    table.replace(rows(("c", 3)))
    assert _held(SnapshotTable(spark, str(tmp_path), SCHEMA)) == [("c", 3)]


def test_commits_without_success_marker_are_ignored(spark, tmp_path, rows):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    table.append(rows(("a", 1)))
    table.append(rows(("b", 2)))
    (max(tmp_path.iterdir()) / "_SUCCESS").unlink()
    assert _held(AppendTable(spark, str(tmp_path), SCHEMA)) == [("a", 1)]


def test_compaction_limits_commit_count_and_preserves_pending_write_inputs(
    spark, tmp_path, rows, merge_often
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], retention=ZERO_DURATION)
    table.upsert(rows(("count", 0), ("other", 0)), "batch-0")
    for batch_id in range(1, 9):
        label = f"batch-{batch_id}"
        table.upsert(
            table.read(before=label)
            .filter("key = 'count'")
            .withColumn("value", col("value") + 1),
            label,
        )
    assert _held(table) == [("count", 8), ("other", 0)]
    assert len(list(tmp_path.iterdir())) == 2


def test_compaction_applies_row_retention_filter(spark, tmp_path, rows, merge_often):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    for value in range(3):
        table.append(
            rows(("a", value)), keep=lambda existing_df: existing_df.filter("value > 0")
        )
    assert _held(table) == [("a", 1), ("a", 2)]


def test_superseded_commits_remain_readable_during_retention_period(
    spark, tmp_path, rows
):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    table.replace(rows(("a", 0)))
    old_snapshot_df = table.read()
    for value in (1, 2, 3):
        table.replace(rows(("a", value)))
    assert collect_sorted_values(old_snapshot_df, "value") == [0]
    assert [Path(path).name for path in table.superseded_paths()] == sorted(
        p.name for p in tmp_path.iterdir()
    )[:2]


def test_cleanup_preserves_commits_from_previous_runs_and_unrelated_files(
    spark, tmp_path, rows
):
    SnapshotTable(spark, str(tmp_path), SCHEMA).replace(rows(("a", 0)))
    (tmp_path / "notes.txt").write_text("not the table's")
    existing_paths = set(tmp_path.iterdir())
    table = SnapshotTable(spark, str(tmp_path), SCHEMA, retention=ZERO_DURATION)
    for value in (1, 2, 3, 4):
        table.replace(rows(("a", value)))
    assert existing_paths < set(tmp_path.iterdir())
    assert len(set(tmp_path.iterdir()) - existing_paths) == 2


def test_replace_periods_overwrites_only_incoming_periods(spark, tmp_path, rows):
    table = PeriodTable(spark, str(tmp_path), SCHEMA, period="key")
    table.replace_periods(rows(("may", 1), ("june", 2), ("june", 3)))
    table.replace_periods(rows(("june", 4), ("july", 5)))
    assert _held(table) == [("july", 5), ("june", 4), ("may", 1)]


def test_json_record_sink_is_idempotent_and_returns_latest_records(spark, tmp_path):
    sink = JsonRecordSink(spark, str(tmp_path))
    batches = [
        ("batch-0", '{"key": "a", "value": 1}'),
        ("batch-1", '{"key": "a"}'),
        ("batch-1", '{"key": "a"}'),
    ]
    for label, line in batches:
        sink.publish(make_df(spark, [{"value": line}], "value string"), label)
    assert spark.read.text(str(tmp_path)).count() == 2
    assert collect_sorted_values(sink.latest(SCHEMA, ["key"]), "key", "value") == [
        ("a", None)
    ]


def test_totals_table_is_idempotent_and_supports_retractions(
    spark, tmp_path, rows, merge_often
):
    table = TotalsTable(
        spark, str(tmp_path), schemas.struct(SCHEMA, value=schemas.LONG), ["key"]
    )
    for label, pairs in [
        ("0", [("a", 1), ("a", 2), (None, 5)]),
        *[("1", [("a", 4)])] * 2,
        ("2", [(None, -5)]),
    ]:
        table.add(rows(*pairs), label)
    assert _held(table) == [(None, 0), ("a", 7)]


def test_temporary_tables_use_checkpoint_dir_and_are_deleted_on_context_exit(spark):
    outer_df = materialize(spark.range(3))
    with temporary_tables():
        temp_table_dir = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        ).parent
        assert (
            temp_table_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and temp_table_dir.exists()
        )
    assert not temp_table_dir.exists()
    assert outer_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(
        master="spark://cluster.example.com:7077", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
