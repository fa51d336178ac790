"""Tests for sources, connectors and failure handling. No real broker or database is used; the addresses are fake."""

import json
from datetime import datetime, timedelta, timezone
from unittest.mock import Mock

import pytest

from tallyflow import schemas
from tallyflow.consumer import Consumer, ConsumerSettings, OutputFailed
from tallyflow.sinks.connectors import Connector
from tallyflow.sources.streams import (
    KafkaSource,
    ParquetFolderSource,
    from_kafka_records,
)
from tests.builders import (
    at,
    make_document,
    make_df,
    land_file,
    make_message,
    make_messages,
    make_shipping,
    make_uuid,
)
from tests.comparing import collect_sorted_values
from tests.streaming import Feed


def test_kafka_source_starts_at_latest_offsets_and_tolerates_data_loss(spark):
    mock_spark = Mock(sparkContext=Mock(defaultParallelism=64))
    source = KafkaSource(
        "broker.example.com:9092",
        "payments",
        max_batch_rows=500,
        options={"minPartitions": "8"},
    )
    source.open(mock_spark, "unused")
    mock_spark.readStream.format.assert_called_once_with("kafka")
    assert mock_spark.readStream.format().options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker.example.com:9092",
        "subscribe": "payments",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": 500,
        "minPartitions": "8",
    }


def test_kafka_records_are_converted_to_messages(spark):
    record = {
        "value": b"{}",
        "partition": 3,
        "offset": 7,
        "timestamp": datetime(2024, 12, 1, tzinfo=timezone.utc),
    }
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    messages_df = from_kafka_records(
        make_df(spark, [record | {"key": b"100", "topic": "payments"}], kafka_schema)
    )
    assert messages_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schemas.TOPIC_RECORD
    ]
    assert collect_sorted_values(messages_df, *messages_df.columns) == [
        (3, 7, at(), b"{}", "payments", "100")
    ]


def test_starting_at_latest_offsets_skips_existing_messages_only_on_first_run(
    spark, tmp_path
):
    source = ParquetFolderSource(str(tmp_path / "topic"), start="latest")
    outputs = {"message_totals": {"path": str(tmp_path / "totals")}}
    settings = ConsumerSettings(source, str(tmp_path / "checkpoints"), outputs)
    for batch in (
        [make_message(make_document(1), 5)],
        [
            make_message(make_document(2), 6),
            make_message(make_document(3), 0, partition_id=1),
        ],
    ):
        land_file(tmp_path / "topic", batch, schemas.MESSAGE)
        consumer = Consumer(spark, settings)
        consumer.run(until_caught_up=True)
    assert collect_sorted_values(
        consumer.jobs["message_totals"].read(), "transaction_id"
    ) == [make_uuid(2), make_uuid(3)]


def test_connectors_receive_conformed_rows_and_keyed_records(spark, tmp_path):
    db_connector, topic_connector = (
        Connector("parquet", {"path": str(tmp_path / name)})
        for name in ("database", "topic")
    )
    feed = Feed(
        spark,
        tmp_path,
        "messages",
        {"table": {"connector": db_connector}, "json": {"connector": topic_connector}},
    )
    feed.land(
        make_messages(make_document(location=None), make_document(transaction_id="bad"))
    ).run()
    assert feed.read("table").isEmpty() and collect_sorted_values(
        feed.job("table").rejects(), "transaction_id"
    ) == ["bad"]

    target_df = spark.read.parquet(db_connector.options["path"])
    assert target_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schemas.TARGET
    ]
    assert collect_sorted_values(target_df, "transaction_id", "total_price_spent") == [
        (make_uuid(1), 5.2)
    ]
    (key, value), _ = collect_sorted_values(
        spark.read.parquet(topic_connector.options["path"]), "key", "value"
    )
    assert key == make_uuid(1) and "\n" not in value
    assert json.loads(value).keys() == set(schemas.SUMMARY.names) - {"location"}


def test_edge_case_strings_round_trip_through_csv_and_json_outputs(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        "\\",
        '\\"',
        "a,b",
        " a ",
        "a\nb",
        "a\r\nb",
        "\r",
        "#a",
        "null",
        "\\N",
        "\t",
    ]
    texts += ["\u2028", "\ufeffa", "\U0001f3e0", "a\x00b", "x" * 100_000]
    documents = [
        make_document(i, account_holder=text, shipping_info=make_shipping(address=text))
        for i, text in enumerate(texts)
    ]
    feed = (
        Feed(spark, tmp_path, "messages", {"csv": {}, "json": {}})
        .land(make_messages(*documents))
        .run()
    )
    for output in ("csv", "json"):
        actual = collect_sorted_values(
            feed.read(output), "transaction_id", "account_holder", "shipping_address"
        )
        assert actual == [(make_uuid(i), text, text) for i, text in enumerate(texts)]


def test_output_failure_raises_and_stops_other_queries(spark, tmp_path):
    failing_config = {
        "connector": Connector("no_such_connector"),
        "interval": timedelta(seconds=1),
    }
    feed = Feed(
        spark, tmp_path, "messages", {"quarantine": {}, "json": failing_config}
    ).land(make_messages(make_document()))
    with pytest.raises(OutputFailed, match="json") as exc_info:
        Consumer(spark, feed.settings).run()
    assert "no_such_connector" in str(exc_info.value.__cause__)
    assert not spark.streams.active


def test_output_startup_failure_raises_and_stops_other_queries(spark, tmp_path):
    outputs = {
        "quarantine": {},
        "new_location_alerts": {"history": str(tmp_path / "missing")},
    }
    with pytest.raises(OutputFailed, match="new_location_alerts"):
        Feed(spark, tmp_path, "messages", outputs).land(
            make_messages(make_document())
        ).run()
    assert not spark.streams.active


def test_logs_warning_when_watermark_drops_late_rows(spark, tmp_path, caplog):
    batches = [
        [make_message(make_document(), offset, received_at=at(hours=hour))]
        for offset, hour in enumerate([5, 6, 0])
    ]
    Feed(spark, tmp_path, "messages", {"traffic_windows": {}}).land(*batches).run()
    assert (
        "The output traffic_windows dropped rows that came too late in batch 2."
        in caplog.text
    )


def test_connectors_append_through_their_data_source():
    mock_df = Mock()
    options = {
        "kafka.bootstrap.servers": "broker.example.com:9092",
        "topic": "summaries",
    }
    Connector("kafka", options).write(mock_df)
    mock_df.write.format.assert_called_once_with("kafka")
    assert mock_df.write.format().options.call_args.kwargs == options
    mock_df.write.format().options().mode.assert_called_once_with("append")


def test_streams_use_rocksdb_state_store_and_leave_session_config_unchanged(
    spark, tmp_path
):
    conf_before = spark.conf.getAll
    Feed(spark, tmp_path, "messages", {"latest_balances": {}}).land(
        make_messages(make_document())
    ).run()
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "checkpoints/latest_balances/progress/offsets/0").read_text()
    )
    assert spark.conf.getAll == conf_before
