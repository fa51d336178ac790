"""Producer-side jobs that use a directory of JSON Lines files in place of the topic."""

from pyspark.sql import DataFrame, SparkSession

from tallyflow.consumer import Consumer, ConsumerSettings
from tallyflow.operators.decode import decode
from tallyflow.producer import ProducerSettings, produce
from tallyflow.sources.streams import JsonLinesSource
from tallyflow.storage import new_folder


def publish_transaction_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one JSON message per outbox transaction and return the messages as a consumer would decode them."""
    feed_dir = output_dir or new_folder(spark, "feed")
    produce(spark, ProducerSettings(outbox_dir=data_dir, path=feed_dir))
    return decode(spark.read.text(feed_dir))


def feed_to_table_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the outbox as files, consume the files as a stream, and return the resulting keyed table."""
    work_dir = output_dir or new_folder(spark, "end_to_end")
    source = JsonLinesSource(f"{work_dir}/feed")
    produce(spark, ProducerSettings(outbox_dir=data_dir, path=source.path))
    outputs = {"table": {"path": f"{work_dir}/table"}}
    consumer = Consumer(
        spark, ConsumerSettings(source, f"{work_dir}/checkpoints", outputs)
    )
    consumer.run(until_caught_up=True)
    return consumer.jobs["table"].read()
