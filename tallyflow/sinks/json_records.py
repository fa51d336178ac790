"""A JSON Lines file sink that stands in for an output topic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyflow.operators.dedup import last_per_key
from tallyflow.operators.frames import empty_dataframe
from tallyflow.sinks.commits import CommitLog, commit_number
from tallyflow.sinks.tables import drain


class JsonRecordSink:
    """Stores records in publish order, with one subdirectory per batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._log = CommitLog(spark, path)

    def publish(self, df: DataFrame, label: str = "") -> None:
        """Write each record's ``value`` as a line. Skip the write if the latest batch has the same label."""
        if self._log.ends_with(label):
            drain(df)
        else:
            self._log.add(df.select("value").write.text, label)

    def latest(self, schema: StructType, keys: Sequence[str]) -> DataFrame:
        """Return the latest published record for each key. Keys must be unique within a batch."""
        commits = self._log.live()
        if not commits:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).options(
            basePath=self._log.folder.path, mode="FAILFAST"
        )
        df = reader.json(
            [commit.path for commit in commits], encoding="UTF-8", lineSep="\n"
        )
        if len(commits) > 1:
            df = last_per_key(
                df.withColumn("commit", commit_number()), keys, ["commit"]
            )
        return df.select(*schema.names)
