"""Test harness for running a consumer one micro-batch at a time."""

from collections.abc import Iterable, Mapping
from datetime import timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyflow.consumer import Consumer, ConsumerSettings
from tallyflow.sources.streams import RECORD_TYPES, ParquetFolderSource
from tests.builders import land_file


class Feed:
    """A file source and its consumer. Each file is one micro-batch, and each run restarts from the checkpoint.

    Without ``max_disorder``, the source is treated as ordered, so the outputs see the original batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Path,
        records: str,
        outputs: Mapping[str, Mapping],
        max_disorder: timedelta | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.schema, self.order = RECORD_TYPES[records]
        source = ParquetFolderSource(
            str(folder / "source"),
            records,
            max_batch_files=1,
            max_disorder=max_disorder,
        )
        output_configs = {
            name: {"path": str(folder / name), **options}
            for name, options in outputs.items()
        }
        self.settings = ConsumerSettings(
            source, str(folder / "checkpoints"), output_configs
        )

    def land(self, *batches: Iterable[Mapping]) -> "Feed":
        for batch in batches:
            land_file(self.folder / "source", batch, self.schema)
        return self

    def run(self) -> "Feed":
        Consumer(self.spark, self.settings).run(until_caught_up=True)
        return self

    def job(self, output: str):
        return Consumer(self.spark, self.settings).jobs[output]

    def read(self, output: str) -> DataFrame:
        return self.job(output).read()

    def late_rows(self) -> DataFrame:
        return Consumer(self.spark, self.settings).sequencer.read()

    def lose_last_commit(self) -> "Feed":
        """Delete each checkpoint's last commit to simulate a crash after the outputs were written."""
        for commits_dir in self.folder.glob("checkpoints/*/progress/commits"):
            last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
        return self

    def state(self, output: str, operator_id: int = 0) -> DataFrame:
        """Read the state store of one of the output's stateful operators."""
        session = self.spark.newSession()
        provider = (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        )
        session.conf.set("spark.sql.streaming.stateStore.providerClass", provider)
        checkpoint_dir = self.folder / "checkpoints" / output / "progress"
        return (
            session.read.format("statestore")
            .option("operatorId", operator_id)
            .load(str(checkpoint_dir))
        )
