"""Producer that publishes a sender's flat outbox tables as one nested JSON message per transaction."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from tallyflow.operators.feed import nest_documents, to_json_records
from tallyflow.settings import build_section
from tallyflow.sinks.connectors import Connector
from tallyflow.sources.tables import read_table

_OUTBOX_TABLES = ("outbox_transactions", "outbox_items", "outbox_shipments")


@dataclass(frozen=True)
class ProducerSettings:
    """The outbox directory and the destination: either a directory at ``path`` or a ``connector`` to a topic."""

    outbox_dir: str
    path: str | None = None
    connector: Connector | None = None

    def __post_init__(self):
        if (self.path is None) == (self.connector is None):
            raise ValueError("give either path or connector")

    @classmethod
    def parse(cls, config: Mapping[str, Any]) -> "ProducerSettings":
        """Parse and validate the contents of the settings files."""
        return build_section(cls, config, "settings")


def produce(spark: SparkSession, settings: ProducerSettings) -> None:
    """Publish the entire outbox. Not idempotent: files are appended, and a rerun sends every message again."""
    outbox_dfs = [
        read_table(spark, settings.outbox_dir, name) for name in _OUTBOX_TABLES
    ]
    records = to_json_records(nest_documents(*outbox_dfs))
    if settings.connector:
        settings.connector.write(records)
    else:
        records.select("value").write.mode("append").text(settings.path)
