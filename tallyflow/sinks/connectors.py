"""Sinks for message brokers and databases. Their Spark connectors must be on the classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Connector:
    """An external store, defined by its Spark data source format and connection options."""

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def write(self, df: DataFrame) -> None:
        """Append ``df``. In a store that writes by primary key, this is an idempotent upsert."""
        df.write.format(self.format).options(**self.options).mode("append").save()
