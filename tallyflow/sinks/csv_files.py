"""A CSV writer and reader that round-trip any string losslessly.

Quotes are escaped by doubling, as in RFC 4180, so backslashes are literal. Null is written as an empty field and
an empty string as a pair of quotes. Leading and trailing whitespace and embedded line breaks are preserved.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
}


def csv_writer(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Return a writer that appends the stream to CSV files with exactly-once semantics."""
    return (
        stream_df.writeStream.format("csv")
        .outputMode("append")
        .options(path=path, **_CSV_OPTIONS)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the records that ``csv_writer`` has committed to ``path``."""
    # The reader substitutes nullValue for empty fields, then parses every field equal to nullValue as null.
    # Use a random sentinel so that no real string is mistaken for null.
    return (
        spark.read.schema(schema)
        .options(multiLine=True, nullValue=uuid.uuid4().hex, **_CSV_OPTIONS)
        .csv(path)
    )
