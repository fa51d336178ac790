"""Small constant DataFrames, built in the JVM to avoid starting Python workers."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so joins and unions with it are optimized away."""
    null_columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(null_columns)} WHERE false")


def literal_dataframe(
    spark: SparkSession, column_names: Sequence[str], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from a small number of literal rows."""
    structs = [
        struct(
            *[
                lit(value).alias(name)
                for name, value in zip(column_names, row, strict=True)
            ]
        )
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))
