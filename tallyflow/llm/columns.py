"""Column expressions shared by the operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    expr,
    inline,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    struct,
    transform,
    xxhash64,
)

from tallyflow.functions.columns import ColumnOrName, alias_columns

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def or_empty(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def split_words(text: ColumnOrName) -> Column:
    """Split text into words, returning an empty array for null input."""
    return regexp_extract_all(or_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: ColumnOrName) -> Column:
    return size(split_words(text)).cast("long")


def long_array(values: Iterable[int]) -> Column:
    """Build an ``array<bigint>`` literal in a single JVM call, regardless of its length."""
    return expr(
        f"CAST(array({', '.join(f'{value}L' for value in values)}) AS ARRAY<BIGINT>)"
    )


def uniform_hash(*columns: ColumnOrName) -> Column:
    """Hash ``columns`` to a deterministic pseudorandom value in ``[0, 1)``."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def pack_row(df: DataFrame, *exclude: str) -> Column:
    """Pack all columns except ``exclude`` into a ``row`` struct to avoid name collisions with temporary columns."""
    quoted_names = [
        "`" + name.replace("`", "``") + "`" for name in df.drop(*exclude).columns
    ]
    return struct(*quoted_names).alias("row")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return transform(array(value), body)[0]


def with_columns_no_inline(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns`` while preventing the optimizer from inlining them into filters or higher-order functions."""
    return df.select("*", inline(array(struct(*alias_columns(columns)))))
