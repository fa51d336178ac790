"""Text validation and normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, regexp_replace, trim, when

from tallyflow.functions.columns import ColumnOrName, as_column

_UUID = r"\A\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}\z"
_ASCII_WHITE_SPACE = r"[ \t\n\x0B\f\r]+"


def is_uuid(text: ColumnOrName) -> Column:
    """Return whether the entire string is a UUID in 8-4-4-4-12 hexadecimal format; false for null."""
    return coalesce(as_column(text).rlike(_UUID), lit(False))


def to_uuid(text: ColumnOrName) -> Column:
    """Return the lowercase UUID, or null if the text is not a valid UUID."""
    return when(is_uuid(text), lower(text))


def normalize(text: ColumnOrName) -> Column:
    """Lowercase the text, collapse runs of ASCII whitespace to a single space, and trim."""
    return trim(regexp_replace(lower(text), _ASCII_WHITE_SPACE, " "))
