"""Repair of quarantined messages whose errors have an unambiguous fix."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    from_json,
    isnull,
    lit,
    lower,
    map_filter,
    map_values,
    regexp_replace,
    try_element_at,
    when,
)

from tallyflow import schemas
from tallyflow.functions.columns import matching_condition_names
from tallyflow.functions.text import is_uuid
from tallyflow.operators.conform import first_failed_check
from tallyflow.operators.decode import parse

# Matches a UUID's 32 hex digits, with optional hyphens and any surrounding whitespace or braces.
_LOOSE_UUID = r"\A[\s{]*(\p{XDigit}{8})-?(\p{XDigit}{4})-?(\p{XDigit}{4})-?(\p{XDigit}{4})-?(\p{XDigit}{12})[\s}]*\z"
_REQUIRED_STRING_FIELDS = ("transaction_id", "transaction_type")


def repair_messages(quarantined: DataFrame) -> DataFrame:
    """Repair messages and return the documents that now pass validation, with their ``reason`` and ``repairs``.

    A message is ``unwrapped`` if it is an array of exactly one document. A missing required field is ``renamed``
    from a key that differs only in case or punctuation. An id is ``reformatted`` if it is a UUID in a non-standard
    format. Missing data is never imputed, so truncated messages and those without items remain quarantined.
    """
    parsed = parse(_unwrap(quarantined.drop("transaction_id")))
    repaired = _normalize_ids(_rename_fields(parsed))
    repairs = matching_condition_names(
        {name: col(name) for name in ("unwrapped", "renamed", "reformatted")}
    )
    return repaired.filter(first_failed_check().isNull()).select(
        *schemas.DECODED_MESSAGE.names,
        "reason",
        array_join(repairs, ",").alias("repairs")
    )


def _unwrap(messages: DataFrame) -> DataFrame:
    text = col("value").cast("string")
    is_wrapped = array_size(from_json(text, "array<string>")) == 1
    # The decoder ignores trailing content after a document, so the closing bracket can stay.
    unwrapped_value = regexp_replace(text, r"\A\s*\[", "").cast("binary")
    return messages.withColumns(
        {
            "unwrapped": is_wrapped,
            "value": when(is_wrapped, unwrapped_value).otherwise(col("value")),
        }
    )


def _rename_fields(parsed: DataFrame) -> DataFrame:
    fallbacks = {
        name: when(isnull(name), _lookup_by_normalized_name(name))
        for name in _REQUIRED_STRING_FIELDS
    }
    filled_columns = {name: coalesce(name, value) for name, value in fallbacks.items()}
    with_entries = parsed.withColumn(
        "_entries", from_json(col("value").cast("string"), "map<string, string>")
    )
    return with_entries.withColumns(
        filled_columns | {"renamed": coalesce(*fallbacks.values()).isNotNull()}
    )


def _lookup_by_normalized_name(name: str) -> Column:
    """Return the last non-null value whose key matches ``name``, ignoring case, whitespace and punctuation."""

    def is_match(key: Column, value: Column) -> Column:
        return (
            lower(regexp_replace(key, r"[\s\p{Punct}]", "")) == name.replace("_", "")
        ) & value.isNotNull()

    return try_element_at(map_values(map_filter("_entries", is_match)), lit(-1))


def _normalize_ids(parsed: DataFrame) -> DataFrame:
    raw_id = col("transaction_id")
    needs_reformat = raw_id.rlike(_LOOSE_UUID) & ~is_uuid(raw_id)
    normalized_id = when(
        needs_reformat, regexp_replace(raw_id, _LOOSE_UUID, "$1-$2-$3-$4-$5")
    ).otherwise(raw_id)
    return parsed.withColumns(
        {"reformatted": needs_reformat, "transaction_id": normalized_id}
    )
