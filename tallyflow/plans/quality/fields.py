"""Field profiling and schema drift detection for raw JSON messages against the declared document schema.

Both jobs parse JSON objects as *entries*: string-to-string maps that preserve unknown and duplicate keys.
This is several times as expensive as decoding, so each job only does it for the messages that need it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, explode, expr, lit, nullif, when

from tallyflow import schemas
from tallyflow.functions.items import ITEMS
from tallyflow.operators.decode import parse
from tallyflow.operators.frames import literal_dataframe
from tallyflow.sources.tables import read_messages

DOCUMENT, SHIPPING = "document", "shipping_info"

# The kinds of JSON object in a message, and the fields declared for each.
DECLARED_FIELDS = {
    DOCUMENT: schemas.DOCUMENT.names,
    SHIPPING: schemas.SHIPPING.names,
    ITEMS: schemas.ITEM.names,
}

# Field validation statuses and their single-letter codes.
_FIELD_STATUS_CODES = {"missing": "m", "null": "n", "wrong_type": "w", "valid": "v"}
_ENTRIES_TYPE = "map<string, string>"


def field_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each declared field is missing, null, of the wrong type (decoded as null), or valid."""
    # There are few distinct status patterns, so aggregate by pattern before exploding to one row per field.
    patterns = (
        _validate_json_objects(read_messages(spark, data_dir))
        .groupBy("found_in", "verdicts")
        .count()
    )
    declared_sql = ", ".join(
        f"'{kind}', {_declared_fields_sql(kind)}" for kind in DECLARED_FIELDS
    )
    status = expr("substring(verdicts, index + 1, 1)")
    counts = {
        name: F.sum(when(status == code, col("count")).otherwise(0))
        for name, code in _FIELD_STATUS_CODES.items()
    }
    return (
        patterns.union(
            literal_dataframe(
                spark, patterns.columns, [(kind, "", 0) for kind in DECLARED_FIELDS]
            )
        )
        .selectExpr("*", f"posexplode(map({declared_sql})[found_in]) AS (index, name)")
        .groupBy(
            concat_ws(".", nullif("found_in", lit(DOCUMENT)), "name").alias(
                "field_path"
            )
        )
        .agg(
            F.sum("count").alias("object_count"),
            *[count.alias(f"{name}_count") for name, count in counts.items()],
        )
    )


def unknown_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: undeclared fields found in messages, and when each was first and last seen."""
    keys_by_kind = {
        DOCUMENT: "map_keys(entries)",
        SHIPPING: f"map_keys({_shipping_entries_sql()})",
        ITEMS: f"flatten(transform(array_compact({_item_entries_sql()}), item -> map_keys(item)))",
    }
    unknown_sql = ", ".join(
        f"'{kind}', {_undeclared_fields_sql(kind, keys)}"
        for kind, keys in keys_by_kind.items()
    )
    return (
        parse(
            _filter_unknown_field_candidates(read_messages(spark, data_dir)),
            [SHIPPING, ITEMS],
        )
        .filter("readable")
        .withColumn("entries", expr(_parse_entries_sql("string(value)")))
        .selectExpr(
            "received_at",
            f"stack({len(keys_by_kind)}, {unknown_sql}) AS (found_in, names)",
        )
        .select("received_at", "found_in", explode("names").alias("field_name"))
        .groupBy("found_in", "field_name")
        .agg(
            F.count("*").alias("message_count"),
            F.min("received_at").alias("first_seen_at"),
            F.max("received_at").alias("last_seen_at"),
        )
    )


def _filter_unknown_field_candidates(messages: DataFrame) -> DataFrame:
    """Drop messages in which a lightweight parse finds only declared fields and no errors."""
    nested_schema = (
        f"{SHIPPING} {_ENTRIES_TYPE}, {ITEMS} array<{_ENTRIES_TYPE}>, flaw string"
    )
    nested = f"from_json(string(value), '{nested_schema}', map('columnNameOfCorruptRecord', 'flaw'))"
    is_candidate = f"""
        names IS NULL OR nested.flaw IS NOT NULL
        OR array_size({_undeclared_fields_sql(DOCUMENT, "names")}) > 0
        OR array_size({_undeclared_fields_sql(SHIPPING, f"map_keys(nested.{SHIPPING})")}) > 0
        OR exists(nested.{ITEMS}, item -> array_size({_undeclared_fields_sql(ITEMS, "map_keys(item)")}) > 0)
    """
    # The generator blocks predicate pushdown, which would repeat the parse for each filter condition.
    parse_sql = f"inline(array(struct(json_object_keys(string(value)) AS names, {nested} AS nested)))"
    return (
        messages.selectExpr("*", parse_sql).filter(is_candidate).drop("names", "nested")
    )


def _validate_json_objects(messages: DataFrame) -> DataFrame:
    """Return one row per JSON object, with its kind in ``found_in`` and a status code per field in ``verdicts``.

    Entries are only needed to classify fields that decoded as null, so parts without nulls are not parsed again.
    """
    shipping_has_nulls = _has_null_fields_sql(SHIPPING, f"{SHIPPING}.")
    items_have_nulls = (
        f"exists({ITEMS}, item -> {_has_null_fields_sql(ITEMS, 'item.')})"
    )
    has_nulls = f"{_has_null_fields_sql(DOCUMENT, '')} OR {shipping_has_nulls} OR {items_have_nulls}"
    document_sql = _field_statuses_sql(DOCUMENT, "", "entries")
    shipping_sql = f"IF({SHIPPING} IS NULL, NULL, {_field_statuses_sql(SHIPPING, f'{SHIPPING}.', 'shipping_entries')})"
    item_sql = f"IF(item IS NULL, NULL, {_field_statuses_sql(ITEMS, 'item.', 'get(item_entries, index)')})"
    items_sql = f"coalesce(transform({ITEMS}, (item, index) -> {item_sql}), array())"
    return (
        parse(messages)
        .filter("readable")
        .selectExpr(
            "*",
            f"IF({has_nulls}, {_parse_entries_sql('string(value)')}, NULL) AS entries",
        )
        .selectExpr(
            "*",
            f"IF({shipping_has_nulls}, {_shipping_entries_sql()}, NULL) AS shipping_entries",
            f"IF({items_have_nulls}, {_item_entries_sql()}, NULL) AS item_entries",
        )
        .selectExpr(
            f"inline_outer(concat(array({document_sql}, {shipping_sql}), {items_sql}))"
        )
        .filter("found_in IS NOT NULL")
    )


def _has_null_fields_sql(kind: str, prefix: str) -> str:
    """Build SQL that checks whether any field of a decoded object is null; ``prefix`` qualifies the field names."""
    return " OR ".join(f"{prefix}{name} IS NULL" for name in DECLARED_FIELDS[kind])


def _field_statuses_sql(kind: str, prefix: str, entries: str) -> str:
    """Build SQL for a struct of a decoded object's kind and field status codes, given its entries."""
    statuses = [f"""CASE WHEN {prefix}{name} IS NOT NULL THEN 'v'
                 WHEN NOT map_contains_key({entries}, '{name}') THEN 'm'
                 WHEN {_last_value_sql(entries, name)} IS NULL THEN 'n'
                 ELSE 'w' END""" for name in DECLARED_FIELDS[kind]]
    return f"struct('{kind}' AS found_in, concat({', '.join(statuses)}) AS verdicts)"


def _declared_fields_sql(kind: str) -> str:
    return f"array({', '.join(map(repr, DECLARED_FIELDS[kind]))})"


def _undeclared_fields_sql(kind: str, keys: str) -> str:
    return f"array_except({keys}, {_declared_fields_sql(kind)})"


def _parse_entries_sql(json_expr: str) -> str:
    return f"from_json({json_expr}, '{_ENTRIES_TYPE}')"


def _shipping_entries_sql() -> str:
    """Build SQL that extracts the shipping entries from the document's. An object encoded as a string yields null."""
    return f"IF({SHIPPING} IS NULL, NULL, {_parse_entries_sql(_last_value_sql('entries', SHIPPING))})"


def _item_entries_sql() -> str:
    """Build SQL that extracts each item's entries from the document's. An object encoded as a string yields null."""
    raw_items = f"from_json({_last_value_sql('entries', ITEMS)}, 'array<string>')"
    return f"zip_with({ITEMS}, {raw_items}, (decoded, text) -> IF(decoded IS NULL, NULL, {_parse_entries_sql('text')}))"


def _last_value_sql(entries: str, name: str) -> str:
    """Build SQL for a key's value, using the last occurrence of a duplicate key; a plain lookup returns the first."""
    return f"try_element_at(map_values(map_filter({entries}, (key, text) -> key = '{name}')), -1)"
