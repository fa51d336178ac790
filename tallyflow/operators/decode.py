"""Decoding of message bytes into transaction documents. Supports both batch and streaming DataFrames.

A value contains a document if, decoded as UTF-8, it starts with a complete JSON object. Missing or wrongly
typed fields become null without affecting other fields, unknown keys are ignored, and duplicate keys take
the last value. Malformed input never fails the job.

Most messages are parsed exactly once. ``from_json`` flags the rest as corrupt but does not distinguish truncated
JSON from a type mismatch, and its partial results can be stale or incomplete, so only the flagged messages are
reparsed, with every field as a string. Because that loses the difference between "1" and 1, the fallback also parses
a copy of the message in which strings and numbers are *tagged* with a one-letter type prefix.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructType

from tallyflow import schemas

_CORRUPT_RECORD_FIELD = "_flaw"

_STRING_TAG, _NUMBER_TAG = "s", "n"

# Each pattern resumes at the end of its previous match and skips ahead to the next token to tag.
_STRING_PATTERN = r"""(?:"(?:[^"\\]|\\.)*+"|\x27(?:[^\x27\\]|\\.)*+\x27)"""
_NEXT_STRING = rf"""(?s)\G([^"\x27]*+(["\x27]))((?:(?!\2)[^\\]|\\.)*+\2)"""
_NEXT_NUMBER = (
    rf"""(?s)\G((?:[^-+\w"\x27]|{_STRING_PATTERN}|true|false|null)*+)([-+.\w]++)"""
)
# Spark renders a non-finite number in a string field as one of these values, including the quotes.
_QUOTED_NUMBERS = """('"NaN"', '"Infinity"', '"-Infinity"')"""

# Valid tagged values for each non-string type. The first capture group is the text to cast.
_TYPE_PATTERNS = {
    schemas.BOOLEAN: r"\A(true|false)\z",
    schemas.INT: rf"\A{_NUMBER_TAG}(-?\d+)\z",
    schemas.DOUBLE: rf"\A(?:{_NUMBER_TAG}|{_STRING_TAG}(?=(?:NaN|-?Infinity)\z))(.+)",
}


def parse(messages: DataFrame, fields: Iterable[str] | None = None) -> DataFrame:
    """Add a ``readable`` flag and the parsed document fields to each message. The fields are null if it is unreadable.

    Pass the required ``fields``, such as "amount" or "transaction_items.quantity", to skip parsing
    the others.
    """
    schema = (
        schemas.DOCUMENT if fields is None else schemas.subset(schemas.DOCUMENT, fields)
    )
    # from_json accepts "+INF" as a double and mangles 1e999 in string fields without flagging the record as corrupt.
    needs_reparse = " OR ".join(
        [_is_corrupt("_quick"), *_infinity_checks(schema, "_quick")]
    )
    document = _let(
        "_quick",
        _parse_permissive(schema),
        f"IF({needs_reparse}, {_parse_per_field(schema)}, _quick)",
    )
    # The generator blocks predicate pushdown, which would otherwise duplicate the parse expression in every filter.
    parsed = messages.selectExpr("*", f"inline_outer(array({document}))")
    return parsed.selectExpr(
        *messages.columns, f"{_CORRUPT_RECORD_FIELD} IS NULL AS readable", *schema.names
    )


def decode(messages: DataFrame, fields: Iterable[str] | None = None) -> DataFrame:
    """Return the documents from readable messages, keeping all message columns except the raw bytes."""
    return parse(messages, fields).filter("readable").drop("readable", "value")


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _parse_permissive(schema: StructType) -> str:
    """Build SQL that parses the message value into a struct, with a corrupt record field set on any parse error."""
    schema_ddl = schemas.struct(
        schema, **{_CORRUPT_RECORD_FIELD: schemas.STRING}
    ).simpleString()
    return f"from_json(string(value), '{schema_ddl}', map('columnNameOfCorruptRecord', '{_CORRUPT_RECORD_FIELD}'))"


def _is_corrupt(record: str) -> str:
    return f"{record} IS NULL OR {record}.{_CORRUPT_RECORD_FIELD} IS NOT NULL"


def _parse_per_field(schema: StructType) -> str:
    """Build fallback parsing SQL that validates each field separately. Only values without a document are flagged."""
    strings_tagged = (
        f"regexp_replace(string(value), r'{_NEXT_STRING}', '$1{_STRING_TAG}$3')"
    )
    tagged_json = f"""regexp_replace({strings_tagged}, r'{_NEXT_NUMBER}', '$1"{_NUMBER_TAG}$2"')"""
    is_malformed = _is_corrupt("_texts")
    tagged_struct = f"IF({is_malformed}, NULL, {_parse_as_strings(schema, tagged_json, _STRING_TAG)})"
    document = f"struct({_validate_fields(schema, '_texts', '_tags')}, IF({is_malformed}, 'broken', NULL) AS {_CORRUPT_RECORD_FIELD})"
    return _let(
        "_texts",
        _parse_permissive(_to_string_schema(schema)),
        _let("_tags", tagged_struct, document),
    )


def _infinity_checks(
    data_type: DataType, path: str, in_list: bool = False
) -> list[str]:
    """Build SQL predicates that detect possibly misparsed non-finite numbers in doubles and strings at or under ``path``."""
    if isinstance(data_type, StructType):
        field_checks = (
            _infinity_checks(field.dataType, f"{path}.{field.name}", in_list)
            for field in data_type
        )
        return [check for checks in field_checks for check in checks]
    if isinstance(data_type, ArrayType):
        return _infinity_checks(data_type.elementType, path, in_list=True)
    if data_type not in (schemas.DOUBLE, schemas.STRING):
        return []
    non_finite_values = (
        _QUOTED_NUMBERS
        if data_type == schemas.STRING
        else "(double('inf'), double('-inf'))"
    )
    return [
        (
            f"arrays_overlap({path}, array{non_finite_values})"
            if in_list
            else f"{path} IN {non_finite_values}"
        )
    ]


def _to_string_schema(schema: StructType, prefix: str = "") -> StructType:
    """Return an all-string schema. Strings accept any JSON value, so only syntax errors mark a record as corrupt."""
    return schemas.struct(**{prefix + name: schemas.STRING for name in schema.names})


def _parse_as_strings(schema: StructType, json: str, prefix: str = "") -> str:
    return f"from_json({json}, '{_to_string_schema(schema, prefix).simpleString()}')"


def _validate_fields(schema: StructType, raw_struct: str, tagged_struct: str) -> str:
    """Build SQL that validates each field from its raw and tagged values. JSON keys are strings, so are also tagged."""
    values = {
        field.name: _validate_value(
            field.dataType,
            f"{raw_struct}.{field.name}",
            f"{tagged_struct}.{_STRING_TAG}{field.name}",
        )
        for field in schema
    }
    return ", ".join(f"{value} AS {name}" for name, value in values.items())


def _validate_value(data_type: DataType, raw: str, tagged: str) -> str:
    """Build SQL that returns a field or array element if its JSON type is compatible, otherwise null."""
    if isinstance(data_type, StructType):
        parsed_pair = f"struct({_parse_as_strings(data_type, raw)} AS texts, {_parse_as_strings(data_type, tagged, _STRING_TAG)} AS tags)"
        fields = _validate_fields(data_type, "_inner.texts", "_inner.tags")
        return f"CASE WHEN startswith({tagged}, '{{') THEN {_let('_inner', parsed_pair, f'struct({fields})')} END"
    if isinstance(data_type, ArrayType):
        arrays = ", ".join(
            f"from_json({json}, 'array<string>')" for json in (raw, tagged)
        )
        element = _validate_value(data_type.elementType, "_text", "_tagged")
        return f"CASE WHEN startswith({tagged}, '[') THEN zip_with({arrays}, (_text, _tagged) -> {element}) END"
    if data_type in _TYPE_PATTERNS:
        extracted = (
            f"nullif(regexp_extract({tagged}, r'{_TYPE_PATTERNS[data_type]}'), '')"
        )
        return f"try_cast({extracted} AS {data_type.simpleString()})"
    is_non_finite = (
        f"startswith({tagged}, '{_NUMBER_TAG}') AND {raw} RLIKE 'NaN|Infinity'"
    )
    return f"CASE WHEN {is_non_finite} THEN substr({tagged}, 2) WHEN {tagged} IS NOT NULL THEN {raw} END"
