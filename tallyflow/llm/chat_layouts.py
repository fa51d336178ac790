"""Normalize chat, prompt and instruction records with different layouts into canonical turns.

Each layout declares its nested field paths and how they map to turns. Its *fingerprint* is a hash of its required
paths, and a record matches when all of those paths are populated. To support a new layout, add it to ``LAYOUTS``.
"""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    create_map,
    flatten,
    from_json,
    inline,
    lit,
    nullif,
    posexplode,
    sha2,
    struct,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from tallyflow.llm.columns import or_empty

_TURNS_TYPE = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class FixedRoleTurn:
    """A turn with a fixed ``role`` that joins the values at ``paths`` with blank lines. Omitted if all are null."""

    role: str
    paths: Sequence[str]

    def turns(self, fields: Mapping[str, Column]) -> Column:
        texts = [fields[path] for path in self.paths]
        joined = concat_ws("\n\n", *[nullif(text, lit("")) for text in texts])
        return when(coalesce(*texts).isNotNull(), array(struct(lit(self.role), joined)))


@dataclass(frozen=True)
class MessageTurns:
    """Turns whose role is read from the record: a single turn, or one per element for array paths (``[]``)."""

    role_path: str
    text_path: str
    renamed_roles: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> Sequence[str]:
        return self.role_path, self.text_path

    def turns(self, fields: Mapping[str, Column]) -> Column:
        roles, texts = (
            fields[path] if "[]" in path else array(fields[path]) for path in self.paths
        )
        role_map = _literal_map(self.renamed_roles)
        return zip_with(
            roles,
            texts,
            lambda role, text: struct(coalesce(role_map[role], role), text),
        )


@dataclass(frozen=True)
class Layout:
    name: str
    parts: Sequence[FixedRoleTurn | MessageTurns]
    optional: Sequence[str] = ()
    """Field paths that may be missing from a record with this layout."""

    @property
    def paths(self) -> set[str]:
        return {path for part in self.parts for path in part.paths}

    @property
    def required(self) -> list[str]:
        return sorted(self.paths - set(self.optional))

    @property
    def fingerprint(self) -> str:
        return hashlib.sha256("\n".join(self.required).encode()).hexdigest()


def _prompt_response_layout(
    name: str, prompt_paths: Sequence[str], response_path: str
) -> Layout:
    """Build a single-exchange layout. The system prompt and all prompt fields after the first are optional."""
    parts = [
        FixedRoleTurn("system", ["system"]),
        FixedRoleTurn("user", prompt_paths),
        FixedRoleTurn("assistant", [response_path]),
    ]
    return Layout(name, parts, optional=["system", *prompt_paths[1:]])


LAYOUTS = (
    Layout("turn_rows", [MessageTurns("role", "text")]),
    Layout("message_rows", [MessageTurns("role", "content")]),
    Layout(
        "messages",
        [
            FixedRoleTurn("system", ["system"]),
            MessageTurns("messages[].role", "messages[].content"),
        ],
        ["system"],
    ),
    Layout(
        "speakers",
        [
            FixedRoleTurn("system", ["system"]),
            MessageTurns(
                "conversations[].from",
                "conversations[].value",
                {"human": "user", "gpt": "assistant"},
            ),
        ],
        ["system"],
    ),
    _prompt_response_layout("instruction_output", ["instruction", "input"], "output"),
    _prompt_response_layout(
        "instruction_response", ["instruction", "context"], "response"
    ),
    _prompt_response_layout("prompt_completion", ["prompt"], "completion"),
    _prompt_response_layout("prompt_response", ["prompt"], "response"),
    _prompt_response_layout("question_answer", ["question", "context"], "answer"),
)


def parse_records(json_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Return ``conv_id`` and all layout fields parsed from the ``json`` column. Malformed JSON produces nulls."""
    schema = _schema_from_paths(
        sorted({path for layout in layouts for path in layout.paths})
    )
    return json_df.select("conv_id", inline(array(from_json("json", schema))))


def match_layouts(
    records_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Detect each record's layout and return its ``conv_id``, ``turn``, ``fingerprint``, ``layout`` and ``turns``.

    A record matches the first layout whose required paths are all non-null; other columns and fields are ignored.
    Unmatched records get a null fingerprint, layout and turns. The exception is a homogeneous table, where all
    schema-compatible layouts share a required path: unmatched records then fall back to the first of those layouts,
    with nulls for the missing values.
    ``turn`` orders the records within a conversation, and is null if ``records_df`` has no such column.
    """
    schema_paths = set(_field_paths(records_df.schema))
    candidates = [
        layout for layout in layouts if schema_paths.issuperset(layout.required)
    ]
    fields = {
        path: _extract_field(path, path in schema_paths)
        for layout in candidates
        for path in layout.paths
    }

    def match_fingerprint(layout: Layout) -> Column:
        populated_paths = [
            when(_is_populated(path, fields[path]), path) for path in layout.required
        ]
        return when(
            sha2(concat_ws("\n", *populated_paths), 256) == layout.fingerprint,
            layout.fingerprint,
        )

    is_homogeneous = candidates and schema_paths.intersection(
        *(layout.required for layout in candidates)
    )
    selected = coalesce(
        *map(match_fingerprint, candidates),
        lit(candidates[0].fingerprint if is_homogeneous else None).cast("string"),
    )
    fingerprint = col("fingerprint")
    layout_name = _literal_map(
        {layout.fingerprint: layout.name for layout in reversed(candidates)}
    )[fingerprint]
    turn_exprs = [
        when(fingerprint == layout.fingerprint, _extract_turns(layout, fields))
        for layout in candidates
    ]
    turns = coalesce(*turn_exprs, lit(None).cast(_TURNS_TYPE))
    turn = col("turn") if "turn" in records_df.columns else lit(None).cast("long")
    return records_df.withColumn("fingerprint", selected).select(
        "conv_id",
        turn.alias("turn"),
        fingerprint,
        layout_name.alias("layout"),
        turns.alias("turns"),
    )


def canonical_turns(
    records_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Explode records into one row per turn, with ``conv_id``, ``turn``, ``step``, ``role`` and ``text``.

    ``turn`` comes from the record and ``step`` is the position within it. A null role or text becomes an empty string.
    Records that ``match_layouts`` leaves unmatched are dropped.
    """
    exploded_df = match_layouts(records_df, layouts).select(
        "conv_id", "turn", posexplode("turns").alias("step", "said")
    )
    return exploded_df.select(
        "conv_id",
        "turn",
        "step",
        *[or_empty(f"said.{name}").alias(name) for name in ("role", "text")],
    )


def _extract_turns(layout: Layout, fields: Mapping[str, Column]) -> Column:
    return flatten(
        array_compact(
            array(*[part.turns(fields).cast(_TURNS_TYPE) for part in layout.parts])
        )
    )


def _extract_field(path: str, exists: bool) -> Column:
    value = col(path.replace("[]", "")) if exists else lit(None)
    return value.cast("array<string>" if "[]" in path else "string")


def _is_populated(path: str, value: Column) -> Column:
    return (
        F.exists(value, lambda element: element.isNotNull())
        if "[]" in path
        else value.isNotNull()
    )


def _field_paths(kind: DataType, path: str = "") -> Iterator[str]:
    if isinstance(kind, StructType):
        for struct_field in kind:
            yield from _field_paths(
                struct_field.dataType,
                f"{path}.{struct_field.name}" if path else struct_field.name,
            )
    elif isinstance(kind, ArrayType):
        yield from _field_paths(kind.elementType, f"{path}[]")
    else:
        yield path


def _schema_from_paths(paths: Sequence[str]) -> DataType:
    """Build a nested schema with a string field at each of ``paths``."""
    if paths == [""]:
        return StringType()
    child_paths: dict[str, list[str]] = {}
    for head, _, rest in (path.partition(".") for path in paths):
        child_paths.setdefault(head, []).append(rest)
    fields = [
        StructField(
            head.removesuffix("[]"),
            (
                ArrayType(_schema_from_paths(rest))
                if head.endswith("[]")
                else _schema_from_paths(rest)
            ),
        )
        for head, rest in child_paths.items()
    ]
    return StructType(fields)


def _literal_map(mapping: Mapping[str, str]) -> Column:
    return create_map(*map(lit, chain.from_iterable(mapping.items()))).cast(
        "map<string, string>"
    )
