"""Operators that keep small per-key values in Spark's state store, so a batch only accesses the keys it contains.

Unlike a streaming aggregation, which emits only a key's new value, these operators also emit the previous value.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import Literal

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    instr,
    lpad,
    struct,
    substr,
    to_json,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from tallyflow import schemas

_AGG_FUNCTIONS = {"max": max, "sum": sum}


def pre_aggregate(
    stream: DataFrame, keys: Sequence[str], aggregations: Mapping[str, str]
) -> DataFrame:
    """Aggregate by key within each Arrow batch. ``aggregations`` maps each column to an Arrow function name.

    This requires no shuffle or state. Stateful operators other than aggregations shuffle every row,
    so without this map-side combine a hot key would overload a single task.
    """
    keys, aggregations = list(keys), dict(aggregations)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(keys, use_threads=False)
            yield from groups.aggregate(list(aggregations.items())).rename_columns(
                [*keys, *aggregations]
            ).to_batches()

    projected_df = stream.select(*keys, *aggregations)
    return projected_df.mapInArrow(aggregate_batches, projected_df.schema)


def aggregate_by_key(
    stream: DataFrame, key: str, agg_name: Literal["max", "sum"]
) -> DataFrame:
    """Maintain a running max or sum of each non-key column per ``key``, ignoring nulls. Use with update output mode.

    Each batch emits one row per changed key, with the old and new values in the ``before`` and ``after`` structs.
    """
    state_schema = schemas.struct(stream.drop(key).schema)
    agg_func = _AGG_FUNCTIONS[agg_name]
    value_cols = state_schema.names
    prefixes = ("before", "after")
    fields = {
        f"{prefix}_{field.name}": field.dataType
        for prefix in prefixes
        for field in state_schema
    }
    output_schema = schemas.struct(stream.select(key).schema, **fields)

    def update_state(
        keys: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        after = before = list(state.get) if state.exists else [None] * len(value_cols)
        for pdf in pdfs:
            inputs = (
                [acc, *pdf[name].tolist()] for acc, name in zip(after, value_cols)
            )
            non_null_inputs = (
                [value for value in values if value is not None] for values in inputs
            )
            after = [agg_func(values) if values else None for values in non_null_inputs]
        if after != before:
            state.update(tuple(after))
            yield pd.DataFrame(
                [[*keys, *before, *after]], columns=output_schema.names, dtype=object
            )

    grouped = pre_aggregate(stream, [key], dict.fromkeys(value_cols, agg_name)).groupBy(
        key
    )
    changes_df = grouped.applyInPandasWithState(
        update_state, output_schema, state_schema, "update", GroupStateTimeout.NoTimeout
    )
    return changes_df.select(
        key,
        *[
            struct(*[col(f"{prefix}_{name}").alias(name) for name in value_cols]).alias(
                prefix
            )
            for prefix in prefixes
        ],
    )


def encode_version(order_by: Sequence[Column], payload: Column) -> Column:
    """Encode a struct as a string that sorts by the ``order_by`` integers, so a key's max is its latest version."""
    unsigned_hex = (
        F.hex(column.cast("long").bitwiseXOR(-(2**63))) for column in order_by
    )
    return concat(*(lpad(digits, 16, "0") for digits in unsigned_hex), to_json(payload))


def decode_version_payload(version: Column, schema: StructType) -> Column:
    """Decode the payload struct from an ``encode_version`` string. Null input returns null."""
    return from_json(substr(version, instr(version, "{")), schema)
