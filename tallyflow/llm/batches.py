"""Helpers for processing a DataFrame's Arrow batches in Python with bounded memory, plus shared NumPy utilities."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyflow.llm.columns import pack_row

# Serialize this package's code with each task so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

Batches = Iterable[pa.RecordBatch]

_ROW_CONVERSION_BYTES = 2**21
_OUTPUT_BATCH_ROWS = 512


def split_batches(batches: Batches, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split batches until each fits in ``max_bytes`` or has a single row. Empty batches are dropped."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > max_bytes:
            mid = batch.num_rows // 2
            yield from split_batches([batch.slice(0, mid), batch.slice(mid)], max_bytes)
        elif batch.num_rows:
            yield batch


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield rows as tuples, converting one small batch at a time."""
    for batch in split_batches(batches, _ROW_CONVERSION_BYTES):
        yield from zip(*(column.to_pylist() for column in batch.columns))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield the columns of ``schema`` for each output batch."""
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                [pa.array(col, field.type) for col, field in zip(columns, fields)],
                schema=fields,
            )

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterable[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` as tuples. Intended for expensive per-row processing."""

    def process_partition(batches: Batches) -> Iterator[Sequence]:
        results = iter(func(iter_rows(batches)))
        while output_rows := list(islice(results, _OUTPUT_BATCH_ROWS)):
            yield list(zip(*output_rows))

    return map_batches(df, process_partition, schema)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    max_bytes: int = 2**22,
) -> DataFrame:
    """Add the columns of ``schema`` by applying ``func`` to ``input_col``, replacing columns with the same names."""
    output_cols = StructType.fromDDL(schema).names
    packed_df = df.select(pack_row(df, *output_cols), input_col.alias("argument"))

    def process_partition(batches: Batches) -> Iterator[Sequence]:
        for batch in split_batches(batches, max_bytes):
            yield [batch["row"], *func(batch["argument"])]

    passthrough_ddl = StructType([packed_df.schema["row"]]).toNullable().toDDL()
    return map_batches(
        packed_df, process_partition, f"{passthrough_ddl}, {schema}"
    ).select("row.*", *output_cols)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row and every row that differs from the previous one."""
    mask = np.ones(len(columns[0]), dtype=bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed
