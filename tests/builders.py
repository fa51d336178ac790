"""Builders for small test tables. All names, accounts and messages are synthetic."""

import json
import os
import uuid
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyflow import schemas
from tallyflow.sources.tables import TABLE_SCHEMAS, table_path

START_TIME = datetime(2024, 12, 1)
NAN, INFINITY = float("nan"), float("inf")


def make_uuid(number: int) -> str:
    """Return a deterministic lowercase UUID that contains letters, so tests can vary its case."""
    return str(uuid.UUID(int=(0xABCDEF << 104) + number))


def at(**timedelta_kwargs: float) -> datetime:
    return START_TIME + timedelta(**timedelta_kwargs)


def item(
    name: str | None = "tea", quantity: int | None = 1, price: float | None = 1.0
) -> dict:
    return {
        "item_id": make_uuid(0),
        "product_name": name,
        "quantity": quantity,
        "unit_price": price,
    }


def make_shipping(**changes: Any) -> dict:
    return {
        "address": "1 Mill Lane\nAlder",
        "shipping_method": "Standard",
        "shipping_cost": 5.0,
        "estimated_delivery": "2024-12-04",
        "tracking_number": make_uuid(0),
    } | changes


def make_document(number: int = 1, **changes: Any) -> dict:
    """Build a transaction document with valid defaults, overridden by ``changes``."""
    return {
        "transaction_id": make_uuid(number),
        "account_number": "100",
        "account_holder": "Sam Example",
        "transaction_type": "withdrawal",
        "amount": 10.0,
        "currency": "USD",
        "transaction_date": "2024-12-01",
        "merchant_name": "Corner Shop",
        "merchant_category": "Food",
        "location": "Alder",
        "balance_after_transaction": 1000.0,
        "transaction_items": [item("x", 2, 1.1), item("y", 1, 3.0)],
        "shipping_info": make_shipping(),
        "customer_feedback": True,
        "discount_applied": False,
    } | changes


def make_stored_row(number: int = 1, **changes: Any) -> dict:
    """Build a row of the keyed table."""
    row = make_document(number) | make_shipping()
    derived = {
        "transaction_date": date(2024, 6, 1),
        "shipping_address": row["address"],
        "estimated_delivery": date(2024, 6, 4),
        "products_list": "x,y",
        "total_price_spent": 5.0,
        "total_quantity_bought": 3,
        "written_at": datetime(2024, 6, 1, 12),
    }
    return {name: (row | derived)[name] for name in schemas.STORED.names} | changes


def make_message(
    value: Mapping | str | bytes | None, offset: int = 0, **changes: Any
) -> dict:
    """Build a topic message. By default, messages arrive one second apart in offset order."""
    if isinstance(value, Mapping):
        value = json.dumps(value)
    if isinstance(value, str):
        value = value.encode()
    return {
        "partition_id": 0,
        "log_offset": offset,
        "received_at": at(seconds=offset),
        "value": value,
    } | changes


def make_messages(*values: Mapping | str | bytes | None) -> list[dict]:
    return [make_message(value, offset) for offset, value in enumerate(values)]


def make_landed_document(
    doc_id: int, received_at: datetime, number: int | None = None, **changes: Any
) -> dict:
    """Build a landed document. The transaction id is derived from ``number`` if given, otherwise from ``doc_id``."""
    return {"doc_id": doc_id, "received_at": received_at} | make_document(
        doc_id if number is None else number, **changes
    )


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def land_file(source_dir: Path, rows: Iterable[Mapping], schema: StructType) -> None:
    """Add a Parquet file to a streaming source directory, setting its mtime so it is read after the existing files."""
    source_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(source_dir.iterdir()))
    file_path = source_dir / f"{file_index:04}.parquet"
    pq.write_table(make_arrow_table(rows, schema), file_path)
    os.utime(file_path, (file_index + 1, file_index + 1))
