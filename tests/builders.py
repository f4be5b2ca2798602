"""Builders for small test inputs."""

import json
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ordermill.schemas import MESSAGE_SCHEMA

BASE_TIME = datetime(2025, 3, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(**offset):
    """Return BASE_TIME plus an offset, e.g. `timestamp_at(minutes=5)`."""
    return BASE_TIME + timedelta(**offset)


def make_arrow_table(rows, schema):
    fields = [
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    ]
    columns = list(zip(*rows)) or [[]] * len(fields)
    return pa.table(dict(zip((name for name, _ in fields), columns)), pa.schema(fields))


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def append_parquet_file(folder, rows, schema):
    """Write the rows to a new Parquet file that a file stream reads after the existing files."""
    folder = Path(folder)
    folder.mkdir(parents=True, exist_ok=True)
    file_index = len(list(folder.iterdir()))
    file_path = folder / f"delivery-{file_index}.parquet"
    pq.write_table(make_arrow_table(rows, schema), file_path)
    os.utime(file_path, (file_index + 1, file_index + 1))


def make_order_payload(**overrides):
    """Return a well-formed JSON order payload with the given field overrides."""
    order = {
        "order_id": 1,
        "created_at": "2025-03-01T00:00:00Z",
        "discount": None,
        "product_id": 14,
        "quantity": 2,
        "subtotal": 40.0,
        "tax": 2.5,
        "total": 42.5,
        "customer_id": 7,
    }
    return json.dumps(order | overrides, default=datetime.isoformat).encode()


def make_message_rows(payloads, first_offset=0):
    """Return one message row per payload, with timestamps one second apart."""
    return [
        (0, offset, timestamp_at(seconds=offset), payload)
        for offset, payload in enumerate(payloads, first_offset)
    ]


def messages(spark, payloads):
    return make_df(spark, make_message_rows(payloads), MESSAGE_SCHEMA)


def customers(spark, *records):
    """Create a customer DataFrame from (customer_id, source, state) tuples."""
    return make_df(spark, records, "customer_id string, source string, state string")


def evaluate_expression(spark, column_fn, texts):
    """Apply a column function to each string and return the results in input order."""
    df = make_df(spark, list(enumerate(texts)), "place int, text string")
    return (
        df.orderBy("place")
        .select(column_fn(df["text"]))
        .toArrow()
        .column(0)
        .to_pylist()
    )
