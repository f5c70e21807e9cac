"""Helpers for building synthetic log lines, records and tables."""

from collections.abc import Iterable
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from footfall import schemas

START = datetime(2021, 3, 10)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def timestamp_at(seconds: float) -> datetime:
    """Return the UTC timestamp `seconds` after `START`."""
    return START + timedelta(seconds=seconds)


def make_arrow_table(schema: schemas.Schema, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from dicts or from tuples in column order."""
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    fields = [(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    return pa.Table.from_pylist(records, schema=pa.schema(fields))


def make_dataframe(
    spark: SparkSession, schema: schemas.Schema, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from rows. Naive timestamps are treated as UTC."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def request(seconds: int = 0, **fields) -> dict:
    """Build a successful GET request `seconds` after `START`, with optional field overrides."""
    offset = fields.get("utc_offset_seconds", 0)
    return {
        "host": "h1",
        "ts": timestamp_at(seconds),
        "request_date": timestamp_at(seconds + offset).date(),
        "utc_offset_seconds": offset,
        "method": "GET",
        "path": "/x",
        "protocol": "HTTP/1.0",
        "status": 200,
        "size": 512,
        **fields,
    }


def assign_record_ids(requests: Iterable[dict]) -> list[dict]:
    """Give each request its 1-based position as `record_id`, unless it already has one."""
    return [
        {"record_id": record_id, **fields}
        for record_id, fields in enumerate(requests, 1)
    ]


def make_records(spark: SparkSession, requests: Iterable[dict]) -> DataFrame:
    """Build a DataFrame of archived access records from requests."""
    return make_dataframe(spark, schemas.ACCESS_RECORDS, assign_record_ids(requests))


def as_line(fields: dict) -> str:
    """Format a request as a raw log line."""
    tz = timezone(timedelta(seconds=fields["utc_offset_seconds"]))
    local_ts = fields["ts"].replace(tzinfo=timezone.utc).astimezone(tz)
    size = "-" if fields["size"] is None else fields["size"]
    return (
        f"{fields['host']} - - [{local_ts:%d/%b/%Y:%X %z}] "
        f'"{fields["method"]} {fields["path"]} {fields["protocol"]}" {fields["status"]:03d} {size}'
    )


def line(seconds: int = 0, **fields) -> str:
    """Build a `request` and format it as a log line."""
    return as_line(request(seconds, **fields))


def lines(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of raw log lines for one delivery, with `line_id` starting at 1."""
    return make_dataframe(
        spark, schemas.ACCESS_LINES, [(n, 1, text) for n, text in enumerate(texts, 1)]
    )
