"""Column names and types of the tables that the library reads and writes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from footfall.errors import SchemaError

Schema = Mapping[str, str]

# One parsed request. `ts` is the event time; `request_date` is the date written in the log line.
REQUEST: Schema = {
    "host": "string",
    "ts": "timestamp",
    "request_date": "date",
    "utc_offset_seconds": "int",
    "method": "string",
    "path": "string",
    "protocol": "string",
    "status": "int",
    "size": "bigint",
}

# The record table that the batch jobs publish for other teams.
PUBLISHED_RECORDS: Schema = {
    "host": "string",
    "timestamp": "timestamp",
    "request_date": "date",
    "method": "string",
    "path": "string",
    "protocol": "string",
    "status": "int",
    "size": "bigint",
}

ACCESS_RECORDS: Schema = {"record_id": "bigint", **REQUEST}
ACCESS_LINES: Schema = {"line_id": "bigint", "delivery_id": "bigint", "line": "string"}
LOG_FILES: Schema = {"file_id": "bigint", "file_name": "string", "file_bytes": "binary"}
HOST_LABELS: Schema = {"label_id": "bigint", "host": "string", "is_robot": "int"}
LOG_DELIVERIES: Schema = {
    "delivery_id": "bigint",
    "file_name": "string",
    "server_name": "string",
    "delivered_at": "timestamp",
}
LIVE_LINES: Schema = {
    "message_id": "bigint",
    "server_name": "string",
    "shipped_at": "timestamp",
    "line": "string",
}


def to_ddl(schema: Schema) -> str:
    """Render a schema as a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def create_empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    columns = [lit(None).cast(dtype).alias(name) for name, dtype in schema.items()]
    return spark.range(0).select(*columns).limit(0)


def require_schema(df: DataFrame, schema: Schema) -> None:
    """Raise `SchemaError` unless `df` has every column of `schema` with its declared type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} must be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in schema.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaError("; ".join(mismatches))
