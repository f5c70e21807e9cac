"""Exactly-once ingestion of log line streams into a record table and a quarantine table.

Each micro-batch is committed atomically to both outputs, and readers see only committed files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from footfall import schemas
from footfall.functions import clock, http
from footfall.operators import parsing
from footfall.sources.store import Batch, Store, Table
from footfall.streaming import runner

_FILE_LINES_SCHEMA = {
    "file": "string",
    **schemas.REQUEST,
    "line": "string",
    "reason": "string",
    "outcome": "string",
}
FEED_RECORDS = Table(
    "records",
    {
        "message_id": "bigint",
        "server_name": "string",
        "shipped_at": "timestamp",
        **schemas.REQUEST,
    },
    period=lambda: col("request_date"),
)
FEED_QUARANTINE = Table(
    "quarantine",
    {**schemas.LIVE_LINES, "reason": "string"},
    period=lambda: clock.utc_date("shipped_at"),
)


def start_feed_ingest(
    feed: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Ingest each feed message exactly once into `FEED_RECORDS` or `FEED_QUARANTINE`."""

    def process_batch(messages: DataFrame, store: Store, batch: Batch) -> None:
        batch.append(FEED_RECORDS, parsing.valid_records(messages))
        batch.append(FEED_QUARANTINE, parsing.malformed_lines(messages))

    parsed = parsing.prepare_for_storage(parsing.parse_access_log(feed))
    columns = ["server_name", *schemas.REQUEST, "line", "reason", "outcome"]
    return runner.maintain(parsed, columns, output, process_batch, every)


def start_folder_ingest(
    lines: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Ingest each file from `watch_log_folder` exactly once into a table partitioned by `outcome`."""
    parsed = parsing.prepare_for_storage(parsing.parse_access_log(lines)).select(
        *_FILE_LINES_SCHEMA
    )
    writer = parsed.writeStream.format("parquet").partitionBy("outcome")
    return runner.start(writer.option("path", f"{output}/lines"), output, every)


def read_ingested_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read all rows written by `start_folder_ingest`.

    Use `valid_records` and `malformed_lines` to select the records and the quarantined lines.
    """
    return spark.read.schema(schemas.to_ddl(_FILE_LINES_SCHEMA)).parquet(
        f"{output}/lines"
    )


def summarise_ingested_files(spark: SparkSession, output: str) -> DataFrame:
    """Return valid and malformed line counts, total bytes and time range for each ingested file."""
    counts = parsing.outcome_counts()
    return (
        read_ingested_lines(spark, output)
        .groupBy("file")
        .agg(
            counts[parsing.VALID].alias("valid_lines"),
            counts[parsing.MALFORMED].alias("malformed_lines"),
            http.total_bytes(),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
