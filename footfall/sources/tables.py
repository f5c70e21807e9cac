"""Readers for a site's input tables, each stored as `<name>.parquet` in one data folder."""

from pyspark.sql import DataFrame, SparkSession

from footfall import schemas


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data folder."""
    return f"{data_dir}/{name}.parquet"


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: schemas.Schema
) -> DataFrame:
    return spark.read.schema(schemas.to_ddl(schema)).parquet(table_path(data_dir, name))


def access_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of parsed requests. `record_id` follows input order, not event time."""
    return _read_table(spark, data_dir, "access_records", schemas.ACCESS_RECORDS)


def access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the decoded lines of uploaded log files that have not been ingested yet."""
    return _read_table(spark, data_dir, "access_lines", schemas.ACCESS_LINES)


def log_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per upload. Uploads with the same `file_name` are versions of one file."""
    return _read_table(spark, data_dir, "log_deliveries", schemas.LOG_DELIVERIES)


def log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read whole log files as bytes, gzip-compressed if the name ends in `.gz`."""
    return _read_table(spark, data_dir, "log_files", schemas.LOG_FILES)


def live_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded feed of log lines. Redelivered messages appear as exact duplicate rows."""
    return _read_table(spark, data_dir, "live_lines", schemas.LIVE_LINES)


def host_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manual robot/human labels for hosts. A higher `label_id` is more recent."""
    return _read_table(spark, data_dir, "host_labels", schemas.HOST_LABELS)
