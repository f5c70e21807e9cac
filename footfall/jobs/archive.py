"""The long-term record archive: plain Parquet partitioned by request date.

Each date is subpartitioned by batch: `request_date=2024-02-25/batch=<name>/`. Adding a batch
overwrites only that batch's partitions, so rerunning or resuming it creates no duplicates and
leaves other batches and dates untouched.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from footfall import schemas
from footfall.functions import http
from footfall.sources import outputs

# Records keep whichever of these ID columns they have; a missing one is read as null.
_ID_SCHEMA = {"record_id": "bigint", "line_id": "bigint"}
ARCHIVE_SCHEMA = {**_ID_SCHEMA, **schemas.REQUEST, "batch": "string"}


def add_to_archive(records: DataFrame, archive: str, batch: str) -> None:
    """Write records, including late-arriving ones, to their request date partitions as `batch`."""
    if not re.fullmatch(r"[A-Za-z0-9._-]+", batch):
        raise ValueError(
            f"a batch name may hold only letters, digits, '.', '_' and '-': {batch!r}"
        )
    id_cols = [name for name in _ID_SCHEMA if name in records.columns]
    # Rebalancing writes one file for a low-volume day and splits a large day across many tasks.
    rebalanced = records.select(*id_cols, *schemas.REQUEST).hint(
        "rebalance", "request_date"
    )
    writer = rebalanced.withColumn("batch", lit(batch)).write.partitionBy(
        "request_date", "batch"
    )
    with outputs.writing(archive):
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            archive
        )


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Read all archived records with their `batch`; filters on `request_date` prune partitions."""
    return spark.read.schema(schemas.to_ddl(ARCHIVE_SCHEMA)).parquet(archive)


def archive_report(spark: SparkSession, archive: str, batch: str) -> DataFrame:
    """Report daily record counts for `batch` and for other batches, distinct hosts and bytes."""
    is_in_batch = col("batch") == batch
    return (
        read_archive(spark, archive)
        .groupBy("request_date")
        .agg(
            count_if(~is_in_batch).alias("earlier_records"),
            count_if(is_in_batch).alias("added_records"),
            http.distinct_host_count(),
            http.total_bytes(),
        )
    )
