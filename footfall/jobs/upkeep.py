"""Archive maintenance: roll up expired days into aggregates and compact small files.

The archive is a `Store` with two tiers, both partitioned by request date. `DETAIL` holds records.
`TOTALS` aggregates expired records by day, method, path and status, which is all that the standard
summary needs. A maintenance run updates both in one commit, so every request is in exactly one
tier even if the run is interrupted.
"""

import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from footfall import schemas
from footfall.errors import require_positive
from footfall.operators.summary import summarise_traffic
from footfall.sources import filesystem
from footfall.sources.store import Batch, Store, Table

TARGET_FILE_BYTES = 256 * 1024**2

_GROUP_KEY_SCHEMA = {
    "request_date": "date",
    "method": "string",
    "path": "string",
    "status": "int",
}
_SUM_COLUMNS = ("requests", "known_sizes", "total_bytes")
_METRIC_SCHEMA = dict.fromkeys([*_SUM_COLUMNS, "min_size", "max_size"], "bigint")


def _partition_date() -> Column:
    return col("request_date")


DETAIL = Table("detail", schemas.ACCESS_RECORDS, _partition_date)
TOTALS = Table(
    "totals",
    {"first_record_id": "bigint", **_GROUP_KEY_SCHEMA, **_METRIC_SCHEMA},
    _partition_date,
)


@dataclass(frozen=True)
class MaintenanceResult:
    """The days a maintenance run changed, and the unused folders it was not allowed to delete."""

    expired_days: list[str]
    merged_days: list[str]
    unused_folders: list[str]


@dataclass(frozen=True)
class _CompactionPlan:
    """One day's `writes` that contain small files, and the target number of output `files`."""

    writes: list[str]
    files: int


def store_records(archive: Store, records: DataFrame, batch: str) -> bool:
    """Append records, even to expired days, unless the named batch is already committed."""
    batch_name = f"records:{batch}"
    if archive.has_batch(batch_name):
        return False
    with archive.batch(batch_name) as txn:
        txn.append(DETAIL, records)
    return True


def _to_totals(records: DataFrame) -> DataFrame:
    """Convert each record to a single-request aggregate with the `TOTALS` schema."""
    request_count = lit(1).cast("bigint")
    size = col("size")
    metrics = [
        request_count,
        isnotnull(size).cast("bigint"),
        coalesce(size, lit(0)),
        size,
        size,
    ]
    return records.select("record_id", *_GROUP_KEY_SCHEMA, *metrics).toDF(
        *TOTALS.schema
    )


def _roll_up_expired_days(txn: Batch, days: Collection[str]) -> None:
    """Move the given days' records into `TOTALS`, merging late arrivals with existing totals."""
    combined = txn.read(TOTALS, days).union(_to_totals(txn.read(DETAIL, days)))
    totals = combined.groupBy(*_GROUP_KEY_SCHEMA).agg(
        F.min("first_record_id").alias("first_record_id"),
        F.min("min_size").alias("min_size"),
        F.max("max_size").alias("max_size"),
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
    )
    txn.replace(TOTALS, days, totals)
    txn.retire(DETAIL, days)


def _plan_compaction(
    archive: Store, day: str, file_bytes: int
) -> _CompactionPlan | None:
    """Plan to compact writes averaging under half the target file size, if fewer files result."""
    writes, small_files, small_bytes = [], 0, 0
    for write, folder in archive.folders(DETAIL, day).items():
        file_count, folder_bytes = filesystem.get_folder_usage(archive.spark, folder)
        if 2 * folder_bytes < file_count * file_bytes:
            writes.append(write)
            small_files = small_files + file_count
            small_bytes = small_bytes + folder_bytes
    target_files = math.ceil(small_bytes / file_bytes)
    return _CompactionPlan(writes, target_files) if target_files < small_files else None


def _repartition_for_compaction(
    records: DataFrame, merges: Mapping[str, _CompactionPlan]
) -> DataFrame:
    """Distribute each day's records evenly over a dedicated range of partitions."""
    file_counts = [plan.files for plan in merges.values()]
    ranges = pa.table(
        {
            "day": list(merges),
            "files": file_counts,
            "end": list(accumulate(file_counts)),
        }
    )
    # Safe to broadcast: the table has only one row per day.
    ranges_df = broadcast(records.sparkSession.createDataFrame(ranges))
    partition_id = col("end") - 1 - pmod(xxhash64("record_id", "ts"), "files")
    return (
        records.join(ranges_df, _partition_date().cast("string") == col("day"), "left")
        .select(
            *records.columns, coalesce(partition_id.cast("int"), lit(0)).alias("task")
        )
        .repartitionById(sum(file_counts), "task")
        .drop("task")
    )


def maintain_archive(
    archive: Store, cutoff: date, file_bytes: int = TARGET_FILE_BYTES
) -> MaintenanceResult:
    """Roll up records dated before `cutoff` into totals, and compact the other days' small files.

    Compacted files hold at most about `file_bytes`. Files that are already large enough and days
    that need no maintenance are not read. Repeating or skipping a run changes no rows.

    Superseded files are deleted after the commit if they were written through this `archive`
    instance. Superseded files from other runs are never deleted: they are no longer visible to
    readers, and the result lists their folders for the owner's retention tooling.
    """
    require_positive("file_bytes", file_bytes)
    days = sorted(archive.periods(DETAIL))
    expired = [day for day in days if day < date.isoformat(cutoff)]
    candidates = {
        day: _plan_compaction(archive, day, file_bytes) for day in days[len(expired) :]
    }
    plans = {day: plan for day, plan in candidates.items() if plan}
    if expired or plans:
        with archive.batch("upkeep", archive.version) as txn:
            if expired:
                _roll_up_expired_days(txn, expired)
            if plans:
                writes = {day: plan.writes for day, plan in plans.items()}
                txn.merge(
                    DETAIL, writes, partial(_repartition_for_compaction, merges=plans)
                )
    archive.remove_superseded()
    unused_folders = archive.unused_folders(DETAIL) + archive.unused_folders(TOTALS)
    return MaintenanceResult(expired, list(plans), unused_folders)


def read_stored_requests(archive: Store) -> DataFrame:
    """Return the union of both tiers, with the `TOTALS` columns and each row's source `tier`."""
    detail = _to_totals(archive.read(DETAIL)).withColumn("tier", lit(DETAIL.name))
    totals = archive.read(TOTALS).withColumn("tier", lit(TOTALS.name))
    return detail.union(totals).select(
        "first_record_id", "tier", *_GROUP_KEY_SCHEMA, *_METRIC_SCHEMA
    )


def archive_summary(archive: Store, top_n: int = 10) -> DataFrame:
    """Return the standard traffic summary of all stored requests, including expired ones."""
    requests = read_stored_requests(archive)
    return summarise_traffic(
        requests, top_n=top_n, position=["first_record_id"], totalled=True
    )
