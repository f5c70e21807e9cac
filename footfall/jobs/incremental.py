"""Incrementally load a record table that holds only the latest version of every uploaded log file.

The loaded deliveries and the records are updated in one atomic commit, so an interrupted run
changes nothing and the next run picks up its work. Records are partitioned by upload date: a run
appends to the table and rewrites only the partitions that contain a superseded version.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from footfall import schemas
from footfall.functions import clock, http
from footfall.operators.parsing import parse_records
from footfall.scaling.hot_keys import join_lookup
from footfall.sources.scratch import save_and_measure, stage
from footfall.sources.store import Store, Table

LOADED_DELIVERIES = Table("loaded_deliveries", schemas.LOG_DELIVERIES)
RECORDS = Table(
    "records",
    {
        "line_id": "bigint",
        "delivery_id": "bigint",
        "delivered_at": "timestamp",
        **schemas.REQUEST,
    },
    period=lambda: clock.utc_date("delivered_at"),
)


def _version_key() -> Column:
    """Return the sort key for a file's deliveries; the maximum is the current version."""
    return struct("delivered_at", "delivery_id")


def _find_version_changes(loaded: DataFrame, new_deliveries: DataFrame) -> DataFrame:
    """Return the new (`incoming`) and any superseded (`outgoing`) version of each changed file."""
    incoming = col("incoming")
    outgoing = col("outgoing")
    return (
        new_deliveries.select("file_name", _version_key().alias("incoming"))
        .unionByName(loaded.select("file_name", _version_key().alias("outgoing")), True)
        .groupBy("file_name")
        .agg(F.max(incoming).alias("incoming"), F.max(outgoing).alias("outgoing"))
        .filter(incoming.isNotNull() & (outgoing.isNull() | (incoming > outgoing)))
    )


def load_new_deliveries(lines: DataFrame, deliveries: DataFrame, root: str) -> int:
    """Load the deliveries that have not been loaded yet and return their count.

    A delivery must not be listed until all its lines are available. Lines of unlisted deliveries
    are ignored, and lines of a version that is already superseded on arrival are never parsed.
    """
    store = Store(lines.sparkSession, root)
    loaded = store.read(LOADED_DELIVERIES)
    pending = deliveries.select(*LOADED_DELIVERIES.schema).join(
        loaded, "delivery_id", "left_anti"
    )
    new_deliveries, metrics = save_and_measure(stage, pending)
    if not metrics["count"]:
        return 0

    version_changes = stage(_find_version_changes(loaded, new_deliveries))
    # The lookup has at most one row of two 8-byte values per new delivery.
    join_on_delivery = partial(
        join_lookup, on=["delivery_id"], lookup_bytes=16 * metrics["count"]
    )
    incoming_lines = join_on_delivery(lines, version_changes.select("incoming.*"))
    records = parse_records(incoming_lines).select(*RECORDS.schema)
    superseded = version_changes.select("outgoing.*").dropna()
    affected_dates = store.periods_touched(RECORDS, superseded)
    if affected_dates:
        retained_records = join_on_delivery(
            store.read(RECORDS, affected_dates), superseded, how="left_anti"
        )
        records = records.unionByName(retained_records)
    with store.batch("run", store.version) as transaction:
        transaction.replace(RECORDS, affected_dates, records)
        transaction.append(LOADED_DELIVERIES, new_deliveries)
    return metrics["count"]


def read_current_records(spark: SparkSession, root: str) -> DataFrame:
    """Read the stored records for the current version of every file."""
    return Store(spark, root).read(RECORDS)


def file_report(spark: SparkSession, root: str) -> DataFrame:
    """Report the current delivery, version count and stored record statistics for each file."""
    store = Store(spark, root)
    latest_id = F.max(_version_key())["delivery_id"].alias("delivery_id")
    files = (
        store.read(LOADED_DELIVERIES)
        .groupBy("file_name")
        .agg(latest_id, count("*").alias("versions"))
    )
    record_stats = (
        store.read(RECORDS)
        .groupBy("delivery_id")
        .agg(
            count("*").alias("stored_records"),
            http.total_bytes(),
            F.max("ts").alias("last_ts"),
        )
    )
    return (
        files.join(record_stats, "delivery_id", "left")
        .fillna(0, ["stored_records", "total_bytes"])
        .select(*files.columns, "stored_records", "total_bytes", "last_ts")
    )
