"""Pre-aggregated daily GET counts per path, so that rankings do not rescan the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from footfall.functions import http
from footfall.operators.traffic import get_requests
from footfall.sources.scratch import checkpoint
from footfall.sources.store import Store, Table

PATH_COUNTS = Table(
    "daily_path_counts",
    {
        "request_date": "date",
        "path": "string",
        "requests": "bigint",
        "last_ts": "timestamp",
        "inserted_by": "string",
        "updated_by": "string",
    },
    period=lambda: col("request_date"),
)


def merge_path_counts(records: DataFrame, root: str, batch: str) -> bool:
    """Add the GET counts of new records to the stored totals, rewriting only affected partitions.

    Returns False without changing anything if a batch with this name has already been merged.
    """
    store = Store(records.sparkSession, root)
    if store.has_batch(batch):
        return False
    new_counts = checkpoint(
        get_requests(records)
        .groupBy("request_date", "path")
        .agg(http.request_count(), F.max("ts").alias("last_ts"))
    )
    affected_dates = store.periods_touched(PATH_COUNTS, new_counts)
    has_new_counts = bool_or(col("updated_by").isNull())
    merged = (
        store.read(PATH_COUNTS, affected_dates)
        .unionByName(new_counts, allowMissingColumns=True)
        .groupBy("request_date", "path")
        .agg(
            F.sum("requests").alias("requests"),
            F.max("last_ts").alias("last_ts"),
            coalesce(F.max("inserted_by"), lit(batch)).alias("inserted_by"),
            when(has_new_counts, batch)
            .otherwise(F.max("updated_by"))
            .alias("updated_by"),
        )
    )
    with store.batch(batch) as transaction:
        transaction.replace(PATH_COUNTS, affected_dates, merged)
    return True


def read_path_counts(spark: SparkSession, root: str) -> DataFrame:
    """Read the stored counts, with the batches that inserted and last updated each row."""
    return Store(spark, root).read(PATH_COUNTS)


def merge_report(spark: SparkSession, root: str, batch: str) -> DataFrame:
    """Return the stored counts, with the `merge_action` the latest batch applied to each row."""
    action = (
        when(col("inserted_by") == batch, "inserted")
        .when(col("updated_by") == batch, "updated")
        .otherwise("unchanged")
    )
    return read_path_counts(spark, root).select(
        "request_date", "path", "requests", "last_ts", action.alias("merge_action")
    )
