"""Stored daily Theta sketches for estimating distinct hosts over any date range."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import theta_union_agg

from footfall.operators.sketches import (
    SKETCH_BITS,
    build_daily_host_sketches,
    estimate_rolling_hosts,
)
from footfall.sources.store import Store, Table

HOST_SKETCHES = Table(
    "daily_host_sketches", {"request_date": "date", "sketch": "binary"}
)


def merge_host_sketches(records: DataFrame, root: str) -> None:
    """Merge records, including late-arriving ones, into the stored sketches. This is idempotent."""
    store = Store(records.sparkSession, root)
    merged = (
        store.read(HOST_SKETCHES)
        .unionByName(build_daily_host_sketches(records))
        .groupBy("request_date")
        .agg(theta_union_agg("sketch", SKETCH_BITS).alias("sketch"))
    )
    with store.batch("merge", store.version) as transaction:
        transaction.replace(HOST_SKETCHES, store.periods(HOST_SKETCHES), merged)


def estimate_rolling_audience(
    spark: SparkSession, root: str, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct hosts over rolling windows of `window_days` ending on each stored date."""
    return estimate_rolling_hosts(Store(spark, root).read(HOST_SKETCHES), window_days)
