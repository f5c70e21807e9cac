"""Resource history: broken paths, size changes and bytes saved by caching.

A path's records are ordered by `ts`, then `record_id`. Hot keys such as the home page or a logo can
skew the data heavily, so no step here sends all of one path's records to a single task.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    row_number,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from footfall.functions import http, urls
from footfall.functions.http import NOT_FOUND, NOT_MODIFIED, OK
from footfall.scaling.edit_distance import find_nearest_texts
from footfall.scaling.hot_keys import join_lookup
from footfall.scaling.ordering import SLICE, RangeSlices
from footfall.sources.scratch import stage


def _event_order_key() -> Column:
    """Encode (`ts`, `record_id`) as one number, since `max` over a struct would force a sort."""
    seconds = unix_seconds("ts").cast("decimal(13, 0)")
    return seconds * lit(Decimal(2**64)) + col("record_id")


def _compute_path_health(records: DataFrame) -> DataFrame:
    """Find each GET path's `last_ok` response (200 or 304); set `is_broken` if its latest is 404."""
    is_ok = ~http.has_status(NOT_FOUND)
    last_ok = F.max(when(is_ok, col("moment")))
    last_event = F.max("moment")
    return (
        records.filter(http.is_get() & http.has_status(OK, NOT_MODIFIED, NOT_FOUND))
        .withColumn("moment", _event_order_key())
        .groupBy("path")
        .agg(
            last_ok.alias("last_ok"),
            F.max(when(is_ok, col("ts"))).alias("last_ok_ts"),
            (~last_ok.eqNullSafe(last_event)).alias("is_broken"),
        )
    )


def find_working_paths(records: DataFrame) -> DataFrame:
    """Return the paths whose latest response was not a 404, with that response's timestamp."""
    return (
        _compute_path_health(records)
        .filter(~col("is_broken"))
        .select("path", "last_ok_ts")
    )


def broken_paths(records: DataFrame) -> DataFrame:
    """Return the paths that now return 404, with their current failure streak and last success."""
    broken = _compute_path_health(records).filter("is_broken")
    failures = records.filter(http.is_get() & http.has_status(NOT_FOUND))
    return (
        join_lookup(
            failures.select("path", "ts", "record_id", "host"), broken, ["path"]
        )
        .filter(col("last_ok").isNull() | (_event_order_key() > col("last_ok")))
        .groupBy("path")
        .agg(
            F.min("ts").alias("broken_since"),
            count("*").alias("failures"),
            http.distinct_host_count(),
            F.max("last_ok_ts").alias("last_ok_ts"),
        )
    )


def suggest_redirects(records: DataFrame) -> DataFrame:
    """Match each path with 404s and no 200s to the nearest served path within edit distance 2.

    Query strings are stripped first. Ties go to the most served path, then by code point order.
    """
    success_count = col("served")
    paths = stage(
        records.filter(http.has_status(OK, NOT_FOUND))
        .groupBy(urls.strip_query("path").alias("text"))
        .agg(count_if(http.is_success()).alias("served"), http.request_count())
    )
    missing_paths = paths.filter(success_count == 0).select(
        "text", col("requests").alias("weight")
    )
    working_paths = paths.filter(success_count > 0).select(
        "text", success_count.alias("weight")
    )
    return (
        find_nearest_texts(missing_paths, working_paths)
        .select("text", "nearest", "distance", "weight")
        .toDF("missing_path", "suggested_path", "distance", "not_found")
    )


def _find_size_runs(responses: DataFrame, slices: RangeSlices) -> DataFrame:
    """Run-length encode sizes per slice, keeping each run's first record and `responses` count."""
    full_window = slices.window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_rows = count("*").over(full_window) - row_number().over(slices.window) + 1
    is_same_size = lag("size").over(slices.window).eqNullSafe(col("size"))
    return (
        slices.assign(responses)
        .withColumns({"remaining": remaining_rows, "continues": is_same_size})
        .filter(~col("continues"))
        .withColumn(
            "responses", col("remaining") - lead("remaining", 1, 0).over(slices.window)
        )
        .drop("remaining", "continues")
    )


def resource_size_history(records: DataFrame) -> DataFrame:
    """Build each static resource's version history, with one row per period of constant size.

    Each slice is reduced to runs of equal size first, so only the runs are merged across slices.
    """
    responses = records.filter(
        http.is_get()
        & http.is_success()
        & col("size").isNotNull()
        & ~col("path").contains("?")
    ).select("path", unix_micros("ts").alias("time"), "record_id", "size")
    slices = RangeSlices.of(responses, ["path"], ["time", "record_id"])
    runs = stage(_find_size_runs(responses, slices))
    flagged_runs = slices.with_next(runs, "size", "time").withColumn(
        "ends_version", (~col("next_size").eqNullSafe(col("size"))).cast("int")
    )
    end_flag = col("ends_version")
    return (
        slices.with_running_sum(flagged_runs, ended=end_flag)
        .groupBy("path", (col("ended") - end_flag + 1).alias("version_no"), "size")
        .agg(
            F.sum("responses").alias("responses"),
            timestamp_micros(F.min("time")).alias("valid_from"),
            timestamp_micros(F.max(when(end_flag == 1, col("next_time")))).alias(
                "valid_to"
            ),
        )
    )


def not_modified_savings(records: DataFrame) -> DataFrame:
    """Compute the daily bytes saved by 304 responses, using each path's last known size.

    This as-of join forward-fills sizes over a single ordered sequence of 200 and 304 responses.
    Sizes are filled within each slice first. Any 304s before a slice's first full response use the
    last known size from the earlier slices of the same path.
    """
    is_full_response = http.is_success() & col("size").isNotNull()
    events = records.filter(
        http.is_get() & (is_full_response | http.has_status(NOT_MODIFIED))
    ).select(
        "path",
        unix_micros("ts").alias("time"),
        "status",
        "record_id",
        "size",
        "request_date",
    )
    # On equal timestamps, a 200 sorts before a 304 and so supplies its size.
    slices = RangeSlices.of(events, ["path"], ["time", "status", "record_id"])
    size = when(http.is_success(), col("size"))
    running_window = slices.window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slices.window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    as_of_size, final_size = (
        last(size, ignorenulls=True).over(w) for w in (running_window, full_window)
    )
    slice_keys = [
        when(slices.is_divided(), col(name)).alias(name) for name in ("path", SLICE)
    ]
    slice_totals = (
        slices.assign(events)
        .withColumns(
            {
                "price": when(http.has_status(NOT_MODIFIED), as_of_size),
                "closing": final_size,
            }
        )
        .groupBy(*slice_keys, "request_date")
        .agg(
            count_if(http.has_status(NOT_MODIFIED)).alias("not_modified"),
            count("price").alias("priced"),
            http.sum_or_zero("price").alias("saved_bytes"),
            F.max("closing").alias("closing"),
        )
    )

    prior_window = (
        Window.partitionBy("path")
        .orderBy(SLICE)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    prior_size = when(
        isnotnull("path"), last("closing", ignorenulls=True).over(prior_window)
    )
    filled_count = when(isnotnull("carried"), col("not_modified") - col("priced"))
    filled_bytes = http.sum_or_zero(filled_count * col("carried"))
    return (
        slice_totals.withColumn("carried", prior_size)
        .filter(col("not_modified") > 0)
        .groupBy("request_date")
        .agg(
            F.sum("not_modified").alias("not_modified"),
            (F.sum("priced") + http.sum_or_zero(filled_count)).alias("priced"),
            (F.sum("saved_bytes") + filled_bytes).alias("saved_bytes"),
        )
    )
