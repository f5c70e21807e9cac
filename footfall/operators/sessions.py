"""Sessionisation: split each host's requests at inactivity gaps of more than 30 minutes.

A time bucket as long as the gap cannot contain two sessions of one host. Records are therefore
pre-aggregated, map side first, into one *span* per host and bucket, and only the spans are sorted.
This limits each host to 48 spans a day, regardless of its request volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, unix_seconds, when

from footfall.errors import require_positive
from footfall.functions import clock, http

SESSION_GAP = 30 * clock.MINUTE


def span_number(gap: int = SESSION_GAP) -> Column:
    """Return the number of the time bucket containing `ts`, aliased as `span`."""
    require_positive("gap", gap)
    return clock.period_number("ts", gap).alias("span")


def aggregate_activity_spans(
    records: DataFrame, *agg_exprs: Column, gap: int = SESSION_GAP
) -> DataFrame:
    """Return one row per host and `span`, with `first_ts`, `last_ts` and the given aggregates."""
    return records.groupBy("host", span_number(gap)).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), *agg_exprs
    )


def assign_session_numbers(spans: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Add a 1-based `session_no` per host to activity spans, which may overlap.

    `opens` is 1 for the first span of a session and 0 otherwise.
    """
    host_window = Window.partitionBy("host").orderBy("first_ts", "last_ts")
    last_active_ts = F.max("last_ts").over(
        host_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = unix_seconds("first_ts") - unix_seconds(last_active_ts) <= gap
    flagged_spans = spans.withColumn("opens", when(is_same_session, 0).otherwise(1))
    return flagged_spans.withColumn("session_no", F.sum("opens").over(host_window))


def merge_spans(
    spans: DataFrame, *agg_exprs: Column, gap: int = SESSION_GAP
) -> DataFrame:
    """Merge spans or existing sessions into sessions. Requires `requests` and `total_bytes`."""
    return (
        assign_session_numbers(spans, gap)
        .groupBy("host", "session_no")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            *agg_exprs,
            F.sum("requests").alias("requests"),
            F.sum("total_bytes").alias("total_bytes"),
        )
    )


def host_sessions(records: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Return one row per session, with its time range, entry and exit paths, requests and bytes."""
    request = struct("ts", "record_id", "path")
    spans = aggregate_activity_spans(
        records,
        F.min(request).alias("first"),
        F.max(request).alias("last"),
        http.request_count(),
        http.total_bytes(),
        gap=gap,
    )
    entry_path = F.min("first")["path"]
    exit_path = F.max("last")["path"]
    return merge_spans(
        spans, entry_path.alias("entry_path"), exit_path.alias("exit_path"), gap=gap
    )
