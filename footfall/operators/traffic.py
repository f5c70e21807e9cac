"""Basic aggregations of request records by path, day and status.

All counts use map-side partial aggregation, so a hot path, day or status does not cause skew.
The day of a request is always `request_date`, the date written in its log line.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, row_number, struct

from footfall.functions import http
from footfall.scaling.ranking import top_rows


def get_requests(records: DataFrame) -> DataFrame:
    """Return the records whose method is exactly `GET`, regardless of status."""
    return records.filter(http.is_get())


def requests_by_day(records: DataFrame) -> DataFrame:
    """Count requests per day, sorted by date. Days without traffic are omitted."""
    return (
        records.groupBy("request_date")
        .agg(http.request_count())
        .orderBy("request_date")
    )


def status_counts(records: DataFrame) -> DataFrame:
    """Count requests per observed status, in ascending order of status."""
    return records.groupBy("status").agg(http.request_count()).orderBy("status")


def success_split(records: DataFrame) -> DataFrame:
    """Return one row with the counts of status 200 and non-200 responses."""
    return records.agg(
        count_if(http.is_success()).alias("successful_responses"),
        count_if(~http.is_success()).alias("non_200_responses"),
    )


def top_get_paths(records: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the top `top_n` raw paths by GET request count, breaking ties by code point order."""
    counts = get_requests(records).groupBy("path").agg(http.request_count())
    return top_rows(counts, [desc("requests"), "path"], top_n)


def top_days(records: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the top `top_n` days by request count, breaking ties by earliest date."""
    counts = records.groupBy("request_date").agg(http.request_count())
    return top_rows(counts, [desc("requests"), "request_date"], top_n)


def busiest_day(
    records: DataFrame, position: Sequence[str] = ("request_date",)
) -> DataFrame:
    """Return the day with the most requests, breaking ties by first row in `position` order."""
    *prefix_cols, last_col = position
    partial_counts = records.groupBy("request_date", *prefix_cols).agg(
        http.request_count(), F.min(last_col).alias("first")
    )
    daily_counts = partial_counts.groupBy("request_date").agg(
        F.sum("requests").alias("requests"),
        F.min(struct(*prefix_cols, "first")).alias("first"),
    )
    return daily_counts.orderBy(desc("requests"), "first").limit(1).drop("first")


def daily_summary(records: DataFrame) -> DataFrame:
    """Return each day's requests, distinct hosts, success and size statistics, and traffic rank."""
    daily_stats = records.groupBy("request_date").agg(
        http.request_count(),
        http.distinct_host_count(),
        count_if(http.is_success()).alias("successful"),
        count_if(~http.is_success()).alias("non_200"),
        (count_if(http.is_success()) / count("*")).alias("success_share"),
        F.min("size").alias("min_size"),
        F.max("size").alias("max_size"),
        avg("size").alias("mean_size"),
    )
    # An unpartitioned window is safe here: there is only one row per calendar day.
    rank_window = Window.orderBy(desc("requests"), "request_date")
    return daily_stats.withColumn("busy_rank", row_number().over(rank_window))


def traffic_breakdown(
    records: DataFrame, dimensions: Sequence[str] = ("request_date", "method", "status")
) -> DataFrame:
    """Compute requests, request share, exact distinct hosts and bytes over a cube of `dimensions`.

    Rolled-up dimensions are null in subtotal rows. Records are pre-aggregated by host and
    dimensions, so the cube expands those rows rather than the raw records.
    """
    host_totals = records.groupBy(*dimensions, "host").agg(
        http.request_count(), http.total_bytes()
    )
    subtotals = host_totals.cube(*dimensions).agg(
        F.sum("requests").alias("requests"),
        http.distinct_host_count(),
        F.sum("total_bytes").alias("total_bytes"),
    )
    share = col("requests") / records.agg(count("*")).scalar()
    return subtotals.select(
        *dimensions, "requests", share.alias("request_share"), "hosts", "total_bytes"
    )
