"""Aggregate queries on the archive: summaries, top-N rankings, status counts and subtotals."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import parsing, summary, traffic
from footfall.plans.common_sql import (
    ISO_TIME,
    RECORDS_CTE,
    TOTAL_BYTES,
    build_summary_sql,
)
from footfall.sources.tables import access_records


def summarise_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard summary of the archive as report rows."""
    records_df = access_records(spark, data_dir)
    return summary.flatten_summary(
        summary.summarise_records(records_df, position=["record_id"])
    )


SUMMARISE_RECORDS_SQL = build_summary_sql("access_records", "record_id", "0")


def serialise_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise records for export, with ISO-8601 timestamps in their original UTC offset."""
    return parsing.serialise_records(
        access_records(spark, data_dir), keep=["record_id"]
    )


SERIALISE_RECORDS_SQL = f"""
WITH {RECORDS_CTE}
SELECT record_id, host, {ISO_TIME}, method, path, protocol, status, size FROM records
"""


def filter_get_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose method is exactly GET."""
    return traffic.get_requests(access_records(spark, data_dir))


FILTER_GET_REQUESTS_SQL = f"""
WITH {RECORDS_CTE}
SELECT record_id, host, ts, request_date, utc_offset_seconds, method, path, protocol, status, size
FROM records WHERE method = 'GET'
"""


def top_get_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten paths by GET request count."""
    return traffic.top_get_paths(access_records(spark, data_dir))


TOP_GET_PATHS_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, path)::INT AS rank, path, count(*) AS requests
FROM access_records WHERE method = 'GET' GROUP BY path ORDER BY rank LIMIT 10
"""


def requests_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per day, omitting days with no requests."""
    return traffic.requests_by_day(access_records(spark, data_dir))


REQUESTS_BY_DAY_SQL = (
    "SELECT request_date, count(*) AS requests FROM access_records GROUP BY 1"
)


def top_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten days by request count."""
    return traffic.top_days(access_records(spark, data_dir))


TOP_DAYS_SQL = f"""
SELECT row_number() OVER (ORDER BY requests DESC, request_date)::INT AS rank, *
FROM ({REQUESTS_BY_DAY_SQL}) ORDER BY rank LIMIT 10
"""


def busiest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day with the most requests, breaking ties by first appearance in the input."""
    return traffic.busiest_day(access_records(spark, data_dir), ["record_id"])


BUSIEST_DAY_SQL = (
    f"{REQUESTS_BY_DAY_SQL} ORDER BY requests DESC, min(record_id) LIMIT 1"
)


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per status code."""
    return traffic.status_counts(access_records(spark, data_dir))


STATUS_COUNTS_SQL = (
    "SELECT status, count(*) AS requests FROM access_records GROUP BY status"
)


def success_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count HTTP 200 and non-200 responses."""
    return traffic.success_split(access_records(spark, data_dir))


SUCCESS_SPLIT_SQL = """
SELECT count(*) FILTER (status = 200) AS successful_responses,
    count(*) FILTER (status <> 200) AS non_200_responses
FROM access_records
"""


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily requests, hosts, success rate and sizes, and rank days by traffic."""
    return traffic.daily_summary(access_records(spark, data_dir))


DAILY_SUMMARY_SQL = """
SELECT request_date, count(*) AS requests, count(DISTINCT host) AS hosts,
    count(*) FILTER (status = 200) AS successful, count(*) FILTER (status <> 200) AS non_200,
    successful / requests AS success_share,
    min(size) AS min_size, max(size) AS max_size, avg(size) AS mean_size,
    row_number() OVER (ORDER BY count(*) DESC, request_date)::INT AS busy_rank
FROM access_records GROUP BY request_date
"""


def traffic_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of requests, request share, hosts and bytes by day, method and status."""
    return traffic.traffic_breakdown(access_records(spark, data_dir))


TRAFFIC_BREAKDOWN_SQL = f"""
SELECT request_date, method, status, count(*) AS requests,
    count(*) / (SELECT count(*) FROM access_records) AS request_share,
    count(DISTINCT host) AS hosts, {TOTAL_BYTES}
FROM access_records GROUP BY CUBE (request_date, method, status) HAVING count(*) > 0
"""
