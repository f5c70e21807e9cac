"""Queries on resource popularity, path variants, availability and change history."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import patterns, popularity, resources
from footfall.plans.common_sql import RECORDS_CTE, TOTAL_BYTES
from footfall.sources.tables import access_records


def top_get_paths_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten paths by GET count, with their rank on the previous day."""
    return popularity.top_get_paths_by_day(access_records(spark, data_dir))


TOP_GET_PATHS_BY_DAY_SQL = """
WITH ranked AS (
    SELECT request_date, path, count(*) AS requests,
        row_number() OVER (PARTITION BY request_date ORDER BY count(*) DESC, path) AS n,
        count(*) / sum(count(*)) OVER (PARTITION BY request_date) AS get_share
    FROM access_records WHERE method = 'GET' GROUP BY request_date, path
)
SELECT a.request_date, a.n::INT AS rank, a.path, a.requests, a.get_share, b.n AS previous_rank
FROM ranked a LEFT JOIN ranked b ON a.path = b.path AND a.request_date = b.request_date + 1
WHERE a.n <= 10
"""


def trending_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paths with the largest week-over-week increases and decreases in requests."""
    return popularity.trending_paths(access_records(spark, data_dir))


TRENDING_PATHS_SQL = """
WITH aged AS (SELECT *, max(request_date) OVER () - request_date AS age FROM access_records),
weeks AS (
    SELECT path, count(*) FILTER (age < 7) AS recent_requests,
        count(*) FILTER (age BETWEEN 7 AND 13) AS earlier_requests,
        recent_requests - earlier_requests AS difference
    FROM aged WHERE method = 'GET' GROUP BY path
)
SELECT if(difference > 0, 'up', 'down') AS direction,
    row_number() OVER (PARTITION BY direction ORDER BY abs(difference) DESC, path)::INT AS rank, *
FROM weeks WHERE difference <> 0 QUALIFY rank <= 10
"""


def path_popularity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank paths by request count, with the hit rate and size of a top-N cache at each rank."""
    return popularity.path_popularity_curve(access_records(spark, data_dir))


PATH_POPULARITY_CURVE_SQL = """
WITH counts AS (
    SELECT path, count(*) AS requests, coalesce(max(size), 0) AS resource_bytes
    FROM access_records WHERE method = 'GET' AND status = 200 GROUP BY path
)
SELECT path, row_number() OVER w AS rank, requests, resource_bytes,
    sum(requests) OVER w / sum(requests) OVER () AS cumulative_share,
    (sum(resource_bytes) OVER w)::BIGINT AS cumulative_bytes
FROM counts WINDOW w AS (ORDER BY requests DESC, path)
"""


def canonical_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per canonical path, merging equivalent path variants."""
    return popularity.count_canonical_paths(access_records(spark, data_dir))


def query_parameter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each query-string parameter."""
    return popularity.query_parameter_values(access_records(spark, data_dir))


def path_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer route templates from long-tail paths and aggregate traffic per template."""
    return patterns.infer_path_templates(access_records(spark, data_dir))


def directory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up requests, distinct hosts and bytes per directory, including subdirectories."""
    return popularity.directory_rollup(access_records(spark, data_dir))


DIRECTORY_ROLLUP_SQL = f"""
WITH split AS (
    SELECT host, size, string_split(split_part(path, '?', 1), '/') AS parts
    FROM access_records WHERE starts_with(path, '/')
)
SELECT array_to_string(parts[:n], '/') || '/' AS directory, (n - 1)::INT AS depth,
    count(*) AS requests, count(DISTINCT host) AS hosts, {TOTAL_BYTES}
FROM (SELECT *, unnest(range(1, len(parts))) AS n FROM split) GROUP BY directory, depth
"""


def broken_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paths that currently return 404, with the time of their last success, if any."""
    return resources.broken_paths(access_records(spark, data_dir))


BROKEN_PATHS_SQL = f"""
WITH {RECORDS_CTE},
answers AS (
    SELECT *, max(ts) FILTER (status <> 404) OVER (PARTITION BY path) AS last_ok_ts,
        bool_and(status = 404) OVER (PARTITION BY path ORDER BY ts DESC, record_id DESC) AS closing
    FROM records WHERE method = 'GET' AND status IN (200, 304, 404)
)
SELECT path, min(ts) AS broken_since, count(*) AS failures, count(DISTINCT host) AS hosts,
    last_ok_ts
FROM answers WHERE closing GROUP BY path, last_ok_ts
"""


def missing_path_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a redirect from each path that was never found to the most similar working path."""
    return resources.suggest_redirects(access_records(spark, data_dir))


def resource_size_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history per resource, with one row per period of constant size."""
    return resources.resource_size_history(access_records(spark, data_dir))


RESOURCE_SIZE_HISTORY_SQL = f"""
WITH {RECORDS_CTE},
marked AS (
    SELECT *, size IS DISTINCT FROM lag(size) OVER (PARTITION BY path ORDER BY ts, record_id) AS new
    FROM records
    WHERE method = 'GET' AND status = 200 AND size IS NOT NULL AND NOT contains(path, '?')
),
versioned AS (
    SELECT *, count(*) FILTER (new) OVER (PARTITION BY path ORDER BY ts, record_id) AS version_no
    FROM marked
)
SELECT path, version_no, size, count(*) AS responses, min(ts) AS valid_from,
    lead(min(ts)) OVER (PARTITION BY path ORDER BY version_no) AS valid_to
FROM versioned GROUP BY path, version_no, size
"""


def not_modified_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the bytes saved per day by browser caching (304 Not Modified responses)."""
    return resources.not_modified_savings(access_records(spark, data_dir))


NOT_MODIFIED_SAVINGS_SQL = f"""
WITH {RECORDS_CTE},
prices AS (
    SELECT path, t, arg_max(size, record_id) AS price FROM records
    WHERE method = 'GET' AND status = 200 AND size IS NOT NULL GROUP BY path, t
),
cached AS (SELECT * FROM records WHERE method = 'GET' AND status = 304)
SELECT request_date, count(*) AS not_modified, count(price) AS priced,
    coalesce(sum(price), 0)::BIGINT AS saved_bytes
FROM cached ASOF LEFT JOIN prices USING (path, t) GROUP BY request_date
"""
