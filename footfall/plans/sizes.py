"""Queries on response sizes."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import sizes
from footfall.plans.common_sql import TOTAL_BYTES
from footfall.sources.tables import access_records

_CAP = "(SELECT quantile_cont(size, 0.99::DOUBLE) FROM access_records)"


def known_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null response sizes."""
    return sizes.known_sizes(access_records(spark, data_dir), keep=["record_id"])


KNOWN_SIZES_SQL = "SELECT record_id, size FROM access_records WHERE size IS NOT NULL"


def size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum and mean response size."""
    return sizes.size_stats(access_records(spark, data_dir))


SIZE_STATS_SQL = """
SELECT min(size) AS minimum, max(size) AS maximum, avg(size) AS average FROM access_records
"""


def size_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 99th percentile of response sizes."""
    return sizes.compute_size_quantile(access_records(spark, data_dir))


SIZE_QUANTILE_SQL = f"SELECT 0.99::DOUBLE AS quantile, {_CAP} AS size"


def size_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max, quartiles and p99 of response sizes."""
    return sizes.size_describe(access_records(spark, data_dir))


SIZE_DESCRIBE_SQL = """
SELECT count(size) AS known_sizes, avg(size) AS mean_size, stddev_samp(size) AS stddev_size,
    min(size) AS min_size, quantile_cont(size, 0.25) AS p25, quantile_cont(size, 0.5) AS p50,
    quantile_cont(size, 0.75) AS p75, quantile_cont(size, 0.99) AS p99, max(size) AS max_size
FROM access_records
"""


def clip_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip non-null response sizes at the 99th percentile."""
    return sizes.clip_sizes(access_records(spark, data_dir), keep=["record_id"])


CLIP_SIZES_SQL = (
    f"SELECT *, least(size, {_CAP}) AS clipped_size FROM ({KNOWN_SIZES_SQL})"
)


def size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of clipped response sizes with 40 equal-width bins."""
    return sizes.size_histogram(access_records(spark, data_dir))


SIZE_HISTOGRAM_SQL = f"""
WITH capped AS (SELECT clipped_size AS x FROM ({CLIP_SIZES_SQL})),
ends AS (
    SELECT if(min(x) = max(x), 0.5, 0) AS pad, min(x) - pad AS lo, max(x) + pad AS hi
    FROM capped HAVING count(*) > 0
),
bins AS (
    SELECT bin::INT AS bin, lo + bin * ((hi - lo) / 40) AS lower_edge,
        if(bin = 39, hi, lo + (bin + 1) * ((hi - lo) / 40)) AS upper_edge
    FROM (SELECT *, unnest(range(40)) AS bin FROM ends)
)
SELECT bins.*, count(x) AS requests
FROM bins LEFT JOIN capped ON x >= lower_edge AND (x < upper_edge OR bin = 39) GROUP BY ALL
"""


def extreme_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise response size outliers (above the 99th percentile) by path."""
    return sizes.summarise_size_outliers(access_records(spark, data_dir))


EXTREME_RESPONSES_SQL = f"""
SELECT path, count(*) AS responses, count(DISTINCT host) AS hosts,
    sum(size)::BIGINT AS extreme_bytes, max(size) AS max_size,
    sum(size) / (SELECT nullif(sum(size), 0) FROM access_records) AS byte_share
FROM access_records WHERE size > {_CAP} GROUP BY path
"""


def size_profile_by_file_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request count, total bytes and exact median, p99 and maximum size per file type."""
    return sizes.size_profile_by_file_type(access_records(spark, data_dir))


SIZE_PROFILE_BY_FILE_TYPE_SQL = rf"""
SELECT coalesce(nullif(lower(regexp_extract(path, '^[^?#]*\.([A-Za-z0-9]{{1,5}})([?#]|$)', 1)), ''),
        '(none)') AS file_type,
    count(*) AS requests, count(size) AS known_sizes, {TOTAL_BYTES},
    quantile_cont(size, 0.5) AS p50, quantile_cont(size, 0.99) AS p99, max(size) AS max_size
FROM access_records GROUP BY file_type
"""
