"""Queries on clients: profiles, networks, rates, retention, sessions and scanners."""

from pyspark.sql import DataFrame, SparkSession

from footfall.graph import components
from footfall.operators import clients, sessions
from footfall.plans.common_sql import RECORDS_CTE, TOTAL_BYTES
from footfall.sources.tables import access_records


def host_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's traffic volume, distinct paths, active period, error rate and top path."""
    return clients.host_profiles(access_records(spark, data_dir))


HOST_PROFILES_SQL = f"""
WITH {RECORDS_CTE}
SELECT host, count(*) AS requests, count(DISTINCT path) AS distinct_paths,
    count(DISTINCT request_date) AS active_days, min(ts) AS first_ts, max(ts) AS last_ts,
    {TOTAL_BYTES}, count(*) FILTER (status BETWEEN 400 AND 599) / count(*) AS error_share,
    first(path ORDER BY hits DESC, path) AS top_path
FROM (SELECT *, count(*) OVER (PARTITION BY host, path) AS hits FROM records) GROUP BY host
"""


def traffic_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by source domain and IP address block."""
    return clients.traffic_by_network(access_records(spark, data_dir))


TRAFFIC_BY_NETWORK_SQL = rf"""
WITH lowered AS (
    SELECT translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS h, size
    FROM access_records
),
kinds AS (
    SELECT *, CASE WHEN regexp_full_match(h, '(\d{{1,3}}\.){{3}}\d{{1,3}}') THEN 'ipv4'
        WHEN contains(h, ':') THEN 'ipv6' ELSE 'name' END AS host_kind
    FROM lowered
)
SELECT host_kind,
    CASE host_kind WHEN 'ipv4' THEN regexp_replace(h, '\.\d+$', '') WHEN 'ipv6' THEN 'ipv6'
        ELSE regexp_extract(h, '([^.]*\.)?[^.]*$') END AS network,
    count(*) AS requests, count(DISTINCT h) AS hosts, {TOTAL_BYTES}
FROM kinds GROUP BY host_kind, network
"""


def host_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts that would exceed a rate limit of 30 requests in any one-minute sliding window."""
    return clients.host_peak_rates(access_records(spark, data_dir))


HOST_PEAK_RATES_SQL = f"""
WITH {RECORDS_CTE},
loads AS (
    SELECT host, ts, count(*) OVER (PARTITION BY host ORDER BY t RANGE 59 PRECEDING) AS n
    FROM records
)
SELECT host, max(n) AS peak_requests, first(ts ORDER BY n DESC, ts) AS peak_ts,
    count(*) AS over_limit
FROM loads WHERE n > 30 GROUP BY host
"""


def host_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts of hosts first seen in the same week."""
    return clients.host_retention_cohorts(access_records(spark, data_dir))


HOST_RETENTION_COHORTS_SQL = """
WITH active AS (
    SELECT *, min(monday) OVER (PARTITION BY host) AS cohort_week, max(monday) OVER () AS last_week
    FROM (
        SELECT DISTINCT host, date_trunc('week', request_date)::DATE AS monday FROM access_records)
),
grid AS (
    SELECT cohort_week, unnest(range((last_week - cohort_week) // 7 + 1))::INT AS weeks_later,
        count(DISTINCT host) AS cohort_hosts
    FROM active GROUP BY cohort_week, last_week
)
SELECT grid.*, count(host) AS active_hosts, count(host) / cohort_hosts AS retention
FROM grid LEFT JOIN active
    ON active.cohort_week = grid.cohort_week AND monday = grid.cohort_week + 7 * weeks_later
GROUP BY grid.cohort_week, weeks_later, cohort_hosts
"""


def host_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each host's requests into sessions after more than 30 minutes of inactivity."""
    return sessions.host_sessions(access_records(spark, data_dir))


HOST_SESSIONS_SQL = f"""
WITH {RECORDS_CTE},
marked AS (
    SELECT *, t - lag(t) OVER (PARTITION BY host ORDER BY t, record_id) > 1800 AS opens FROM records
),
numbered AS (
    SELECT *,
        1 + count(*) FILTER (opens) OVER (PARTITION BY host ORDER BY t, record_id) AS session_no
    FROM marked
)
SELECT host, session_no, min(ts) AS first_ts, max(ts) AS last_ts,
    first(path ORDER BY t, record_id) AS entry_path, last(path ORDER BY t, record_id) AS exit_path,
    count(*) AS requests, {TOTAL_BYTES}
FROM numbered GROUP BY host, session_no
"""


def scanner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group scanner hosts into campaigns by the rare 404 paths they share."""
    return components.scanner_groups(access_records(spark, data_dir))


SCANNER_GROUPS_SQL = """
WITH RECURSIVE scanners AS (
    SELECT host, count(DISTINCT path) FILTER (status = 404) AS probes FROM access_records
    GROUP BY host HAVING probes >= 5 AND 2 * count(*) FILTER (status = 404) > count(*)
),
rare AS (
    SELECT host, path FROM access_records SEMI JOIN scanners USING (host) WHERE status = 404
    GROUP BY host, path QUALIFY count(*) OVER (PARTITION BY path) <= 20
),
links AS (SELECT DISTINCT a.host AS near, b.host AS far FROM rare a JOIN rare b USING (path)),
reach(host, other) AS (
    SELECT host, host FROM scanners UNION SELECT host, far FROM reach JOIN links ON other = near
)
SELECT host, probes, min(other) AS group_host, count(*) AS group_size
FROM scanners JOIN reach USING (host) GROUP BY host, probes
"""


def sample_whole_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records for a deterministic 10% sample of hosts."""
    sample = clients.sample_by_host(access_records(spark, data_dir))
    return sample.select("record_id", "host", "ts", "method", "path", "status", "size")
