"""Queries on traffic over time."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import timeline
from footfall.plans.common_sql import RECORDS_CTE, TOTAL_BYTES
from footfall.sources.tables import access_records


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily traffic and host growth, with 7-day mean and weekly change."""
    return timeline.daily_trend(access_records(spark, data_dir))


DAILY_TREND_SQL = """
WITH calendar AS (
    SELECT unnest(generate_series(min(request_date), max(request_date), INTERVAL 1 DAY))::DATE AS d
    FROM access_records
),
firsts AS (SELECT min(request_date) AS first_day FROM access_records GROUP BY host),
days AS (
    SELECT d AS request_date,
        (SELECT count(*) FROM access_records r WHERE r.request_date = d) AS requests,
        (SELECT count(*) FROM firsts WHERE first_day = d) AS new_hosts
    FROM calendar
)
SELECT *, (sum(new_hosts) OVER w)::BIGINT AS hosts_so_far,
    if(row_number() OVER w > 6, avg(requests) OVER (w ROWS 6 PRECEDING), NULL) AS mean_7d,
    requests - lag(requests, 7) OVER w AS week_change
FROM days WINDOW w AS (ORDER BY request_date)
"""


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled time series of traffic per UTC hour."""
    return timeline.hourly_traffic(access_records(spark, data_dir))


HOURLY_TRAFFIC_SQL = f"""
WITH {RECORDS_CTE},
hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(ts)), max(ts), INTERVAL 1 HOUR))
        AS hour_start
    FROM records
)
SELECT hour_start, count(ts) AS requests, count(DISTINCT host) AS hosts,
    count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors, {TOTAL_BYTES}
FROM hours LEFT JOIN records ON date_trunc('hour', ts) = hour_start GROUP BY hour_start
"""


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by weekday and hour, using the local time recorded in the logs."""
    return timeline.weekday_hour_profile(access_records(spark, data_dir))


WEEKDAY_HOUR_PROFILE_SQL = f"""
WITH {RECORDS_CTE},
walls AS (SELECT ts + to_seconds(utc_offset_seconds) AS wall, size FROM records),
slots AS (
    SELECT (n // 24 + 1)::INT AS iso_weekday, (n % 24)::INT AS local_hour FROM range(168) r(n)
)
SELECT iso_weekday, local_hour, count(wall) AS requests,
    count(wall) / (SELECT nullif(count(*), 0) FROM walls) AS request_share, avg(size) AS mean_size
FROM slots LEFT JOIN walls ON isodow(wall) = iso_weekday AND hour(wall) = local_hour
GROUP BY iso_weekday, local_hour
"""


def daily_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak request rates and 95th-percentile bandwidth per UTC day."""
    return timeline.daily_peak_load(access_records(spark, data_dir))


DAILY_PEAK_LOAD_SQL = f"""
WITH {RECORDS_CTE},
seconds AS (
    SELECT ts::DATE AS utc_date, max(n) AS peak_second_requests
    FROM (SELECT ts, count(*) AS n FROM records GROUP BY ts) GROUP BY utc_date
),
minutes AS (
    SELECT m::DATE AS utc_date, m AS peak_minute, n AS peak_minute_requests
    FROM (SELECT date_trunc('minute', ts) AS m, count(*) AS n FROM records GROUP BY m)
    QUALIFY row_number() OVER (PARTITION BY utc_date ORDER BY n DESC, m) = 1
),
slots AS (
    SELECT utc_date, slot, {TOTAL_BYTES}
    FROM (SELECT utc_date, unnest(range(288)) AS slot FROM seconds)
    LEFT JOIN records ON ts::DATE = utc_date AND hour(ts) * 12 + minute(ts) // 5 = slot
    GROUP BY utc_date, slot
),
volumes AS (
    SELECT utc_date, list(total_bytes ORDER BY total_bytes)[274] AS p95_slot_bytes,
        max(total_bytes) AS max_slot_bytes
    FROM slots GROUP BY utc_date
)
SELECT * FROM seconds JOIN minutes USING (utc_date) JOIN volumes USING (utc_date)
"""


def traffic_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over 30 minutes between requests, which suggest outages or missing logs."""
    return timeline.traffic_gaps(access_records(spark, data_dir))


TRAFFIC_GAPS_SQL = f"""
WITH {RECORDS_CTE}
SELECT lag(ts) OVER w AS gap_start, ts AS gap_end, t - lag(t) OVER w AS gap_seconds
FROM records WINDOW w AS (ORDER BY t) QUALIFY gap_seconds > 1800
"""


def error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of 15-minute windows with a high 5xx error rate and count the affected hosts."""
    return timeline.error_incidents(access_records(spark, data_dir))


ERROR_INCIDENTS_SQL = f"""
WITH {RECORDS_CTE},
marked AS (
    SELECT *, floor(t / 900)::BIGINT AS q, status BETWEEN 500 AND 599 AS failed FROM records
),
bad AS (
    SELECT q, q - row_number() OVER (ORDER BY q) AS run FROM marked GROUP BY q
    HAVING count(*) FILTER (failed) >= 3 AND 5 * count(*) FILTER (failed) >= count(*)
),
inside AS (SELECT * FROM marked JOIN bad USING (q))
SELECT make_timestamp(min(q) * 900000000) AS incident_start,
    make_timestamp((max(q) + 1) * 900000000) AS incident_end,
    count(*) AS requests, count(*) FILTER (failed) AS errors,
    count(DISTINCT host) FILTER (failed) AS affected_hosts,
    (SELECT path FROM inside WHERE run = own.run AND failed
        GROUP BY path ORDER BY count(*) DESC, path LIMIT 1) AS worst_path
FROM inside own GROUP BY run
"""


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours whose traffic deviates sharply from the baseline for that time of the week."""
    return timeline.traffic_anomalies(access_records(spark, data_dir))


TRAFFIC_ANOMALIES_SQL = f"""
WITH usual AS (
    SELECT hour_start, requests, (hour(hour_start), isodow(hour_start) > 5) AS peers,
        median(requests) OVER (PARTITION BY peers) AS usual_requests
    FROM ({HOURLY_TRAFFIC_SQL})
)
SELECT hour_start, requests, usual_requests, (requests - usual_requests) / (1.4826::DOUBLE
    * greatest(median(abs(requests - usual_requests)) OVER (PARTITION BY peers), 1)) AS score
FROM usual QUALIFY abs(score) > 3.5
"""
