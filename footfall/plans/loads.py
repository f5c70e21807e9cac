"""Queries that run load jobs and report their results, plus input data quality checks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx, pmod, xxhash64

from footfall.jobs import archive, incremental, path_counts, quarantine, upkeep
from footfall.operators import audit, deliveries
from footfall.operators.parsing import parse_records
from footfall.operators.summary import summarise_records
from footfall.plans.common_sql import (
    LATEST_DELIVERIES_CTE,
    RECORDS_CTE,
    TOTAL_BYTES,
    UPLOADED_LINES_CTE,
)
from footfall.sources import outputs
from footfall.sources.scratch import make_scratch_folder, make_scratch_path
from footfall.sources.store import Store
from footfall.sources.tables import (
    access_lines,
    access_records,
    log_deliveries,
    table_path,
)

_BACKFILL = "backfill"
_UPLOADS = "uploads"
_APPENDS = 3
_CUTOFFS = (date(2024, 1, 29), date(2024, 2, 12))


def sink_records_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid uploaded lines to the eight-column Parquet record table and read it back."""
    output_path = make_scratch_path(spark, "records")
    outputs.write_records(parse_records(access_lines(spark, data_dir)), output_path)
    return outputs.read_records(spark, output_path)


SINK_RECORDS_PARQUET_SQL = f"""
WITH {UPLOADED_LINES_CTE}
SELECT host, ts AS "timestamp", request_date, method, path, protocol, status, size FROM valid
"""


def sink_summary_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive summary as JSON and read back its values, keyed by JSON Pointer."""
    output_path = make_scratch_path(spark, "summary.json")
    records_df = access_records(spark, data_dir)
    (summary_row,) = summarise_records(records_df, position=["record_id"]).collect()
    outputs.write_summary(
        spark, outputs.build_summary_document(summary_row), output_path
    )
    return outputs.read_summary_values(spark, output_path)


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load log lines and report blank, quarantined and stored line counts per delivery."""
    lines_df = access_lines(spark, data_dir)
    deliveries_df = log_deliveries(spark, data_dir)
    return quarantine.load_with_quarantine(
        lines_df, deliveries_df, make_scratch_path(spark, "load")
    )


LOAD_WITH_QUARANTINE_SQL = f"""
WITH {UPLOADED_LINES_CTE}
SELECT delivery_id, file_name, count(line_id) AS total_lines,
    count(*) FILTER (outcome = 'blank') AS blank_lines,
    count(*) FILTER (outcome = 'malformed') AS malformed_lines,
    count(*) FILTER (outcome = 'valid') AS valid_lines
FROM parsed FULL JOIN log_deliveries USING (delivery_id) GROUP BY ALL
"""


def repair_quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarantined line, with its recovered record if it can be safely repaired."""
    lines_df = access_lines(spark, data_dir)
    deliveries_df = log_deliveries(spark, data_dir)
    output_path = make_scratch_path(spark, "load")
    quarantine.load_with_quarantine(lines_df, deliveries_df, output_path)
    quarantine.repair_quarantine(spark, output_path)
    return quarantine.repair_report(spark, output_path)


def incremental_delivery_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deliveries in two incremental batches and report the stored state per file name."""
    lines_df = access_lines(spark, data_dir)
    deliveries_df = log_deliveries(spark, data_dir)
    output_dir = make_scratch_folder(spark, "current-files")
    median_delivered_at = deliveries_df.agg(
        percentile_approx("delivered_at", 0.5)
    ).scalar()
    incremental.load_new_deliveries(
        lines_df,
        deliveries_df.filter(col("delivered_at") <= median_delivered_at),
        output_dir,
    )
    incremental.load_new_deliveries(lines_df, deliveries_df, output_dir)
    return incremental.file_report(spark, output_dir)


INCREMENTAL_DELIVERY_LOAD_SQL = f"""
WITH {UPLOADED_LINES_CTE}, {LATEST_DELIVERIES_CTE}
SELECT file_name, delivery_id, versions, count(line_id) AS stored_records, {TOTAL_BYTES},
    max(ts) AS last_ts
FROM latest LEFT JOIN valid USING (delivery_id) GROUP BY file_name, delivery_id, versions
"""


def append_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append uploaded records to the archive and report existing and added records per day."""
    output_dir = make_scratch_folder(spark, "archive")
    archive.add_to_archive(access_records(spark, data_dir), output_dir, _BACKFILL)
    archive.add_to_archive(
        parse_records(access_lines(spark, data_dir)), output_dir, _UPLOADS
    )
    return archive.archive_report(spark, output_dir, _UPLOADS)


_BOTH_SOURCES = f"""{RECORDS_CTE}, {UPLOADED_LINES_CTE},
together AS (
    SELECT false AS added, request_date, host, ts, method, path, size FROM records
    UNION ALL SELECT true, request_date, host, ts, method, path, size FROM valid
)"""

APPEND_TO_ARCHIVE_SQL = f"""
WITH {_BOTH_SOURCES}
SELECT request_date, count(*) FILTER (NOT added) AS earlier_records,
    count(*) FILTER (added) AS added_records, count(DISTINCT host) AS hosts, {TOTAL_BYTES}
FROM together GROUP BY request_date
"""


def maintain_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archive in batches, apply retention and return the detail and rollup rows."""
    store = Store(spark, make_scratch_folder(spark, "tiers"))
    records_df = access_records(spark, data_dir)
    bucket_col = pmod(xxhash64("record_id"), _APPENDS)
    for bucket_id in range(_APPENDS):
        upkeep.store_records(
            store, records_df.filter(bucket_col == bucket_id), f"part-{bucket_id}"
        )
    for cutoff in _CUTOFFS:
        upkeep.maintain_archive(store, cutoff)
    return upkeep.read_stored_requests(store)


MAINTAIN_ARCHIVE_SQL = f"""
SELECT min(record_id) AS first_record_id, if(expired, 'totals', 'detail') AS tier, request_date,
    method, path, status, count(*) AS requests, count(size) AS known_sizes, {TOTAL_BYTES},
    min(size) AS min_size, max(size) AS max_size
FROM (SELECT *, request_date < DATE '{_CUTOFFS[-1]}' AS expired FROM access_records)
GROUP BY expired, request_date, method, path, status, if(expired, NULL, record_id)
"""


def merge_daily_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploads' daily GET counts into the archive's and return the merged counts."""
    output_dir = make_scratch_folder(spark, "path-counts")
    path_counts.merge_path_counts(
        access_records(spark, data_dir), output_dir, _BACKFILL
    )
    path_counts.merge_path_counts(
        parse_records(access_lines(spark, data_dir)), output_dir, _UPLOADS
    )
    return path_counts.merge_report(spark, output_dir, _UPLOADS)


MERGE_DAILY_PATH_COUNTS_SQL = f"""
WITH {_BOTH_SOURCES}
SELECT request_date, path, count(*) AS requests, max(ts) AS last_ts,
    CASE WHEN bool_and(added) THEN 'inserted' WHEN bool_or(added) THEN 'updated'
        ELSE 'unchanged' END AS merge_action
FROM together WHERE method = 'GET' GROUP BY request_date, path
"""


def audit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the archive's stored schema, then report invalid and duplicate records."""
    return audit.audit_records(
        spark.read.parquet(table_path(data_dir, "access_records"))
    )


AUDIT_RECORDS_SQL = r"""
SELECT record_id, 'status' AS problem FROM access_records WHERE status NOT BETWEEN 100 AND 599
UNION ALL SELECT record_id, 'size' FROM access_records WHERE size < 0
UNION ALL SELECT record_id, 'method' FROM access_records WHERE method NOT IN
    ('GET', 'HEAD', 'POST', 'PUT', 'DELETE', 'CONNECT', 'OPTIONS', 'TRACE', 'PATCH')
UNION ALL SELECT record_id, 'path' FROM access_records WHERE NOT starts_with(path, '/')
UNION ALL SELECT record_id, 'protocol' FROM access_records
    WHERE NOT regexp_full_match(protocol, 'HTTP/[0-9](\.[0-9])?')
UNION ALL SELECT record_id, 'repeat' FROM access_records QUALIFY record_id > min(record_id) OVER (
    PARTITION BY host, ts, request_date, method, path, protocol, status, size, utc_offset_seconds)
"""


def overlapping_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivery pairs that share at least half of the smaller one's distinct valid lines."""
    lines_df = access_lines(spark, data_dir)
    deliveries_df = log_deliveries(spark, data_dir)
    return deliveries.find_overlapping_deliveries(lines_df, deliveries_df)


OVERLAPPING_DELIVERIES_SQL = f"""
WITH {UPLOADED_LINES_CTE},
contents AS (
    SELECT delivery_id, line, file_name, count(*) OVER (PARTITION BY delivery_id) AS n
    FROM (SELECT DISTINCT delivery_id, line FROM valid) LEFT JOIN log_deliveries USING (delivery_id)
)
SELECT a.delivery_id AS first_delivery_id, b.delivery_id AS second_delivery_id,
    count(*) AS shared_lines, a.n AS first_lines, b.n AS second_lines,
    coalesce(a.file_name = b.file_name, false) AS same_name
FROM contents a JOIN contents b ON a.line = b.line AND a.delivery_id < b.delivery_id
GROUP BY a.delivery_id, b.delivery_id, a.n, b.n, same_name HAVING 2 * count(*) >= least(a.n, b.n)
"""


def server_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard summary per server, using the latest delivery of each log file."""
    return deliveries.summarise_by_server(
        access_lines(spark, data_dir), log_deliveries(spark, data_dir)
    )


SERVER_SUMMARY_SQL = f"""
WITH {UPLOADED_LINES_CTE}, {LATEST_DELIVERIES_CTE},
sent AS (
    SELECT coalesce(server_name, 'unknown') AS server, parsed.*
    FROM latest LEFT JOIN parsed USING (delivery_id)
)
SELECT server AS server_name, count(*) FILTER (ok) AS valid_lines,
    count(*) FILTER (outcome = 'malformed') AS malformed_lines,
    count(*) FILTER (status = 200) AS successful,
    (SELECT path FROM sent WHERE server = own.server AND method = 'GET'
        GROUP BY path ORDER BY count(*) DESC, path LIMIT 1) AS top_get_path,
    (SELECT request_date FROM sent WHERE server = own.server AND ok
        GROUP BY request_date ORDER BY count(*) DESC, min(line_id) LIMIT 1) AS busiest_date,
    avg(size) AS mean_size
FROM sent own GROUP BY server
"""
