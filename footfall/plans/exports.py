"""Queries that export requests to another format and return the exported data."""

import secrets

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import merged_logs, pseudonymous, warehouse
from footfall.operators.parsing import parse_records
from footfall.plans.common_sql import LATEST_DELIVERIES_CTE, UPLOADED_LINES_CTE
from footfall.sources.scratch import make_scratch_folder, make_scratch_path, stage
from footfall.sources.tables import access_lines, access_records, log_deliveries

# Spark redacts settings with "secret" in their name from its logs.
SECRET_SETTING = "spark.footfall.pseudonymSecret"
_SECRET_OF_THIS_RUN = secrets.token_hex()


def merge_server_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest deliveries from all servers into one time-ordered text log per UTC day."""
    lines = access_lines(spark, data_dir)
    deliveries = log_deliveries(spark, data_dir)
    output_path = make_scratch_path(spark, "merged-logs")
    merged_logs.merge_server_logs(lines, deliveries, output_path)
    return merged_logs.read_merged_logs(spark, output_path)


MERGE_SERVER_LOGS_SQL = f"""
WITH {UPLOADED_LINES_CTE}, {LATEST_DELIVERIES_CTE}
SELECT ts::DATE AS utc_date, row_number() OVER (PARTITION BY utc_date ORDER BY ts, line_id)
    AS line_no, replace(body, chr(13), ' ') AS line
FROM valid SEMI JOIN latest USING (delivery_id)
"""


def build_request_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive, then the uploads, into a fact table with stable host and path keys."""
    warehouse_dir = make_scratch_folder(spark, "warehouse")
    warehouse.load_requests(
        access_records(spark, data_dir), warehouse_dir, "archive", "record_id"
    )
    uploaded_records = stage(parse_records(access_lines(spark, data_dir)))
    warehouse.load_requests(uploaded_records, warehouse_dir, "upload", "line_id")
    return warehouse.read_requests(spark, warehouse_dir)


def publish_pseudonymous_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive pseudonymised with the session's secret, or a per-run one if unset."""
    output_path = make_scratch_path(spark, "public")
    secret = spark.conf.get(SECRET_SETTING, None)
    secret = _SECRET_OF_THIS_RUN if secret is None else secret
    pseudonymous.publish_pseudonymous(
        access_records(spark, data_dir), output_path, secret
    )
    return spark.read.parquet(output_path)
