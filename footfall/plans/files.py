"""Queries on whole log files. They restore the stored files to a folder and run the jobs on it."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import raw_logs
from footfall.sources import outputs
from footfall.sources.file_table import restore_log_files, restored_file_id
from footfall.sources.log_files import LATIN_1, UTF_8, read_numbered_log
from footfall.sources.scratch import make_scratch_folder, make_scratch_path
from footfall.sources.tables import log_files


def _prepare_log_folder(spark: SparkSession, data_dir: str) -> str:
    log_dir = make_scratch_folder(spark, "logs")
    restore_log_files(log_files(spark, data_dir), log_dir)
    return log_dir


def _read_log_lines(spark: SparkSession, data_dir: str, encoding: str) -> DataFrame:
    lines = read_numbered_log(spark, _prepare_log_folder(spark, data_dir), encoding)
    return lines.select(restored_file_id("file").alias("file_id"), "line_no", "line")


def scan_log_utf8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each file's numbered lines as UTF-8, replacing invalid bytes with U+FFFD."""
    return _read_log_lines(spark, data_dir, UTF_8)


def scan_log_latin1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each file's numbered lines as Latin-1, which decodes every byte losslessly."""
    return _read_log_lines(spark, data_dir, LATIN_1)


def convert_logs_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the log files to the eight-column Parquet record table and read it back."""
    output_path = make_scratch_path(spark, "records")
    raw_logs.convert_logs(spark, _prepare_log_folder(spark, data_dir), output_path)
    return outputs.read_records(spark, output_path)


def run_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job and return its line counts, top paths, top days, statuses and sizes."""
    output_path = make_scratch_path(spark, "records")
    return raw_logs.run_log_job(
        spark, _prepare_log_folder(spark, data_dir), output_path
    )


def summary_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the JSON summary of the log files and return each value keyed by its JSON Pointer."""
    output_path = make_scratch_path(spark, "summary.json")
    raw_logs.publish_summary(spark, _prepare_log_folder(spark, data_dir), output_path)
    return outputs.read_summary_values(spark, output_path)


def explore_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for line counts, success rate, daily series and size distribution."""
    return raw_logs.explore_logs(
        spark, _prepare_log_folder(spark, data_dir)
    ).chart_data()
