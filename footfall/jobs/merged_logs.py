"""Merge all servers' latest uploads into one chronological, compressed text log per UTC day.

The part files in a date partition sort chronologically by name, so a high-volume day can be written
by many tasks and still be read as one log.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, translate

from footfall.functions import clock
from footfall.functions.log_format import trim_whitespace
from footfall.operators import parsing
from footfall.operators.deliveries import get_latest_deliveries
from footfall.scaling.hot_keys import join_lookup, get_shuffle_partitions
from footfall.sources import outputs
from footfall.sources.log_files import UTF_8, read_numbered_log
from footfall.sources.scratch import save_and_measure, stage

_DATE_PARTITION_PATTERN = r"utc_date=([^/]+)"
# Spark pads part file numbers to five digits; more parts would not sort correctly by name.
_MAX_PARTS = 100_000


def merge_server_logs(lines: DataFrame, deliveries: DataFrame, output: str) -> None:
    """Write the valid lines of each file's latest upload, ordered by timestamp and then `line_id`.

    Lines are trimmed, and embedded carriage returns become spaces so they are not read as line
    breaks. Existing output is replaced only on success.
    """
    latest_ids, metrics = save_and_measure(
        stage, get_latest_deliveries(deliveries).select("delivery_id")
    )
    latest_lines = join_lookup(
        lines,
        latest_ids,
        ["delivery_id"],
        "left_semi",
        lookup_bytes=8 * metrics["count"],
    )
    cleaned_line = translate(trim_whitespace(col("line")), "\r", " ")
    # Range partitioning samples its input first, so stage it to avoid parsing every line twice.
    valid_lines = stage(
        parsing.parse_access_log(latest_lines)
        .filter(col("outcome") == parsing.VALID)
        .select("ts", "line_id", cleaned_line.alias("line"))
    )
    spark = lines.sparkSession
    partition_args = [_MAX_PARTS] if get_shuffle_partitions(spark) > _MAX_PARTS else []
    sorted_lines = (
        valid_lines.repartitionByRange(*partition_args, "ts", "line_id")
        .withColumn("utc_date", clock.utc_date("ts"))
        .sortWithinPartitions("utc_date", "ts", "line_id")
    )
    with outputs.publishing(
        spark, output, holding=_DATE_PARTITION_PATTERN
    ) as staging_dir:
        writer = sorted_lines.select("line", "utc_date").write.partitionBy("utc_date")
        writer.text(staging_dir, compression="gzip")


def read_merged_logs(spark: SparkSession, output: str) -> DataFrame:
    """Read the merged logs as `utc_date`, `line_no` (1-based within each day) and `line`."""
    utc_date = regexp_extract("file", rf"{_DATE_PARTITION_PATTERN}/[^/]+\z", 1).cast(
        "date"
    )
    lines = read_numbered_log(spark, output, UTF_8, per_folder=True)
    return lines.select(utc_date.alias("utc_date"), "line_no", "line")
