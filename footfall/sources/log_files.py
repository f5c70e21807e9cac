"""Batch and streaming readers for plain-text and gzip-compressed log files.

LF, CRLF and CR each end a line, and a leading UTF-8 byte-order mark is dropped. Decoding never
fails: Latin-1 maps every byte to a character, and UTF-8 replaces invalid bytes with U+FFFD.
"""

import codecs
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    decode,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    rand,
    regexp_replace,
    shiftright,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from footfall.scaling.hot_keys import join_lookup, get_shuffle_partitions
from footfall.sources import hidden_files
from footfall.sources.scratch import save_and_measure, stage

Paths = str | os.PathLike | Sequence[str | os.PathLike]

UTF_8 = "utf-8"
LATIN_1 = "latin-1"

# Sort key that restores input order: by file path, then by line position within the file.
POSITION = ("file", "split_start", "sequence")

LARGE_GZIP_BYTES = 4 * 1024**2
BYTES_PER_BATCH = 64 * 1024**3
_TASKS_PER_CORE = 4
# `monotonically_increasing_id` stores the row number in these low bits and the partition ID above.
_SEQUENCE_BITS = 33


def to_path_list(paths: Paths) -> list[str]:
    """Normalise one or more paths to a list of strings."""
    path_list = [paths] if isinstance(paths, str | os.PathLike) else paths
    if not path_list:
        raise ValueError("at least one input path is needed")
    return [os.fspath(path) for path in path_list]


def _decoded_line(encoding: str) -> Column:
    # The text reader returns each line's raw bytes, regardless of its `encoding` option.
    codec = codecs.lookup(encoding).name
    if codec == codecs.lookup(UTF_8).name:
        return make_valid_utf8("value")
    if codec == codecs.lookup(LATIN_1).name:
        return decode(col("value").cast("binary"), "ISO-8859-1")
    raise ValueError(f"logs are read as {UTF_8} or {LATIN_1}, not {encoding}")


def _max_bytes_per_task(scan: DataFrame) -> int:
    """Return how many bytes of a file scan one task can process without becoming a straggler."""
    total_bytes = int(
        str(scan._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return total_bytes // (
        _TASKS_PER_CORE * scan.sparkSession.sparkContext.defaultParallelism
    )


def _repartition_lines(lines: DataFrame) -> DataFrame:
    return lines.repartition(get_shuffle_partitions(lines.sparkSession), rand(seed=0))


def _lines(text: DataFrame, gzip_threshold: int, *extra_columns: Column) -> DataFrame:
    """Select `file` and `value` from a text scan, repartitioning the lines of large gzip files.

    Gzip is not splittable, so one task decompresses each file, but the far more expensive parsing
    can run in parallel. Both filters prune files before opening them, so each is still read once.
    """
    metadata = col("_metadata")
    is_large_gzip = metadata["file_name"].endswith(".gz") & (
        metadata["file_size"] > gzip_threshold
    )
    columns = [metadata["file_path"].alias("file"), *extra_columns, "value"]
    lines = text.filter(~is_large_gzip).select(*columns)
    gzip_lines = text.filter(is_large_gzip).select(*columns)
    return (
        lines.union(_repartition_lines(gzip_lines))
        if gzip_lines.isStreaming or not gzip_lines.isEmpty()
        else lines
    )


def _decode_lines(lines: DataFrame, encoding: str) -> DataFrame:
    return lines.withColumn("line", _decoded_line(encoding)).drop("value")


def read_log(
    spark: SparkSession,
    paths: Paths,
    encoding: str = LATIN_1,
    with_position: bool = False,
) -> DataFrame:
    """Read files, folders or globs into rows of `file` and `line`; a missing path is an error.

    Hidden files are included, except for markers, checksums and temporary files that are not named
    explicitly. With `with_position`, the result includes all `POSITION` columns.
    """
    patterns = to_path_list(paths)
    text = spark.read.text(patterns, recursiveFileLookup=True)
    position_columns = [
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("sequence"),
    ]
    # Many unsplittable files of similar size provide enough parallelism without a shuffle.
    threshold = max(LARGE_GZIP_BYTES, _max_bytes_per_task(text))
    lines = _lines(text, threshold, *(position_columns if with_position else []))
    if skipped_files := hidden_files.find_skipped_files(text, patterns):
        hidden_lines = hidden_files.stream_lines(
            spark, sorted(skipped_files)
        ).withColumn("split_start", lit(0))
        hidden_lines = hidden_lines.select(*lines.columns)
        lines = lines.union(
            _repartition_lines(hidden_lines)
            if max(skipped_files.values()) > threshold
            else hidden_lines
        )
    return _decode_lines(lines, encoding)


def read_numbered_log(
    spark: SparkSession, paths: Paths, encoding: str = LATIN_1, per_folder: bool = False
) -> DataFrame:
    """Read logs into rows of `file`, `line_no` (1-based within each file) and `line`.

    With `per_folder`, numbering continues across the files of a folder in name order.

    A file's splits are read in parallel, and each split's line numbers are offset by the row counts
    of the preceding splits. The offsets take a few bytes per split and are broadcast, which avoids
    shuffling lines for up to several million splits. The scan is staged first because two scans of
    the same files may be split differently.
    """
    partition_id = shiftright("sequence", _SEQUENCE_BITS)
    split_keys = {"split_key": xxhash64("file", "split_start"), "task": partition_id}
    lines = stage(read_log(spark, paths, encoding, with_position=True)).withColumns(
        split_keys
    )
    split_stats = lines.groupBy("file", "split_start", *split_keys).agg(
        count("*").alias("lines"), F.max("sequence").alias("last_sequence")
    )
    log_key = regexp_replace("file", r"/[^/]*\z", "") if per_folder else col("file")
    last_line_no = F.sum("lines").over(
        Window.partitionBy(log_key).orderBy("file", "split_start")
    )
    offset = (last_line_no - col("last_sequence")).alias("shift")
    offsets, metrics = save_and_measure(stage, split_stats.select(*split_keys, offset))
    joined = join_lookup(
        lines, offsets, list(split_keys), lookup_bytes=24 * metrics["count"]
    )
    return joined.select(
        "file", (col("sequence") + col("shift")).alias("line_no"), "line"
    )


def create_file_stream_reader(
    spark: SparkSession, batch_bytes: int
) -> DataStreamReader:
    """Create a stream reader that picks up new files of any age in size-limited micro-batches.

    By default Spark ignores files over a week older than the newest, which can drop late uploads.
    """
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")


def watch_log_folder(
    spark: SparkSession,
    folder: str,
    encoding: str = LATIN_1,
    batch_bytes: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream `file` and `line` rows from a folder. Files must be complete before being moved in."""
    text = create_file_stream_reader(spark, batch_bytes).text(
        folder, recursiveFileLookup=True
    )
    return _decode_lines(_lines(text, LARGE_GZIP_BYTES), encoding)
