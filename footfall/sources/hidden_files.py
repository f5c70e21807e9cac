"""Read the log files that Spark's built-in readers skip because of their names.

Spark treats every name that starts with `_` or `.` as metadata, even when it is passed explicitly.
This module lists such files and streams them on executors, so their lines are not silently lost.
"""

import codecs
import io
import posixpath
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from footfall.scaling.hot_keys import get_shuffle_partitions
from footfall.sources import filesystem

_BATCH_BYTES = 4 * 1024**2
# Files named like Parquet summary files appear in `inputFiles()`, but Spark does not read them.
_UNDERSCORE_FILE_PATTERN = re.compile(r"/_[^/=]*\Z")


def _find_hidden_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield hidden paths at or under a glob's matches; skip `BOOKKEEPING` unless named directly."""
    requested_path = filesystem.qualify_path(spark, pattern)
    paths = filesystem.expand_glob(spark, pattern)
    while children := filesystem.expand_glob(spark, f"{pattern}/*"):
        paths += children
        pattern += "/[^_.]*"
    for path in paths:
        name = posixpath.basename(path)
        if filesystem.BOOKKEEPING.fullmatch(name):
            if path == requested_path:
                yield path
        elif name.startswith(("_", ".")):
            yield path


def find_skipped_files(scan_df: DataFrame, patterns: Sequence[str]) -> dict[str, int]:
    """Return the URI and size of each file that the patterns cover but Spark's scan skips."""
    spark = scan_df.sparkSession
    size_by_uri = {
        uri.replace(":///", ":/", 1): size
        for pattern in patterns
        for path in _find_hidden_paths(spark, pattern)
        for uri, size in filesystem.list_files_recursive(spark, path)
    }
    for uri in scan_df.inputFiles() if size_by_uri else ():
        if not _UNDERSCORE_FILE_PATTERN.search(uri):
            size_by_uri.pop(uri.replace(":///", ":/", 1), None)
    return size_by_uri


def stream_lines(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Return each line's `file`, `sequence` number and undecoded `value`, split as Spark would."""

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            try:
                yield from read_file(**file)
            except (OSError, pa.ArrowException) as error:
                raise OSError(
                    f"Encountered error while reading file {file['uri']}. "
                ) from error

    def read_file(uri: str, location: str) -> Iterator[pa.RecordBatch]:
        fs, path = pyarrow.fs.FileSystem.from_uri(location)
        stream = fs.open_input_stream(path, "gzip" if path.endswith(".gz") else None)
        # Latin-1 preserves every byte, and text mode splits lines on LF, CRLF and CR.
        with io.TextIOWrapper(
            io.BufferedReader(stream, _BATCH_BYTES), "latin-1"
        ) as reader:
            offset = 0
            while lines := reader.readlines(_BATCH_BYTES):
                values = [line.encode("latin-1") for line in lines]
                if not offset:
                    values[0] = values[0].removeprefix(codecs.BOM_UTF8)
                values = pa.array(
                    [line.removesuffix(b"\n") for line in values if line], "binary"
                )
                line_numbers = pa.array(
                    range(offset, offset := offset + len(values)), pa.int64()
                )
                yield pa.record_batch(
                    {
                        "file": pa.repeat(uri, len(values)),
                        "sequence": line_numbers,
                        "value": values,
                    }
                )

    return (
        spark.createDataFrame(pa.table({"uri": list(uris)}))
        .withColumn("location", regexp_replace("uri", "^s3[an]:", "s3:"))
        .repartition(min(len(uris), get_shuffle_partitions(spark)))
        .mapInArrow(read_batches, "file string, sequence bigint, value binary")
        .withColumn("value", col("value").cast("string"))
    )
