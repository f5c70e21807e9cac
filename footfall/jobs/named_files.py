"""Load a list of log files, skipping corrupt ones and recording each file's outcome.

The output directory contains `lines`, partitioned by `outcome`, and a `manifest` of the files.
"""

import posixpath
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    replace,
    substring_index,
    url_decode,
    when,
)

from footfall import schemas
from footfall.errors import InputError
from footfall.functions import http
from footfall.operators import parsing
from footfall.scaling.hot_keys import get_shuffle_partitions
from footfall.sources import filesystem, outputs
from footfall.sources.log_files import LATIN_1, read_log

_LINES_SCHEMA = {"stored_name": "string", "line": "string"}
_STORED_SCHEMA = {
    **_LINES_SCHEMA,
    **schemas.REQUEST,
    "reason": "string",
    "outcome": "string",
}
_MISSING_FILE_ERROR = "no such file"
_READ_BYTES = 4 * 1024**2


def _find_read_errors(spark: SparkSession, paths: Sequence[str]) -> list[str | None]:
    """Return each path's read error, or None if there is none. Only gzip files are opened."""

    def get_read_error(location: str) -> str | None:
        fs, path = pyarrow.fs.FileSystem.from_uri(location)
        if not fs.get_file_info(path).is_file:
            return _MISSING_FILE_ERROR
        if path.endswith(".gz"):
            with fs.open_input_stream(path, "gzip") as stream:
                try:
                    while stream.read(_READ_BYTES):
                        pass
                except OSError as exc:
                    return str(exc)
        return None

    def check_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors = pa.array(
                map(get_read_error, batch["location"].to_pylist()), pa.string()
            )
            yield batch.append_column("error", errors)

    locations = [
        filesystem.to_arrow_path(filesystem.qualify_path(spark, path)) for path in paths
    ]
    files = spark.createDataFrame(
        pa.table({"location": pa.array(locations, pa.string())})
    )
    repartitioned = files.repartition(get_shuffle_partitions(spark))
    read_errors = dict(
        repartitioned.mapInArrow(check_files, "location string, error string")
        .dropna()
        .collect()
    )
    return [read_errors.get(location) for location in locations]


def _read_lines(spark: SparkSession, paths: Sequence[str], encoding: str) -> DataFrame:
    if not paths:
        return schemas.create_empty_dataframe(spark, _LINES_SCHEMA)
    file_name = url_decode(
        replace(substring_index("file", "/", -1), lit("+"), lit("%2B"))
    )
    lines = read_log(spark, [filesystem.literal(path) for path in paths], encoding)
    return lines.select(file_name.alias("stored_name"), "line")


def _read_stored_lines(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(schemas.to_ddl(_STORED_SCHEMA)).parquet(f"{output}/lines")


def _build_manifest(files: DataFrame, stored_lines: DataFrame) -> DataFrame:
    counts = parsing.outcome_counts()
    totals = stored_lines.groupBy("stored_name").agg(
        counts[parsing.BLANK].alias("blank_lines"),
        counts[parsing.MALFORMED].alias("malformed_lines"),
        counts[parsing.VALID].alias("stored_records"),
        http.total_bytes(),
    )
    outcome = when(isnull("error"), "loaded").otherwise("unreadable").alias("outcome")
    file_stats = files.join(totals, "stored_name", "left").fillna(0)
    return file_stats.select("stored_name", outcome, *totals.columns[1:], "error")


def load_named_files(
    spark: SparkSession, paths: Sequence[str], output: str, encoding: str = LATIN_1
) -> DataFrame:
    """Store the lines of the files at the given literal paths and return the manifest.

    The manifest lists each file's `stored_name`, `outcome`, line counts, bytes and `error`.
    Truncated or corrupt gzip files are skipped entirely. Missing files, duplicate file names and an
    output that overlaps an input are rejected before any write. Existing output is replaced only
    on success.
    """
    file_names = [posixpath.basename(path) for path in paths]
    if len(set(file_names)) < len(file_names):
        raise ValueError("the files need different names")
    outputs.require_no_path_overlap(spark, output, map(filesystem.literal, paths))
    errors = _find_read_errors(spark, paths)
    if _MISSING_FILE_ERROR in errors:
        raise InputError(
            f"could not read {paths[errors.index(_MISSING_FILE_ERROR)]}: {_MISSING_FILE_ERROR}"
        )

    readable_paths = [path for path, error in zip(paths, errors) if not error]
    parsed = parsing.parse_access_log(_read_lines(spark, readable_paths, encoding))
    parsed = parsed.withColumn("line", when(isnotnull("reason"), col("line")))
    file_arrays = [pa.array(column, pa.string()) for column in (file_names, errors)]
    files = spark.createDataFrame(pa.table(file_arrays, ["stored_name", "error"]))
    with outputs.publishing(spark, output, holding="lines|manifest") as staging_dir:
        parsed.select(*_STORED_SCHEMA).write.parquet(
            f"{staging_dir}/lines", partitionBy="outcome"
        )
        _build_manifest(files, _read_stored_lines(spark, staging_dir)).write.parquet(
            f"{staging_dir}/manifest"
        )
    return spark.read.parquet(f"{output}/manifest")


def read_loaded_records(spark: SparkSession, output: str) -> DataFrame:
    """Read the stored records, each with the `stored_name` of its source file."""
    return parsing.valid_records(_read_stored_lines(spark, output))
