"""Readers and writers for the published Parquet record table and JSON summary."""

import glob
import json
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from fnmatch import fnmatchcase
from itertools import chain

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    parse_json,
    schema_of_variant,
    when,
)

from footfall import schemas
from footfall.errors import InputError, OutputError
from footfall.sources import filesystem

# Maximum nesting depth of the summary document, e.g. /top_get_paths/0/1.
_DOCUMENT_DEPTH = 3
# Extracts the path of an unreadable file from a Spark error message.
_UNREADABLE = re.compile(r"error while reading file (\w+:/\S+)\.\s")


@contextmanager
def writing(path: str) -> Iterator[None]:
    """Re-raise Spark failures as an `InputError` or `OutputError` naming the failing path."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        if match := _UNREADABLE.search(str(error)):
            raise InputError(f"could not read {match[1]}") from error
        raise OutputError(f"could not write {path}") from error


def require_no_path_overlap(
    spark: SparkSession, output: str, inputs: Iterable[str]
) -> None:
    """Raise `OutputError` if the output equals, contains or is inside an input, or matches its glob.

    Such an output would overwrite the input or be read as input by the next run.
    """
    output_parts = filesystem.qualify_path(spark, output).split("/")
    for pattern in inputs:
        sources = map(glob.escape, filesystem.expand_glob(spark, pattern))
        for source in chain([filesystem.qualify_path(spark, pattern)], sources):
            if all(
                map(
                    fnmatchcase,
                    filter(None, output_parts),
                    filter(None, source.split("/")),
                )
            ):
                raise OutputError(
                    f"refusing to write {output}, which overlaps the input {pattern}"
                )


def _list_data_entries(spark: SparkSession, path: str) -> list[str]:
    names = filesystem.list_names(spark, path)
    return [name for name in names if not filesystem.BOOKKEEPING.fullmatch(name)]


@contextmanager
def publishing(spark: SparkSession, path: str, holding: str) -> Iterator[str]:
    """Yield a staging folder next to `path` that replaces it only if the block succeeds.

    An existing folder is replaced only if all its data entries match the `holding` regex, so a
    mistyped path cannot overwrite unrelated data.
    """
    with writing(path):
        if not all(
            re.fullmatch(holding, name) for name in _list_data_entries(spark, path)
        ):
            raise OutputError(
                f"refusing to replace {path}, which holds more than earlier output"
            )
        with filesystem.replacing(spark, path) as staging_path:
            yield staging_path


def publish_table(rows: DataFrame, path: str, divide_by: Sequence[str] = ()) -> None:
    """Publish a Parquet table, overwriting only an empty folder or a table with the same columns."""
    spark = rows.sparkSession
    with publishing(spark, path, holding=r".+\.parquet|\w+=.*") as staging_path:
        if _list_data_entries(spark, path) and set(
            spark.read.parquet(path).columns
        ) != set(rows.columns):
            raise OutputError(f"refusing to replace {path}, which holds another table")
        rows.write.parquet(staging_path, partitionBy=list(divide_by))


def write_records(records: DataFrame, path: str) -> None:
    """Publish records as Parquet with the `PUBLISHED_RECORDS` columns, replacing earlier output."""
    published = records.withColumnRenamed("ts", "timestamp").select(
        *schemas.PUBLISHED_RECORDS
    )
    publish_table(published, path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a table published by `write_records`."""
    return spark.read.schema(schemas.to_ddl(schemas.PUBLISHED_RECORDS)).parquet(path)


def build_summary_document(summary: Row) -> dict:
    """Convert a collected `summarise_traffic` row to a JSON-serialisable dict."""
    day = summary.busiest_day
    fields = summary.asDict(recursive=True) | {
        "top_get_paths": [
            [entry.path, entry.requests] for entry in summary.top_get_paths
        ],
        "busiest_day": day and {"date": str(day.date), "requests": day.requests},
        "status_counts": {
            str(code): n for code, n in sorted(summary.status_counts.items())
        },
    }
    del fields["top_days"]
    return fields


def write_summary(spark: SparkSession, document: dict, path: str) -> None:
    """Publish a summary as one indented UTF-8 JSON file, creating parent folders and keeping nulls."""
    if filesystem.expand_glob(spark, f"{filesystem.literal(path)}/*"):
        raise OutputError(f"refusing to replace the folder {path} by a summary")
    with writing(path), filesystem.replacing(spark, path) as staging_path:
        filesystem.write_text(
            spark, staging_path, json.dumps(document, indent=2) + "\n"
        )


def read_summary_values(spark: SparkSession, path: str) -> DataFrame:
    """Flatten a summary file to one row per scalar: JSON `pointer`, `text_value`, `number_value`."""
    text = spark.read.text(path, wholetext=True)
    nodes = text.select(lit("").alias("pointer"), parse_json("value").alias("node"))
    node_type = schema_of_variant("node")
    for _ in range(_DOCUMENT_DEPTH):
        children = spark.tvf.variant_explode_outer(col("node").outer())
        segment = coalesce("key", col("pos").cast("string"))
        nodes = nodes.lateralJoin(children).select(
            concat_ws("/", "pointer", segment).alias("pointer"),
            coalesce("value", "node").alias("node"),
        )
    return nodes.filter(
        ~node_type.startswith("ARRAY") & ~node_type.startswith("OBJECT")
    ).select(
        "pointer",
        when(node_type == "STRING", col("node").cast("string")).alias("text_value"),
        when(node_type != "STRING", col("node").cast("double")).alias("number_value"),
    )
