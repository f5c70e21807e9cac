"""Data quality checks for invalid or duplicate records accepted by the lenient log parser."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    isnull,
    left,
    lit,
    octet_length,
    sha2,
    split,
    unhex,
    unix_date,
    unix_micros,
    when,
)

from footfall import schemas
from footfall.scaling.hot_keys import find_hot_keys_from_counts, join_lookup
from footfall.sources.scratch import save_and_measure, stage

# Request methods defined by the HTTP standards.
STANDARD_METHODS = (
    "GET",
    "HEAD",
    "POST",
    "PUT",
    "DELETE",
    "CONNECT",
    "OPTIONS",
    "TRACE",
    "PATCH",
)


def _invalid_field_conditions() -> dict[str, Column]:
    return {
        "status": ~col("status").between(100, 599),
        "size": col("size") < 0,
        "method": ~col("method").isin(*STANDARD_METHODS),
        "path": ~col("path").startswith("/"),
        "protocol": ~col("protocol").rlike(r"\AHTTP/\d(?:\.\d)?\z"),
    }


def _request_hash() -> Column:
    """Return 128 bits of a request's SHA-256; string lengths disambiguate field boundaries."""
    string_cols = ("host", "method", "path", "protocol")
    numeric_cols = [
        unix_micros("ts"),
        unix_date("request_date"),
        "utc_offset_seconds",
        "status",
    ]
    fields = [
        isnull("size"),
        "size",
        *numeric_cols,
        *map(octet_length, string_cols),
        *string_cols,
    ]
    return unhex(left(sha2(concat_ws(" ", *fields), 256), lit(32))).alias("digest")


def audit_records(records: DataFrame) -> DataFrame:
    """Return one row per `record_id` and `problem`, raising an error on a schema mismatch.

    A `repeat` duplicates a record with a lower id in all other columns. The input is scanned once,
    and only ids and digests are shuffled.
    """
    schemas.require_schema(records, schemas.ACCESS_RECORDS)
    invalid_fields = concat_ws(
        ",", *(when(cond, name) for name, cond in _invalid_field_conditions().items())
    )
    audited = stage(
        records.select("record_id", _request_hash(), invalid_fields.alias("findings"))
    )
    duplicate_groups, stats = save_and_measure(
        stage,
        audited.groupBy("digest")
        .agg(F.min("record_id").alias("first_id"), count("*").alias("count"))
        .filter(col("count") > 1),
    )
    hot_keys = find_hot_keys_from_counts(duplicate_groups, ["digest"])
    duplicates = (
        join_lookup(
            audited,
            duplicate_groups,
            ["digest"],
            hot_keys=hot_keys,
            lookup_bytes=48 * stats["count"],
        )
        .filter(col("record_id") > col("first_id"))
        .select("record_id", lit("repeat").alias("problem"))
    )
    invalid = audited.filter(col("findings") != "")
    return duplicates.union(
        invalid.select("record_id", explode(split("findings", ",")))
    )
