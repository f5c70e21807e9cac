"""Helpers for passing input rows through operators and generating deterministic random numbers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

_FRACTION_BITS = 52


def document_key() -> Column:
    """Return a non-null key that identifies a `document` even if ids are null or duplicated."""
    # A nullable field keeps its type in Parquet, so joins with staged keys need no cast.
    text_hash = when(isnotnull("text"), xxhash64("text")).alias("text_hash")
    return struct("doc_id", text_hash).alias("document")


def pack_row() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def unpack_rows(df: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Unpack the `pack_row` struct and append `extra_cols`, replacing fields of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(*(col("row")[name].alias(name) for name in names), *extra_cols)


def deterministic_uniform(*cols: Column | str) -> Column:
    """Hash `cols` to a uniform value in the open interval (0, 1) that is stable across retries."""
    bits = shiftrightunsigned(xxhash64(*cols), 64 - _FRACTION_BITS)
    return (bits + 0.5) / 2.0**_FRACTION_BITS
