"""WARC archive reader that reassembles segmented records and decodes chunked transfer encoding.

A record's segments may span several files, so they are grouped by origin id across the cluster,
sorted and validated against the declared total length. Unsegmented records, which make up most of
the data, are decoded in the task that reads them and never shuffled.
"""

import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count_if,
    element_at,
    explode,
    greatest,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from footfall.llm.warc_format import (
    CONTINUATION,
    RESPONSE,
    REVISIT,
    FormatError,
    base32,
    decode_response,
    read_records,
)
from footfall.llm.words import struct_type
from footfall.scaling.hot_keys import find_hot_keys_from_counts, join_lookup
from footfall.sources.scratch import stage

BATCH_BYTES = 4 * 1024**2

# Maps column names to the WARC headers they are read from.
_HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "warc-page-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
    "origin_id": "warc-segment-origin-id",
    "number": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_METADATA_COLUMNS = [
    "record_type",
    "page_id",
    "url",
    "date",
    "refers_to",
    "declared_digest",
]
_SCANNED_TYPE = struct_type(
    **dict.fromkeys(_HEADERS, pa.string()), block=pa.binary(), problem=pa.string()
)
_DECODED_TYPE = struct_type(
    payload=pa.binary(), payload_digest=pa.string(), problem=pa.string()
)


def _scan_file(uri: str, segments: bool) -> Iterator[list[tuple]]:
    """Stream either the segments or the unsegmented records of an archive in bounded batches."""
    fs, path = pyarrow.fs.FileSystem.from_uri(uri)
    rows, buffered_bytes = [], 0
    with io.BufferedReader(
        fs.open_input_stream(path, compression=None), 1024**2
    ) as file:
        stream = (
            gzip.GzipFile(fileobj=file, mode="rb") if path.endswith(".gz") else file
        )
        try:
            for headers, block in read_records(stream):
                if (_HEADERS["number"] in headers) == segments:
                    rows.append((*map(headers.get, _HEADERS.values()), block, None))
                    buffered_bytes += len(block) + 512
                if buffered_bytes >= BATCH_BYTES:
                    yield rows
                    rows, buffered_bytes = [], 0
        except (FormatError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            if not segments:
                rows.append((*(None for _ in _HEADERS), None, f"{uri}: {error}"))
    yield rows


def _scan_files(files: DataFrame, segments: bool) -> DataFrame:
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["uri"].to_pylist():
                for rows in _scan_file(uri, segments):
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(rows, _SCANNED_TYPE)
                    )

    numeric_columns = ("page_id", "number", "total_length")
    scanned = files.mapInArrow(scan_partition, from_arrow_type(_SCANNED_TYPE))
    return scanned.withColumns(
        {name: col(name).try_cast("bigint") for name in numeric_columns}
    )


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Collect each segmented record's `blocks` in order, with any validation error in `problem`."""
    is_first = ~col("record_type").eqNullSafe(CONTINUATION)
    origin_id = coalesce(when(~is_first, col("origin_id")), "record_id")
    parts = col("parts")
    declared_length = element_at(parts, -1)["total_length"]
    actual_length = aggregate(
        parts, lit(0).cast("bigint"), lambda acc, part: acc + length(part["block"])
    )
    expected_numbers = sequence(lit(1).cast("bigint"), size(parts).cast("bigint"))
    problem = (
        when(col("copies") == 0, "the first segment is missing")
        .when(size(array_distinct(parts["number"])) < size(parts), "segments conflict")
        .when(parts["number"] != expected_numbers, "a segment is missing")
        .when(declared_length.isNull(), "the last segment is missing")
        .when(declared_length != actual_length, "the total length is wrong")
    )
    return (
        segments.groupBy(origin_id.alias("record_id"))
        .agg(
            F.min(when(is_first, struct(*_METADATA_COLUMNS))).alias("first"),
            count_if(is_first).alias("copies"),
            sort_array(collect_set(struct("number", "total_length", "block"))).alias(
                "parts"
            ),
        )
        .withColumn("copy", explode(sequence(lit(1), greatest("copies", lit(1)))))
        .select(
            "record_id",
            "first.*",
            parts["block"].alias("blocks"),
            problem.alias("problem"),
        )
    )


def _decode_payload(
    record_type: str,
    blocks: list[bytes],
    declared_digest: str | None,
    problem: str | None,
) -> tuple:
    if problem or record_type == REVISIT:
        return None, None, problem
    payload = b"".join(blocks)
    if record_type == RESPONSE and payload.startswith(b"HTTP/"):
        try:
            payload = decode_response(payload)
        except FormatError as error:
            return None, None, str(error)
    digest = hashlib.sha1(payload).digest()
    algorithm, _, expected = (declared_digest or "").upper().partition(":")
    is_valid = algorithm != "SHA1" or expected in (base32(digest), digest.hex().upper())
    return (
        payload,
        base32(digest),
        None if is_valid or record_type != RESPONSE else "the digest is wrong",
    )


def _decode_payloads(*columns: pa.Array) -> pa.Array:
    rows = ((value.as_py() for value in row) for row in zip(*columns))
    return pa.array((_decode_payload(*row) for row in rows), _DECODED_TYPE)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files under a path, returning one row per logical record.

    The rows have `record_id`, `record_type`, `page_id`, `url`, `date`, `refers_to`, `segments`, the
    decoded `payload` (null for a revisit), its base32 SHA-1 as `payload_digest`, and `problem`.

    Corrupt data is reported in `problem` instead of failing the job. A record with missing or
    conflicting segments, a wrong total length or malformed framing has no payload; one with a
    digest mismatch keeps its payload. A truncated archive yields the records read so far and one
    row with only `problem` set. Duplicate records are preserved, but duplicate continuation records
    count once.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    uri = regexp_replace("_metadata.file_path", "^s3[an]:", "s3:")
    files = reader.load(path).select(uri.alias("uri"))
    # Reading the files a second time costs less than shuffling or staging every payload.
    unsegmented = _scan_files(files, segments=False).select(
        "record_id", *_METADATA_COLUMNS, array("block").alias("blocks"), "problem"
    )
    decode_udf = arrow_udf(_decode_payloads, from_arrow_type(_DECODED_TYPE))
    header_columns = ["record_id", "record_type", "page_id", "url", "date", "refers_to"]
    return (
        unsegmented.unionByName(_reassemble_segments(_scan_files(files, segments=True)))
        .withColumn(
            "decoded", decode_udf("record_type", "blocks", "declared_digest", "problem")
        )
        .select(*header_columns, size("blocks").alias("segments"), "decoded.*")
    )


def resolve_revisits(records: DataFrame, inherited_columns: Sequence[str]) -> DataFrame:
    """Fill the `inherited_columns` of each revisit from the record that it refers to.

    That record's `page_id` is added as `original_page_id`. These columns are all null if the record
    is missing. The input is staged, so reduce its payloads to what is needed first.
    """
    staged = stage(records)
    is_revisit = col("record_type").eqNullSafe(REVISIT)
    revisits = staged.where(is_revisit)
    non_revisits = staged.where(~is_revisit)
    reference_counts = stage(revisits.groupBy("refers_to").count())
    originals = (
        non_revisits.select(
            col("record_id").alias("refers_to"),
            col("page_id").alias("original_page_id"),
            *inherited_columns,
        )
        .join(reference_counts, "refers_to", "left_semi")
        .dropDuplicates(["refers_to"])
    )
    hot_keys = find_hot_keys_from_counts(reference_counts, ["refers_to"])
    resolved = join_lookup(
        revisits.drop(*inherited_columns),
        originals,
        ["refers_to"],
        "left",
        hot_keys=hot_keys,
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True)
