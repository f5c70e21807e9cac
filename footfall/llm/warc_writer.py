"""WARC archive writer that stores duplicate payloads as revisit records and segments long pages."""

import gzip
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    make_valid_utf8,
    sha1,
    struct,
    unhex,
    when,
    xxhash64,
)

from footfall.errors import OutputError, require_positive
from footfall.llm.warc_format import (
    CONTINUATION,
    RESPONSE,
    REVISIT,
    base32,
    encode_record,
    encode_response,
)
from footfall.scaling.hot_keys import find_hot_keys_from_counts, join_lookup
from footfall.sources import filesystem
from footfall.sources.scratch import save_and_measure, stage

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


@dataclass(frozen=True)
class Layout:
    """Size limits and compression settings for WARC output.

    Payloads are encoded in HTTP chunks of `chunk_bytes`. A response longer than `segment_bytes` is
    split into continuation records, which roll over to the next file once the current one reaches
    `file_bytes`. Identical payloads of at least `min_revisit_bytes` are stored once.
    """

    chunk_bytes: int = 16 * 1024
    segment_bytes: int = 1024**2
    file_bytes: int = 1024**3
    min_revisit_bytes: int = 0
    gzip_level: int = 3

    def __post_init__(self) -> None:
        for name in ("chunk_bytes", "segment_bytes", "file_bytes"):
            require_positive(name, getattr(self, name))


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_page_records(page: dict, date: str, layout: Layout) -> Iterator[bytes]:
    """Encode a page as a single WARC record, or as several segments if it is too long."""
    record_key = (page["page_id"], page["url_hash"], page["digest"])
    url = _UNSAFE_IN_HEADER.sub(
        lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    common_headers = {"WARC-Date": date, "WARC-Target-URI": url}
    first_headers = {
        "WARC-Type": RESPONSE,
        "WARC-Record-ID": _record_id(*record_key),
        **common_headers,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{base32(page['digest'])}",
        "Content-Type": "application/http;msgtype=response",
    }
    block = encode_response(page["payload"], layout.chunk_bytes)
    if page["original"]:
        original_id = _record_id(*page["original"].values(), page["digest"])
        revisit_headers = {
            "WARC-Type": REVISIT,
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original_id,
        }
        yield encode_record(first_headers | revisit_headers, block)
        return

    size = layout.segment_bytes
    continuation_offsets = range(size, len(block), size)
    yield encode_record(
        first_headers | {"WARC-Segment-Number": 1 if continuation_offsets else None},
        block[:size],
    )
    for segment_number, start in enumerate(continuation_offsets, 2):
        headers = {
            "WARC-Type": CONTINUATION,
            "WARC-Record-ID": _record_id(*record_key, segment_number),
            **common_headers,
            "WARC-Segment-Origin-ID": first_headers["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start == continuation_offsets[-1] else None
            ),
        }
        yield encode_record(headers, block[start : start + size])


def _write_files(
    members: Iterator[bytes], output_uri: str, file_bytes: int
) -> Iterator[str]:
    """Write one task's gzip members to temporary files, renaming each once it is complete."""
    fs, root = pyarrow.fs.FileSystem.from_uri(output_uri)
    temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
    for file_index, first_member in zip(count(), members):
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1024**2
        ) as stream:
            for member in chain([first_member], members):
                stream.write(member)
                if stream.tell() >= file_bytes:
                    break
        name = f"part-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
        fs.move(temp_path, f"{root}/{name}")
        yield name


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Replace each duplicate `payload` with a reference to the `original` page that stores it."""
    payload = coalesce("html", lit("")).cast("binary")
    hashed = pages.select(
        "page_id",
        make_valid_utf8("url").alias("url"),
        xxhash64("url").alias("url_hash"),
        payload.alias("payload"),
        unhex(sha1(payload)).alias("digest"),
    )
    page_key = struct("page_id", "url_hash")
    duplicates, metrics = save_and_measure(
        stage,
        hashed.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max(page_key).alias("original"), F.count("*").alias("count"))
        .filter(col("count") > 1),
    )
    joined = join_lookup(
        hashed,
        duplicates.drop("count"),
        ["digest"],
        "left",
        hot_keys=find_hot_keys_from_counts(duplicates, ["digest"]),
        lookup_bytes=96 * metrics["count"],
        spread_by=["page_id", "url_hash"],
    )
    return joined.withColumn(
        "original", when(col("original") != page_key, col("original"))
    ).withColumn("payload", when(isnull("original"), col("payload")))


def write_warc(
    pages: DataFrame,
    output_dir: str,
    layout: Layout = Layout(),
    captured_at: datetime | None = None,
) -> None:
    """Write rows of `page_id`, `url` and `html` as `.warc.gz` files in a new or empty directory.

    Among pages with identical payloads, the one with the largest id is written as the response and
    the others as revisits of it. Null ids rank lowest, and ties are broken by URL hash. Null html
    becomes an empty payload, a null URL becomes `about:blank`, and whitespace and control
    characters in URLs are percent-encoded. Duplicate rows produce duplicate records, and long pages
    are split into segments. Other columns are ignored, and empty input leaves the directory empty.

    Executors write the files, one gzip member per record. Task retries are idempotent: they write
    the same bytes under the same file names.
    """
    spark = pages.sparkSession
    if filesystem.list_names(spark, output_dir):
        raise OutputError(
            f"refusing to write archives into {output_dir}, which is not empty"
        )
    filesystem.make_folder(spark, output_dir)
    output_uri = filesystem.to_arrow_path(filesystem.qualify_path(spark, output_dir))
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            gzip.compress(record, layout.gzip_level, mtime=0)
            for batch in batches
            for page in batch.to_pylist()
            for record in _encode_page_records(page, date, layout)
        )
        for name in _write_files(members, output_uri, layout.file_bytes):
            yield pa.record_batch([[name]], ["name"])

    sorted_pages = _deduplicate_payloads(
        pages, layout.min_revisit_bytes
    ).sortWithinPartitions("page_id", "url_hash", "digest")
    sorted_pages.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()
