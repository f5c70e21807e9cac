"""Tests for WARC round trips and corruption reporting. The corrupted records are synthetic."""

import gzip
from base64 import b32encode
from datetime import datetime, timezone
from hashlib import sha1

import pytest

from footfall.errors import OutputError
from footfall.llm import queries
from footfall.llm.warc_format import FormatError, decode_response
from footfall.llm.warc_reader import read_warc, resolve_revisits
from footfall.llm.warc_writer import Layout, write_warc
from tests.builders import make_dataframe
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.tables import assert_same_rows, load, sample_dir

PAGES_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
CHUNKED_RESPONSE = CHUNKED_HEADERS + b"3\r\nabc\r\n2\r\nde\r\n0\r\n\r\n"


def segment(origin_id, number, block, total_length=None):
    """Build a raw WARC segment so the reader can be tested independently of the writer."""
    response_headers = f"WARC-Type: response\r\nWARC-Record-ID: <{origin_id}>\r\n"
    continuation_headers = (
        f"warc-type: continuation\r\nWARC-Segment-Origin-ID: <{origin_id}>\r\n"
    )
    length_header = (
        f"WARC-Segment-Total-Length: {total_length}\r\n" if total_length else ""
    )
    headers = f"{response_headers if number == 1 else continuation_headers}WARC-Segment-Number: {number}\r\n{length_header}"
    return (
        f"WARC/1.0\r\n{headers}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def test_sample_pages_round_trip_with_segmentation(spark):
    data_dir = sample_dir("sf0.01")
    payloads = {page.page_id: page.html.encode() for page in load(data_dir, "pages")}

    result_df = queries.archived_pages(spark, data_dir)

    expected = [
        (
            page_id,
            len(payload),
            b32encode(sha1(payload).digest()).decode(),
            "response",
            None,
            None,
        )
        for page_id, payload in payloads.items()
    ]
    assert_same_rows(result_df.drop("segments"), expected)
    assert result_df.filter("segments > 1").count() > 0


@pytest.mark.parametrize("large", [False, True])
def test_edge_case_pages_round_trip_across_files(spark, tmp_path, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    long_html = "é" + generate_text(1, 20_000)
    delimiter_html = "0\r\n\r\nWARC/1.1\r\n\r\n\x00"
    pages = [
        (1, "x://a", None, "revisit", 2),
        (2, None, "", "response", None),
        (3, "x://b\r\nWARC-Type: forged", delimiter_html, "response", None),
        (None, "x://c", long_html, "revisit", 5),
        (5, "x://d", long_html, "response", None),
        (5, "x://d", long_html, "response", None),
        (None, None, "alone", "response", None),
        *((n, f"x://{n}", "same", "revisit", 40) for n in range(10, 40)),
        (40, "x://é", "same", "response", None),
    ]
    pages_df = with_clashing_columns(make_dataframe(spark, PAGES_SCHEMA, pages))

    write_warc(
        pages_df,
        f"{tmp_path}/a b",
        Layout(chunk_bytes=7, segment_bytes=999, file_bytes=9_999),
    )
    result_df = resolve_revisits(read_warc(spark, str(tmp_path)), ["payload"])

    assert len(list(tmp_path.glob("a b/*.warc.gz"))) > 20
    assert_same_rows(
        result_df.select(
            "page_id", "payload", "record_type", "original_page_id", "problem"
        ),
        [
            (page_id, (html or "").encode(), *metadata, None)
            for page_id, _, html, *metadata in pages
        ],
    )


def test_small_duplicates_are_not_revisits_and_output_is_deterministic(spark, tmp_path):
    pages_df = make_dataframe(
        spark,
        PAGES_SCHEMA,
        [(n, "x://a", html) for n, html in enumerate(["ab", "abc"] * 2)],
    )
    warc_date = datetime(2021, 3, 10, tzinfo=timezone.utc)

    for name in ("one", "two"):
        write_warc(
            pages_df.coalesce(1),
            f"{tmp_path}/{name}",
            Layout(min_revisit_bytes=3),
            warc_date,
        )

    first, second = (file.read_bytes() for file in tmp_path.glob("*/*.warc.gz"))
    assert first == second
    assert gzip.decompress(first).count(b"WARC-Type: revisit\r\n") == 1
    assert gzip.decompress(first).count(b"WARC-Date: 2021-03-10T00:00:00Z\r\n") == 4
    with pytest.raises(OutputError, match="not empty"):
        write_warc(pages_df, f"{tmp_path}/one")


def test_segments_are_ordered_and_validated(spark, tmp_path):
    a = CHUNKED_RESPONSE[:20]
    b = CHUNKED_RESPONSE[20:52]
    c = CHUNKED_RESPONSE[52:]
    size = len(CHUNKED_RESPONSE)
    records = {
        "whole": [(3, c, size), (2, b), (2, b), (1, a)],
        "gap": [(1, a), (3, c, size)],
        "headless": [(2, b), (3, c, size)],
        "endless": [(1, a), (2, b)],
        "short": [(1, a), (2, b), (3, c, size + 1)],
        "forked": [(1, a), (2, b), (2, b.upper()), (3, c, size)],
        "unframed": [(1, a), (2, b, 52)],
    }
    segments = [
        segment(origin_id, *part)
        for origin_id, parts in records.items()
        for part in parts
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join(segments[::2]) + segment("cut", 1, a)[:-9]
    )
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(segments[1::2])))

    result_df = read_warc(spark, str(tmp_path)).select(
        "record_id", "payload", "problem"
    )

    assert_same_rows(
        result_df,
        [
            ("<whole>", b"abcde", None),
            ("<gap>", None, "a segment is missing"),
            ("<headless>", None, "the first segment is missing"),
            ("<endless>", None, "the last segment is missing"),
            ("<short>", None, "the total length is wrong"),
            ("<forked>", None, "segments conflict"),
            ("<unframed>", None, "broken chunked framing"),
            (
                None,
                None,
                f"file:{tmp_path}/a.warc: a record is cut short or lacks its length",
            ),
        ],
    )


def test_truncated_gzip_yields_complete_records_and_reports_error(spark, tmp_path):
    members = [
        gzip.compress(segment(name, 1, CHUNKED_RESPONSE, len(CHUNKED_RESPONSE)))
        for name in ("kept", "lost")
    ]
    (tmp_path / "cut.warc.gz").write_bytes(b"".join(members)[:-60])

    result_df = read_warc(spark, str(tmp_path))

    problems_df = result_df.selectExpr("record_id", "contains(problem, 'cut.warc.gz')")
    assert_same_rows(problems_df, [("<kept>", None), (None, True)])


def test_invalid_content_length_is_reported_without_large_allocation(spark, tmp_path):
    lengths = [b"9" * 15, b"9" * 19, b"9" * 5_000, b"-1"]
    for index, length in enumerate(lengths):
        corrupt_record = b"WARC/1.1\r\nContent-Length: %b\r\n\r\nabc\r\n\r\n" % length
        valid_record = segment(index, 1, CHUNKED_RESPONSE, len(CHUNKED_RESPONSE))
        (tmp_path / f"{index}.warc").write_bytes(valid_record + corrupt_record)

    result_df = read_warc(spark, str(tmp_path)).selectExpr(
        "payload", "contains(problem, 'cut short')"
    )

    assert_same_rows(result_df, [(b"abcde", None), (None, True)] * len(lengths))


@pytest.mark.parametrize(
    ("message", "payload"),
    [
        (
            CHUNKED_HEADERS
            + b"A;name=value\r\n0123456789\r\n000\r\nExpires: never\r\n\r\n",
            b"0123456789",
        ),
        (
            b"HTTP/1.1 200 OK\ntransfer-encoding: identity, Chunked\n\n1\r\nx\r\n0\r\n\r\n",
            b"x",
        ),
        (
            b"HTTP/1.0 200 OK\r\n\r\nTransfer-Encoding: chunked",
            b"Transfer-Encoding: chunked",
        ),
    ],
)
def test_chunked_encoding_is_decoded_only_when_declared(message, payload):
    assert decode_response(message) == payload


@pytest.mark.parametrize(
    "body", [b"", b"3\r\nabc\r\n", b"2\r\nabc\r\n0\r\n\r\n", b"-1\r\n", b"ff\r\nx"]
)
def test_malformed_chunked_encoding_is_rejected(body):
    with pytest.raises(FormatError):
        decode_response(CHUNKED_HEADERS + body)


def test_empty_table_produces_empty_archive(spark, tmp_path):
    write_warc(make_dataframe(spark, PAGES_SCHEMA, []), f"{tmp_path}/out")

    assert (
        resolve_revisits(read_warc(spark, f"{tmp_path}/out"), ["payload"]).count() == 0
    )
