"""Tests for reading raw log files. The corrupted bytes are synthetic."""

import gzip

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import spark_partition_id

from footfall.plans import files
from footfall.sources import log_files
from footfall.sources.log_files import (
    LATIN_1,
    POSITION,
    UTF_8,
    read_log,
    read_numbered_log,
)
from tests import brute_force
from tests.tables import assert_same_rows, load, rows


@pytest.mark.parametrize(
    ("query", "encoding"),
    [(files.scan_log_utf8, UTF_8), (files.scan_log_latin1, LATIN_1)],
)
def test_scan_returns_all_lines_from_stored_files(spark, data_dir, query, encoding):
    expected = brute_force.read_file_lines(load(data_dir, "log_files"), encoding)

    assert_same_rows(query(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("encoding", "expected"),
    [(UTF_8, ["\ufffd", "é", "a\ufffdb", ""]), (LATIN_1, ["é", "Ã©", "a\x85b", ""])],
)
def test_invalid_bytes_do_not_raise_decode_errors(spark, tmp_path, encoding, expected):
    (tmp_path / "a.log").write_bytes(b"\xef\xbb\xbf\xe9\r\xc3\xa9\r\na\x85b\n\n")

    assert [text for _, text in rows(read_log(spark, tmp_path, encoding))] == expected


def test_line_order_is_preserved_across_splits(spark, tmp_path, configure, as_if_large):
    lines = [f"line {n}" * (n % 4) for n in range(500)]
    line_endings = ["\r\n", "\n", "\r\n"]
    content = "".join(text + line_endings[n % 3] for n, text in enumerate(lines))
    (tmp_path / "a.log").write_bytes(content.encode())
    configure("spark.sql.files.maxPartitionBytes", "257")

    lines_df = read_log(spark, tmp_path, with_position=True)

    assert lines_df.select("split_start").distinct().count() > 20
    assert [
        text for (text,) in rows(lines_df.orderBy(*POSITION).select("line"))
    ] == lines
    assert_same_rows(
        read_numbered_log(spark, tmp_path).drop("file"), enumerate(lines, 1)
    )


def test_handles_split_boundaries_inside_line_endings(spark, awkward_dir, configure):
    configure("spark.sql.files.maxPartitionBytes", "257")
    expected = brute_force.read_file_lines(load(awkward_dir, "log_files"), UTF_8)

    assert_same_rows(files.scan_log_utf8(spark, awkward_dir), expected)


def test_concatenated_and_empty_gzip_files(spark, tmp_path):
    (tmp_path / "a.gz").write_bytes(gzip.compress(b"one\ntw") + gzip.compress(b"o\n"))
    (tmp_path / "b.gz").write_bytes(gzip.compress(b""))
    (tmp_path / "c.gz").write_bytes(b"")

    assert rows(read_log(spark, tmp_path).select("line")) == [("one",), ("two",)]


def test_large_gzip_file_is_repartitioned(spark, tmp_path, monkeypatch):
    lines = [f"line {n}" for n in range(400)]
    (tmp_path / "big.log.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    monkeypatch.setattr(log_files, "LARGE_GZIP_BYTES", 100)

    num_partitions = (
        read_log(spark, tmp_path).select(spark_partition_id()).distinct().count()
    )

    assert num_partitions > 1
    assert_same_rows(
        read_numbered_log(spark, tmp_path).drop("file"), enumerate(lines, 1)
    )


def test_reads_path_lists_globs_and_nested_directories(spark, tmp_path):
    (tmp_path / "2021" / "03").mkdir(parents=True)
    (tmp_path / "2021" / "03" / "a.log").write_text("nested\n")
    (tmp_path / "b.log").write_text("plain\n")
    (tmp_path / "c.txt.gz").write_bytes(gzip.compress(b"packed\n"))

    lines_df = read_log(spark, [tmp_path / "2021", f"{tmp_path}/*.gz"]).select("line")

    assert_same_rows(lines_df, [("nested",), ("packed",)])
    assert read_log(spark, tmp_path).count() == 3


def test_invalid_arguments_are_rejected(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_log(spark, [tmp_path, tmp_path / "absent.log"])
    with pytest.raises(ValueError, match="utf-16"):
        read_log(spark, tmp_path, "utf-16")
    with pytest.raises(ValueError, match="at least one"):
        read_log(spark, [])


@pytest.mark.parametrize("limit", [0, 2**20])
def test_reads_hidden_logs_and_skips_metadata_and_temp_files(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(log_files, "LARGE_GZIP_BYTES", limit)
    content = b"\xef\xbb\xbfa\r\xe9\r\n\nd"
    log_names = [
        "x.log",
        "_y.log",
        ".z 1.log.gz",
        "_old/a.log",
        "b/c/_metadata",
        "_k=v/_w",
        "_k=v/v",
    ]
    ignored_names = [
        "_SUCCESS",
        "_temporary/0/a.log",
        f"_draft-{'0' * 32}",
        ".gone.log.crc",
    ]
    for name in log_names + ignored_names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    numbered_lines = list(enumerate(["a", "é", "", "d"], 1))
    names_by_pattern = {
        "": log_names,
        "_y.log": ["_y.log"],
        "*.log": log_names[:2],
        "_old": ["_old/a.log"],
    }

    for pattern, names in names_by_pattern.items():
        result_df = read_numbered_log(spark, tmp_path / pattern)

        uris = [f"file:{tmp_path / name}".replace(" ", "%20") for name in names]
        assert_same_rows(
            result_df, [(uri, *row) for uri in uris for row in numbered_lines]
        )


def test_line_numbering_avoids_shuffle(spark, tmp_path, configure, capsys):
    (tmp_path / "a.log").write_text("line\n" * 500)
    configure("spark.sql.files.maxPartitionBytes", "257")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")

    read_log(spark, tmp_path, with_position=True).explain()
    read_numbered_log(spark, tmp_path).explain()

    assert " Exchange" not in capsys.readouterr().out
