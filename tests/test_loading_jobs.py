"""Tests that the load jobs are idempotent and recover from interruptions."""

import gzip
import re
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from itertools import combinations
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, isnotnull, lit, raise_error

from footfall import schemas
from footfall.errors import InputError, OutputError, ReconciliationError, SchemaError
from footfall.jobs import archive, incremental, named_files, path_counts, quarantine
from footfall.operators.audit import audit_records
from footfall.operators.deliveries import find_overlapping_deliveries
from footfall.plans import loads
from footfall.sources import filesystem, outputs
from tests.brute_force import parse_line
from tests.builders import (
    timestamp_at,
    line,
    lines,
    make_records,
    request,
    make_dataframe,
)
from tests.faults import SimulatedCrash, crash_before_commit
from tests.tables import assert_same_rows, load, rows

DAY = 86_400
FIRST, SECOND, THIRD = (date(2021, 3, day) for day in (10, 11, 12))


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_quarantine_preserves_raw_lines_and_rerun_overwrites_both_outputs(
    spark, tmp_path
):
    output_dir = str(tmp_path)
    deliveries_df = make_dataframe(
        spark, schemas.LOG_DELIVERIES, [(2, "empty.log", None, timestamp_at(0))]
    )
    lines_df = lines(spark, [line(), " junk\t", None, line()])

    reconciliation_df = quarantine.load_with_quarantine(
        lines_df, deliveries_df, output_dir
    )

    assert_same_rows(
        reconciliation_df, [(1, None, 4, 1, 1, 2), (2, "empty.log", 0, 0, 0, 0)]
    )
    assert rows(quarantine.read_quarantined_lines(spark, output_dir)) == [
        (2, 1, " junk\t", "layout")
    ]
    assert_same_rows(
        quarantine.loaded_records(spark, output_dir).select("line_id"), [(1,), (4,)]
    )

    quarantine.load_with_quarantine(lines(spark, [line()]), deliveries_df, output_dir)
    assert quarantine.read_quarantined_lines(spark, output_dir).count() == 0
    with pytest.raises(ReconciliationError):
        quarantine.reconcile(lines_df, deliveries_df, output_dir)


def test_failed_load_preserves_previous_output(spark, tmp_path):
    output_dir = f"{tmp_path}/out"
    deliveries_df = make_dataframe(spark, schemas.LOG_DELIVERIES, [])
    lines_df = lines(spark, [line()])
    quarantine.load_with_quarantine(lines_df, deliveries_df, output_dir)
    failing_df = lines_df.repartition(2).withColumn(
        "line", raise_error("lost").cast("string")
    )

    with pytest.raises(OutputError):
        quarantine.load_with_quarantine(failing_df, deliveries_df, output_dir)

    assert quarantine.loaded_records(spark, output_dir).count() == 1


def reference_repair(raw_line):
    text, repairs = raw_line.strip(), []
    for name, pattern, replacement in [
        ("extra_fields", r'\s+"[^"]*"\s+"[^"]*"\Z', ""),
        ("protocol", r'\A([^"]*"[^\s"]+ [^\s"]+)("[^"]*)\Z', r"\1 HTTP/0.9\2"),
    ]:
        text, match_count = re.subn(pattern, replacement, text)
        repairs += [name] * match_count
    if parse_line(text)[0] == "size":
        text = text.rsplit(maxsplit=1)[0] + " -"
        repairs = [*repairs, "size"]
    if not (r := parse_line(text)[1]):
        return "rejected", *[None] * 9
    request_fields = (
        r.host,
        r.ts,
        r.request_date,
        r.method,
        r.path,
        r.protocol,
        r.status,
        r.size,
    )
    return "recovered", ",".join(repairs), *request_fields


def test_repairs_match_reference_implementation(spark, data_dir):
    expected = [
        (row.line_id, *reference_repair(row.line))
        for row in load(data_dir, "access_lines")
        if parse_line(row.line)[0] not in ("valid", "blank")
    ]

    assert_same_rows(loads.repair_quarantined_lines(spark, data_dir), expected)


def test_interrupted_repair_completes_on_retry(spark, tmp_path):
    # These synthetic lines are deliberately malformed.
    repairable_line = line(size="12kB").replace(" HTTP/1.0", "") + ' "-" "Agent 1.0"'
    unrepairable_line = f" {line(status=200).replace('10/Mar', '31/Feb')} "
    lines_df = lines(spark, [line(), repairable_line, unrepairable_line])
    output_dir = f"{tmp_path}/out"
    deliveries_df = make_dataframe(spark, schemas.LOG_DELIVERIES, [])
    quarantine.load_with_quarantine(lines_df, deliveries_df, output_dir)
    original_publish = outputs.publish_table

    def publish_then_crash(*args):
        original_publish(*args)
        raise SimulatedCrash

    with patch.object(outputs, "publish_table", publish_then_crash), pytest.raises(
        SimulatedCrash
    ):
        quarantine.repair_quarantine(spark, output_dir)
    assert [quarantine.repair_quarantine(spark, output_dir) for _ in range(2)] == [1, 0]

    loaded_df = quarantine.loaded_records(spark, output_dir).select(
        "line_id", "size", "repairs"
    )
    assert_same_rows(
        loaded_df, [(1, 512, None), (2, None, "extra_fields,protocol,size")]
    )
    assert rows(quarantine.read_quarantined_lines(spark, output_dir)) == [
        (3, 1, unrepairable_line, "time")
    ]
    assert rows(quarantine.reconcile(lines_df, deliveries_df, output_dir)) == [
        (1, None, 3, 0, 1, 2)
    ]


def test_manifest_reports_every_named_file(spark, tmp_path):
    body = f"{line()}\n\njunk\n{line(size=1)}".encode()
    # The truncated and corrupt files are synthetic.
    compressed = gzip.compress(body)
    valid_files = {
        "a+b c.log": body,
        "_b.gz": compressed,
        ".c.log": body,
        "[a]*.gz": compressed,
        "_SUCCESS": body,
    }
    empty_files = {"empty.log": b"", "empty.gz": b""}
    corrupt_files = {
        "cut.gz": compressed[:-4],
        "head.gz": compressed[:10],
        "corrupt.gz": compressed[:-8] + bytes(8),
    }
    for name, content in (valid_files | empty_files | corrupt_files).items():
        (tmp_path / name).write_bytes(content)
    paths = [str(path) for path in tmp_path.iterdir()]
    output_dir = f"{tmp_path}/out"

    manifest_df = named_files.load_named_files(spark, paths, output_dir)

    assert_same_rows(
        manifest_df.withColumn("error", isnotnull("error")),
        [(name, "loaded", 1, 1, 2, 513, False) for name in valid_files]
        + [(name, "loaded", 0, 0, 0, 0, False) for name in empty_files]
        + [(name, "unreadable", 0, 0, 0, 0, True) for name in corrupt_files],
    )
    with pytest.raises(InputError, match="absent.log"):
        named_files.load_named_files(spark, [f"{tmp_path}/absent.log"], output_dir)
    with pytest.raises(OutputError, match="overlaps"):
        named_files.load_named_files(spark, paths, str(tmp_path))
    assert named_files.read_loaded_records(spark, output_dir).count() == 10
    assert named_files.load_named_files(spark, [], output_dir).count() == 0


def test_add_to_archive_is_idempotent_and_writes_only_affected_partitions(
    spark, tmp_path
):
    root = str(tmp_path)
    archive.add_to_archive(make_records(spark, [request(0), request(DAY)]), root, "old")
    mtimes_before = get_file_mtimes(tmp_path / "request_date=2021-03-10")
    late_df = make_records(spark, [request(DAY), request(2 * DAY, size=None)])

    archive.add_to_archive(late_df.limit(1), root, "007")
    archive.add_to_archive(late_df, root, "007")
    archive.add_to_archive(late_df, root, "007")

    assert (
        mtimes_before
        and get_file_mtimes(tmp_path / "request_date=2021-03-10") == mtimes_before
    )
    assert_same_rows(
        archive.archive_report(spark, root, "007"),
        [(FIRST, 1, 0, 1, 512), (SECOND, 1, 1, 1, 1024), (THIRD, 0, 1, 1, 0)],
    )
    ids_df = (
        archive.read_archive(spark, root)
        .filter("batch = 'old'")
        .select("record_id", "line_id")
    )
    assert_same_rows(ids_df, [(1, None), (2, None)])


def test_merge_path_counts_is_atomic_and_idempotent(spark, tmp_path):
    root = str(tmp_path)
    old_df = make_records(
        spark, [request(0), request(DAY + 9), request(DAY, path="/kept")]
    )
    new_df = make_records(
        spark, [request(DAY), request(2 * DAY), request(DAY, method="POST")]
    )
    path_counts.merge_path_counts(old_df, root, "old")
    counts_before = rows(path_counts.read_path_counts(spark, root))

    with crash_before_commit(), pytest.raises(SimulatedCrash):
        path_counts.merge_path_counts(new_df, root, "new")
    assert_same_rows(path_counts.read_path_counts(spark, root), counts_before)

    assert path_counts.merge_path_counts(new_df, root, "new")
    assert not path_counts.merge_path_counts(new_df, root, "new")
    assert_same_rows(
        path_counts.merge_report(spark, root, "new"),
        [
            (FIRST, "/x", 1, timestamp_at(0), "unchanged"),
            (SECOND, "/kept", 1, timestamp_at(DAY), "unchanged"),
            (SECOND, "/x", 2, timestamp_at(DAY + 9), "updated"),
            (THIRD, "/x", 1, timestamp_at(2 * DAY), "inserted"),
        ],
    )
    assert len(list(tmp_path.glob("*/*/_period=2021-03-10"))) == 1


@pytest.mark.parametrize("runs", [[(1, 4), (2,), (3, 5)], [(3, 5), (1, 2, 4)]])
def test_incremental_load_keeps_latest_file_versions(spark, tmp_path, runs):
    root = str(tmp_path)
    versions = [(1, "a", 0), (2, "a", DAY), (3, "a", DAY), (4, "b", 0), (5, "b", 5)]
    deliveries_df = make_dataframe(
        spark,
        schemas.LOG_DELIVERIES,
        [(n, f, "s", timestamp_at(t)) for n, f, t in versions],
    )
    line_delivery_ids = enumerate([1, 1, 2, 3, 3, 4, 99])
    lines_df = make_dataframe(
        spark,
        schemas.ACCESS_LINES,
        [(n, d, line(d, size=d)) for n, d in line_delivery_ids],
    )

    for delivery_ids in runs:
        with crash_before_commit(), pytest.raises(SimulatedCrash):
            incremental.load_new_deliveries(lines_df, deliveries_df, root)
        batch_df = deliveries_df.filter(col("delivery_id").isin(*delivery_ids))
        assert incremental.load_new_deliveries(lines_df, batch_df, root) == len(
            delivery_ids
        )

    expected = [("a", 3, 3, 2, 6, timestamp_at(3)), ("b", 5, 2, 0, 0, None)]
    assert_same_rows(incremental.file_report(spark, root), expected)
    assert_same_rows(
        incremental.read_current_records(spark, root).select("line_id"), [(3,), (4,)]
    )
    mtimes_before = get_file_mtimes(tmp_path)
    assert incremental.load_new_deliveries(lines_df, deliveries_df, root) == 0
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_exactly_one_concurrent_commit_succeeds(spark, tmp_path):
    path = f"{tmp_path}/0/state.json"

    with ThreadPoolExecutor(8) as pool:
        futures = [
            pool.submit(filesystem.publish_text, spark, path, str(n)) for n in range(8)
        ]

    committed_values = [
        str(n) for n, future in enumerate(futures) if not future.exception()
    ]
    assert committed_values == [filesystem.read_text(spark, path)]


@pytest.mark.parametrize("name", ["../escape", ""])
def test_archive_rejects_invalid_batch_name(spark, tmp_path, name):
    with pytest.raises(ValueError, match="batch name"):
        archive.add_to_archive(make_records(spark, [request()]), str(tmp_path), name)


def test_audit_rejects_invalid_schema(spark):
    records_df = make_records(spark, [request()])

    with pytest.raises(SchemaError, match="size must be bigint but is missing"):
        audit_records(records_df.drop("size"))
    with pytest.raises(SchemaError, match="status must be int but is string"):
        audit_records(records_df.withColumn("status", lit("200")))


def test_duplicate_deliveries_overlap_pairwise(spark, as_if_large):
    delivery_lines = [
        (delivery_id, line(second)) for delivery_id in range(80) for second in range(30)
    ]
    lines_df = make_dataframe(
        spark, schemas.ACCESS_LINES, [(n, *row) for n, row in enumerate(delivery_lines)]
    )

    overlaps_df = find_overlapping_deliveries(
        lines_df, make_dataframe(spark, schemas.LOG_DELIVERIES, [])
    )

    assert_same_rows(
        overlaps_df, [(*pair, 30, 30, 30, False) for pair in combinations(range(80), 2)]
    )


def test_line_shared_by_all_deliveries_causes_no_false_overlaps(spark):
    delivery_lines = [
        (n, text) for n in range(3000) for text in (line(), line(n + 1), line(-n - 1))
    ]
    delivery_lines += [
        (5000, text) for text in (line(), line(8), line(path="/a"), line(path="/b"))
    ]
    lines_df = make_dataframe(
        spark, schemas.ACCESS_LINES, [(n, *row) for n, row in enumerate(delivery_lines)]
    )

    overlaps_df = find_overlapping_deliveries(
        lines_df, make_dataframe(spark, schemas.LOG_DELIVERIES, [])
    )

    assert rows(overlaps_df) == [(7, 5000, 2, 3, 4, False)]
