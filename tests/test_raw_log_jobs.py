"""Tests for the jobs that turn raw log files into reports and published outputs."""

import gzip
import json
from collections import Counter
from datetime import date
from operator import attrgetter

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from footfall.errors import InputError, NoValidRecordsError, OutputError
from footfall.jobs import raw_logs
from footfall.plans import files, loads
from footfall.sources.outputs import read_records, read_summary_values
from tests.brute_force import read_file_records, most_common
from tests.builders import line
from tests.tables import assert_same_rows, load, collect_objects, rows

DAY = 86_400


@pytest.fixture
def write_log(tmp_path):
    """Return a helper that writes lines to a log file and returns the input directory."""
    log_dir = tmp_path / "logs"
    log_dir.mkdir()

    def write(log_lines, name="access.log"):
        (log_dir / name).write_text("\n".join(log_lines))
        return log_dir

    return write


def top_paths(records):
    return most_common(record.path for record in records if record.method == "GET")


def compute_size_stats(records):
    sizes = pd.Series([record.size for record in records], dtype=float)
    return {"minimum": sizes.min(), "maximum": sizes.max(), "average": sizes.mean()}


def build_summary_rows(records, malformed_count):
    ((day, day_requests),) = Counter(
        record.request_date for record in records
    ).most_common(1)
    status_counts = Counter(record.status for record in records)
    values = {
        "/total_records": len(records),
        "/malformed_lines": malformed_count,
        "/busiest_day/date": str(day),
        "/busiest_day/requests": day_requests,
        "/successful_responses": status_counts[200],
        "/non_200_responses": len(records) - status_counts[200],
        **{
            f"/status_counts/{status}": count for status, count in status_counts.items()
        },
        **{
            f"/response_size_bytes/{name}": size
            for name, size in compute_size_stats(records).items()
        },
    }
    for index, pair in enumerate(top_paths(records)):
        values |= {
            f"/top_get_paths/{index}/{position}": value
            for position, value in enumerate(pair)
        }
    return [
        (p, v, None) if isinstance(v, str) else (p, None, float(v))
        for p, v in values.items()
    ]


def test_run_log_job_reports(spark, data_dir):
    records, malformed_count = read_file_records(load(data_dir, "log_files"), "utf-8")
    top_days = most_common(record.request_date for record in records)
    rankings = {"top_get_paths": top_paths(records), "top_days": top_days}
    metrics = {
        "lines": {"valid": len(records), "malformed": malformed_count},
        "status_counts": Counter(record.status for record in records),
        "size_bytes": compute_size_stats(records),
    }
    expected = [
        (report, str(item), rank, float(amount))
        for report, pairs in rankings.items()
        for rank, (item, amount) in enumerate(pairs, 1)
    ]
    for report, amounts in metrics.items():
        expected += [
            (report, str(item), None, float(amount)) for item, amount in amounts.items()
        ]

    assert_same_rows(files.run_log_job(spark, data_dir), expected)


def test_convert_logs_to_parquet(spark, data_dir):
    records, _ = read_file_records(load(data_dir, "log_files"), "utf-8")
    columns = "host ts request_date method path protocol status size".split()

    result_df = files.convert_logs_to_parquet(spark, data_dir)

    assert_same_rows(result_df, map(attrgetter(*columns), records))


def test_summary_from_log_files(spark, data_dir):
    expected = build_summary_rows(
        *read_file_records(load(data_dir, "log_files"), "latin-1")
    )

    assert_same_rows(files.summary_json_job(spark, data_dir), expected)


def test_summary_from_access_records(spark, data_dir):
    records = sorted(
        load(data_dir, "access_records"), key=lambda record: record.record_id
    )

    assert_same_rows(
        loads.sink_summary_json(spark, data_dir), build_summary_rows(records, 0)
    )


def test_exploration_matches_pandas(spark, data_dir):
    records, malformed_count = read_file_records(load(data_dir, "log_files"), "latin-1")
    sizes = pd.Series([record.size for record in records]).dropna()
    stat_names = (
        "known_sizes mean_size stddev_size min_size p25 p50 p75 p99 max_size".split()
    )
    size_stats = dict(zip(stat_names, sizes.describe([0.25, 0.5, 0.75, 0.99])))
    sections = {
        "lines": {"valid": len(records), "malformed": malformed_count},
        "responses": {
            "success_share": np.mean([record.status == 200 for record in records])
        },
        "requests_by_day": Counter(record.request_date for record in records),
        "size_describe": size_stats,
        "size_histogram": dict(
            enumerate(np.histogram(np.minimum(sizes, size_stats["p99"]), 40)[0])
        ),
    }

    assert_same_rows(
        files.explore_log_job(spark, data_dir),
        [
            (name, str(k), float(v))
            for name, items in sections.items()
            for k, v in items.items()
        ],
    )


def test_summary_json_preserves_key_order_and_nulls(spark, write_log, tmp_path):
    write_log([line(DAY, status=404, size=None, path="/é"), "junk", "\t"], "a.log")
    log_dir = write_log([line(0, method="POST", status=99, size=None)], "b.log")
    output = tmp_path / "new" / "folders" / "summary.json"
    expected = {
        "total_records": 2,
        "malformed_lines": 1,
        "top_get_paths": [["/Ã©", 1]],
        "busiest_day": {"date": "2021-03-11", "requests": 1},
        "status_counts": {"99": 1, "404": 1},
        "successful_responses": 0,
        "non_200_responses": 2,
        "response_size_bytes": {"minimum": None, "maximum": None, "average": None},
    }

    assert raw_logs.publish_summary(spark, log_dir, str(output)) == expected
    assert output.read_text() == json.dumps(expected, indent=2) + "\n"

    raw_logs.publish_summary(spark, log_dir / "b.log", str(output))
    summary = {
        pointer: values
        for pointer, *values in rows(read_summary_values(spark, str(output)))
    }
    assert summary["/total_records"] == [None, 1.0]
    assert summary["/response_size_bytes/average"] == [None, None]
    assert not [pointer for pointer in summary if pointer.startswith("/top_get_paths")]


def test_exploration_returns_preview_and_rankings(spark, write_log):
    log_lines = [
        line(DAY * (n < 3), path=f"/{n % 4}", utc_offset_seconds=3600) for n in range(6)
    ]

    result = raw_logs.explore_logs(spark, write_log(["junk", *log_lines]), top_n=3)

    preview = collect_objects(result.preview)
    assert [row.path for row in preview] == ["/0", "/1", "/2", "/3", "/0"]
    assert preview[0].iso_time == "2021-03-11T01:00:00+01:00"
    assert rows(result.top_get_paths) == [(1, "/0", 2), (2, "/1", 2), (3, "/2", 1)]
    assert rows(result.status_counts) == [(200, 6)]
    assert rows(result.busiest_day) == [(date(2021, 3, 11), 3)]


def test_exploration_without_known_sizes_has_null_statistics_and_no_bins(
    spark, write_log
):
    chart_df = raw_logs.explore_logs(spark, write_log([line(size=None)])).chart_data()

    size_rows = collect_objects(chart_df.where("section LIKE 'size%'"))

    assert [row.section for row in size_rows] == ["size_describe"] * 9
    assert {row.item: row.amount for row in size_rows if row.amount is not None} == {
        "known_sizes": 0
    }


def test_rerun_overwrites_records(spark, write_log, tmp_path):
    output = str(tmp_path / "records")
    counts = raw_logs.convert_logs(
        spark, write_log([line(), line(), "", "junk"]), output
    )
    assert counts == {"valid": 2, "malformed": 1, "blank": 1}

    report_df = raw_logs.run_log_job(
        spark, write_log([line(path="/b"), line(path="/a")]), output, 1
    )

    assert read_records(spark, output).count() == 2
    assert rows(report_df.where("report = 'top_get_paths'")) == [
        ("top_get_paths", "/a", 1, 1.0)
    ]


def test_only_run_log_job_succeeds_without_valid_lines(spark, write_log, tmp_path):
    log_dir = write_log(["junk", ""])

    report_df = raw_logs.run_log_job(spark, log_dir, str(tmp_path / "records"))
    amounts = {row.item: row.amount for row in collect_objects(report_df)}
    null_stats = dict.fromkeys(["minimum", "maximum", "average"])
    assert amounts == {"valid": 0, "malformed": 1, **null_stats}
    with pytest.raises(NoValidRecordsError):
        raw_logs.explore_logs(spark, log_dir)
    with pytest.raises(NoValidRecordsError):
        raw_logs.publish_summary(spark, log_dir, str(tmp_path / "out" / "summary.json"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("job", [raw_logs.run_log_job, raw_logs.publish_summary])
def test_errors_propagate_to_caller(spark, write_log, tmp_path, job):
    log_dir = write_log([line()])
    output = tmp_path / "out"
    (tmp_path / "notes.txt").touch()

    with pytest.raises(ValueError, match="top_n"):
        job(spark, log_dir, str(output), top_n=0)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        job(spark, tmp_path / "absent", str(output))
    with pytest.raises(OutputError, match="could not write"):
        job(spark, log_dir, str(tmp_path / "notes.txt" / "below-a-file"))
    assert not output.exists()


def test_output_does_not_overwrite_unrelated_data(spark, write_log, tmp_path):
    log_dir = write_log([line()])
    spark.range(3).write.parquet(str(tmp_path / "other-table"))

    for output in (log_dir, log_dir / "access.log", tmp_path, tmp_path / "other-table"):
        with pytest.raises(OutputError, match="refusing"):
            raw_logs.convert_logs(spark, log_dir, str(output))
    assert (log_dir / "access.log").read_text() == line()


@pytest.mark.parametrize("job", [raw_logs.convert_logs, raw_logs.publish_summary])
def test_rejects_overlapping_input_and_output_paths(spark, write_log, tmp_path, job):
    log_dir = write_log([line()])
    overlaps = [
        (log_dir, "access.log"),
        (log_dir, "reports/out"),
        (log_dir / "*", "out"),
        (log_dir, ".."),
    ]

    for inputs, output in overlaps:
        with pytest.raises(OutputError, match="overlaps"):
            job(spark, inputs, str(log_dir / output))
    assert [file.read_text() for file in log_dir.iterdir()] == [line()]


@pytest.mark.parametrize("name", ["cut.log.gz", "_cut.log.gz"])
def test_truncated_input_reports_filename_and_preserves_existing_table(
    spark, write_log, tmp_path, name
):
    log_dir = write_log([line()])
    output = str(tmp_path / "records")
    raw_logs.convert_logs(spark, log_dir, output)
    (log_dir / name).write_bytes(
        gzip.compress("\n".join(map(line, range(999))).encode())[:500]
    )

    with pytest.raises(InputError, match=f"could not read .*/{name}"):
        raw_logs.convert_logs(spark, log_dir, output)

    assert read_records(spark, output).count() == 1
    assert sorted(path.name for path in tmp_path.iterdir()) == ["logs", "records"]
