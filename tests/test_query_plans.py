"""Tests that query plans scale: single scans, column pruning and limit pushdown."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from footfall.operators.popularity import directory_rollup
from footfall.operators.timeline import hourly_traffic
from footfall.plans.catalog import discover_queries
from footfall.scaling import ordering
from tests.builders import make_records, request
from tests.shuffles import count_shuffled_rows
from tests.tables import assert_same_rows, sample_dir


@pytest.fixture
def plan_of(spark, capsys, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")

    def explain(query_name):
        discover_queries()[query_name](spark, sample_dir("sf0.001")).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "columns", "shuffles"),
    [
        ("parse_access_log", "line_id line", 0),
        ("preview_records", "line_id line", 0),
        ("top_get_paths", "method path", 1),
        ("log_summary", "line_id line", 3),
        ("summarise_records", "record_id request_date method path status size", 3),
        ("host_sessions", "record_id host ts path size", 2),
        ("daily_peak_load", "ts size", 2),
        ("traffic_gaps", "ts", 2),
    ],
)
def test_single_scan_reads_only_required_columns(plan_of, name, columns, shuffles):
    plan = plan_of(name)

    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", schema) == columns.split()
    assert plan.count("Exchange") == shuffles


def test_top_get_paths_pushes_down_filter_and_avoids_global_sort(plan_of):
    plan = plan_of("top_get_paths")

    assert "EqualTo(method,GET)" in plan
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "name", ["summarise_records", "trending_paths", "query_parameter_values"]
)
def test_top_n_per_group_applies_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


@pytest.mark.parametrize(
    ("name", "shuffle_keys"),
    [
        ("resource_size_history", {"path", "_slice", "_groupingexpression", "size"}),
        ("entry_exit_pages", {"host", "_slice", "page", "_groupingexpression"}),
        ("audit_records", {"digest"}),
        (
            "not_modified_savings",
            {"path", "_slice", "_groupingexpression", "request_date"},
        ),
        (
            "visit_funnel",
            {"host", "span", "_slice", "_groupingexpression", "session_no"},
        ),
    ],
)
def test_access_records_are_scanned_once_across_stages(
    plan_of, monkeypatch, name, shuffle_keys
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 100)

    plans = plan_of(name)

    assert plans.count("access_records.parquet") == 1
    keys = " ".join(re.findall(r"Exchange hashpartitioning\((.*?)\)", plans))
    assert set(re.findall(r"(\w+)#", keys)) == shuffle_keys


def test_latest_response_per_path_avoids_sort_aggregate(plan_of):
    assert "SortAggregate" not in plan_of("broken_paths")


def test_directory_rollup_counts_distinct_hosts_with_bounded_shuffle(
    spark, as_if_large
):
    hosts = [None, *(f"h{n}" for n in range(99))]
    paths = ["/d" * 30 + "/", "/d/", "/d-e/"]
    requests = [
        request(host=host, path=path, size=1) for host in hosts for path in paths
    ]

    result_df = directory_rollup(make_records(spark, requests))

    shallow_rows = [
        ("/", 0, 300, 99, 300),
        ("/d/", 1, 200, 99, 200),
        ("/d-e/", 1, 100, 99, 100),
    ]
    deep_rows = [("/d" * depth + "/", depth, 100, 99, 100) for depth in range(2, 31)]
    assert_same_rows(result_df, shallow_rows + deep_rows)
    assert count_shuffled_rows(result_df) < 2 * len(requests)


def test_hourly_traffic_fills_long_gap_across_partitions(spark):
    hourly_df = hourly_traffic(
        make_records(spark, [request(0), request(-400_000 * 3_600)])
    )

    partition_sizes = [
        count for _, count in hourly_df.groupBy(spark_partition_id()).count().collect()
    ]

    assert (
        sum(partition_sizes)
        == hourly_df.select("hour_start").distinct().count()
        == 400_001
    )
    assert max(partition_sizes) < 200_000
