"""Tests that skew-safe operations return the same results as their standard equivalents."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lead, spark_partition_id

from footfall.scaling import hot_keys, ordering
from footfall.scaling.ordering import SLICE, RangeSlices
from footfall.scaling.quantiles import quantile, rank_values
from footfall.scaling.ranking import top_rows_per_group
from tests.builders import timestamp_at, make_dataframe
from tests.tables import assert_same_rows, rows

EVENTS_SCHEMA = {"key": "string", "ts": "timestamp", "id": "bigint", "value": "bigint"}


@pytest.fixture
def events(spark, as_if_large):
    """Return a skewed DataFrame in which half the rows share the same key and timestamp."""
    rng = random.Random(0)
    keys = [
        "a",
        'qu"ote\\',
        "\U0001f600",
        "\uffff",
        "",
        *(f"rare{n}" for n in range(30)),
    ]
    hot_rows = [("hot", timestamp_at(5)) for _ in range(300)]
    other_rows = [
        (rng.choice(keys), timestamp_at(rng.randrange(9) / 1e6)) for _ in range(300)
    ]
    values = [None, None, -3, 1, 8, 20]
    return make_dataframe(
        spark,
        EVENTS_SCHEMA,
        [(*row, n, rng.choice(values)) for n, row in enumerate(hot_rows + other_rows)],
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_windows_match_standard_windows(events, keys):
    slices = RangeSlices.of(events, keys, ["ts", "id"])
    window = Window.partitionBy(*keys).orderBy("ts", "id")
    expected_df = events.select(
        "id",
        lead("value").over(window),
        F.sum("value").over(window),
        F.sum("value").over(Window.partitionBy(*keys)),
        F.max("value").over(window),
    )

    result_df = slices.with_next(events, "value")
    result_df = slices.with_running_sum(result_df, total=col("value"))
    result_df = slices.with_running_max(result_df, peak=col("value"))
    result_df = result_df.select("id", "next_value", "total", "total_overall", "peak")

    assert_same_rows(result_df, rows(expected_df))


def test_slices_split_rows_with_identical_timestamps(events):
    sliced_df = RangeSlices.of(events, [], ["ts", "id"]).assign(events)

    assert sliced_df.groupBy(SLICE).count().agg(F.max("count")).first()[0] < 60


def test_slice_boundary_count_is_capped(events, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_CUTS", 5)

    assert len(RangeSlices.of(events, ["key"], ["ts", "id"]).cuts) == 5


def test_total_slice_boundary_size_is_capped(events, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_CUT_BYTES", 500)

    assert 300 < sum(map(len, RangeSlices.of(events, ["key"], ["ts", "id"]).cuts)) < 600


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, events, how):
    labels = [("hot", 1), ("rare3", 2), ("none", 3)]
    lookup_df = make_dataframe(spark, {"key": "string", "label": "int"}, labels)

    result_df = hot_keys.join_lookup(events, lookup_df, ["key"], how)

    assert_same_rows(result_df, rows(events.join(lookup_df, "key", how)))


def test_salted_join_spreads_hot_key_across_partitions(spark, events, configure):
    configure("spark.sql.adaptive.enabled", "false")
    lookup_df = make_dataframe(spark, {"key": "string"}, [("hot",)])

    joined_df = hot_keys.join_lookup(events, lookup_df, ["key"])

    partition_sizes_df = joined_df.groupBy(spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 150


def test_hot_keys_share_salt_budget(events):
    assert list(hot_keys.find_hot_keys(events, ["key"]).values()) == [32]


def test_salts_every_key_exceeding_average_partition_size(spark, configure):
    configure("spark.sql.shuffle.partitions", "4000")
    counts_df = spark.range(2_000).selectExpr("id", "1000000 AS count")

    assert (
        list(hot_keys.find_hot_keys_from_counts(counts_df, ["id"]).values())
        == [16] * 2_000
    )


def test_salts_from_precomputed_counts_match_full_sample(events):
    salts_by_key = hot_keys.find_hot_keys_from_counts(
        events.groupBy("key").count(), ["key"]
    )

    assert list(salts_by_key.values()) == list(
        hot_keys.find_hot_keys(events, ["key"]).values()
    )


@pytest.mark.parametrize(("size", "broadcast"), [(99, True), (100, False)])
def test_lookup_is_broadcast_only_below_size_threshold(
    events, monkeypatch, capsys, size, broadcast
):
    monkeypatch.setattr(hot_keys, "BROADCAST_BYTES", 100)
    lookup_df = events.select("key").distinct()

    hot_keys.join_lookup(events, lookup_df, ["key"], lookup_bytes=size).explain()

    assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast


def test_rejects_join_types_incompatible_with_salting(events):
    with pytest.raises(ValueError, match="full"):
        hot_keys.join_lookup(events, events, ["key"], "full")


def test_two_stage_top_n_matches_single_stage(events, configure):
    args = (events, ["key"], [desc("value"), "id"], 25)
    expected = rows(top_rows_per_group(*args))

    configure("spark.sql.optimizer.windowGroupLimitThreshold", "10")

    assert_same_rows(top_rows_per_group(*args), expected)


def test_quantiles_match_numpy(spark, as_if_large):
    rng = random.Random(0)
    groups = {
        size: [rng.randrange(-50, 150) for _ in range(size)]
        for size in (1, 2, 5, 101, 700)
    }
    values = [(name, value) for name, members in groups.items() for value in members]
    schema = {"name": "int", "value": "bigint"}
    counts_df = make_dataframe(spark, schema, values).groupBy(*schema).count()
    probabilities = [0, 0.25, 0.5, 0.99, 1]

    ranked_df = rank_values(counts_df, "value", by=["name"])
    result_df = ranked_df.groupBy("name").agg(
        *(quantile("value", q) for q in probabilities)
    )

    assert_same_rows(
        result_df,
        [(name, *np.quantile(groups[name], probabilities)) for name in groups],
    )
