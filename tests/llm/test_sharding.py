"""Tests that sharding produces exact shard sizes and a uniformly random row order."""

import re
from collections import Counter, defaultdict
from math import comb
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, spark_partition_id

from footfall.llm import queries, sharding
from footfall.llm.sharding import shuffle_into_shards, write_shards
from footfall.scaling import hot_keys
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, with_clashing_columns
from tests.tables import assert_same_rows, load, rows, sample_dir


def assert_exact_shards(sharded_df, num_shards):
    slots_by_shard = defaultdict(list)
    for shard, slot in rows(sharded_df.select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    base_size, remainder = divmod(sum(map(len, slots_by_shard.values())), num_shards)
    assert [sorted(slots_by_shard[n]) for n in range(num_shards)] == [
        list(range(base_size + (n < remainder))) for n in range(num_shards)
    ]


def sample_hypergeometric(spark, num_samples, *params):
    param_columns = (lit(param).cast("bigint") for param in params)
    return np.ravel(
        rows(
            spark.range(num_samples).select(
                sharding.hypergeometric(*param_columns, col("id"))
            )
        )
    )


@pytest.mark.parametrize(
    ("good", "bad", "taken"), [(5, 7, 4), (9, 2, 8), (0, 0, 0), (3, 0, 2)]
)
def test_hypergeometric_matches_pmf_for_small_populations(spark, good, bad, taken):
    observed_counts = Counter(sample_hypergeometric(spark, 20_000, good, bad, taken))

    for k in range(taken + 1):
        probability = comb(good, k) * comb(bad, taken - k) / comb(good + bad, taken)
        assert observed_counts[k] / 20_000 == pytest.approx(
            probability, abs=0.012 if probability else 0
        )


def test_hypergeometric_mean_and_stddev_for_large_population(spark):
    samples = sample_hypergeometric(spark, 400, 10**10, 3 * 10**10, 120_000)

    assert samples.mean() == pytest.approx(30_000, abs=25)
    assert samples.std() == pytest.approx(150, rel=0.12)


def test_communication_matrix_has_exact_marginals_and_hypergeometric_cells(spark):
    partition_sizes_df = spark.range(150).selectExpr(
        "int(id) AS partition", "100 + id % 2 AS count"
    )

    matrix = sorted(
        rows(sharding.communication_matrix(partition_sizes_df, 200, 4, seed=1))
    )

    cells = np.array([quotas for _, quotas in matrix])
    assert cells.sum(axis=1).tolist() == [100, 101] * 75
    assert cells.sum(axis=0).tolist() == [3769, 3769, 3769, 3768]
    assert cells.var() == pytest.approx(100.5 * 0.25 * 0.75, rel=0.2)


def test_shuffle_is_not_biased_by_input_order_or_duplicates(spark):
    input_df = spark.range(0, 12_000, numPartitions=5).select(
        floor(col("id") / 2).alias("n")
    )

    sharded_df = shuffle_into_shards(input_df, 7)

    assert_exact_shards(sharded_df, 7)
    values = np.array(sorted(rows(sharded_df)))
    assert np.abs(np.corrcoef(values.T)[0, 1:]).max() < 0.03
    assert np.mean(values[::2, 1] == values[1::2, 1]) == pytest.approx(1 / 7, abs=0.015)


def test_shuffle_depends_on_seed_but_not_execution_strategy(spark, request, configure):
    input_df = spark.range(0, 500, numPartitions=3)
    seed_1_rows, seed_2_rows = (
        sorted(rows(shuffle_into_shards(input_df, 4, seed))) for seed in (1, 2)
    )

    request.getfixturevalue("as_if_large")
    configure("spark.sql.shuffle.partitions", "9")

    assert (
        sorted(rows(shuffle_into_shards(input_df, 4, seed=1)))
        == seed_1_rows
        != seed_2_rows
    )


def test_sharding_preserves_sample_texts(spark):
    data_dir = sample_dir("sf0.01")
    texts = {doc.doc_id: doc.text.encode() for doc in load(data_dir, "documents")}

    assignments_df = queries.shard_assignments(spark, data_dir)

    assert_exact_shards(assignments_df, 16)
    expected = [
        (doc_id, len(text) + 1, crc32(text), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert_same_rows(assignments_df.drop("shard", "slot"), expected)


@pytest.mark.parametrize("shards", [1, 20])
def test_sharding_preserves_edge_case_rows(spark, shards):
    docs_df = with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))

    sharded_df = shuffle_into_shards(docs_df, shards)

    assert_exact_shards(sharded_df, shards)
    assert_same_rows(
        sharded_df.drop("shard", "slot"), rows(docs_df.drop("shard", "slot"))
    )


def test_rows_are_shuffled_only_once(spark, as_if_large, monkeypatch, capsys):
    monkeypatch.setattr(hot_keys, "BROADCAST_BYTES", 1_000)

    shuffle_into_shards(spark.range(0, 100, numPartitions=11), 3).explain("formatted")

    assert (
        len(
            re.findall(r"\) Exchange\nInput \[\d+\]: \[.*row#", capsys.readouterr().out)
        )
        == 1
    )


def test_partitions_hold_balanced_contiguous_ranges_of_one_shard(spark, as_if_large):
    sharded_df = shuffle_into_shards(spark.range(0, 24_000, numPartitions=11), 3)

    slot_span = F.max("slot") - F.min("slot") + 1
    task_groups = sharded_df.withColumn("task", spark_partition_id()).groupBy(
        "task", "shard"
    )
    task_stats = sorted(rows(task_groups.agg(F.count("*"), slot_span)))

    assert [(task, shard) for task, shard, _, _ in task_stats] == [
        (n, n // 4) for n in range(12)
    ]
    assert all(
        count == span == pytest.approx(2_000, rel=0.1)
        for _, _, count, span in task_stats
    )


def test_empty_input_produces_empty_shards(spark):
    assert shuffle_into_shards(make_documents(spark, []), 3).count() == 0


def test_manifest_describes_shard_files_in_slot_order(spark, tmp_path):
    sharded_df = shuffle_into_shards(spark.range(0, 1_000, numPartitions=5), 2)

    manifest = sorted(rows(write_shards(sharded_df, f"{tmp_path}/out")))

    written_ids = []
    for shard, file_name, first_slot, last_slot, row_count, size_bytes in manifest:
        path = tmp_path / "out" / f"shard={shard}" / file_name
        columns = pq.ParquetFile(path).read().to_pydict()
        assert columns["slot"] == list(range(first_slot, last_slot + 1))
        assert (len(columns["slot"]), path.stat().st_size) == (row_count, size_bytes)
        written_ids += columns["id"]
    assert len(manifest) == 6
    assert written_ids == [
        row_id for *_, row_id in sorted(rows(sharded_df.select("shard", "slot", "id")))
    ]


def test_empty_shards_produce_empty_manifest(spark, tmp_path):
    sharded_df = shuffle_into_shards(make_documents(spark, []), 3)

    assert write_shards(sharded_df, f"{tmp_path}/out").count() == 0
