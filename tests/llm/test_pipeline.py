"""Tests that each corpus pipeline stage processes the previous stage's output."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.builders import make_arrow_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    with_clashing_columns,
)
from tests.tables import collect_objects, rows, sample_dir


@pytest.fixture
def folder(tmp_path):
    benchmark_table = make_arrow_table(
        {"item_id": "bigint", "text": "string"}, [(1, generate_text("item", 20))]
    )
    pq.write_table(benchmark_table, tmp_path / "benchmark.parquet")
    return str(tmp_path)


def test_each_stage_handles_edge_case_rows(spark, folder):
    rows_to_drop = [
        (20, generate_text(20).replace(" ", " | ")),
        (21, generate_text(9, 200_000) + " more"),
        (22, f"{generate_text(22)} {generate_text('item', 20)}"),
    ]
    docs_df = input_df = with_clashing_columns(
        make_documents(spark, [*EDGE_CASE_ROWS, *rows_to_drop])
    )
    ids_by_stage = {}

    for stage_name, run_stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        run_stage(spark, docs_df, folder).write.parquet(f"{folder}/{stage_name}")
        docs_df = spark.read.parquet(f"{folder}/{stage_name}")
        ids_by_stage[stage_name] = Counter(
            doc_id for (doc_id,) in rows(docs_df.select("doc_id"))
        )

    assert ids_by_stage["quality_rules"] == Counter([1, 5, 6, 6, 7, 7, None, 9, 21, 22])
    assert ids_by_stage["near_dedup"] == Counter([1, 5, 6, 7, 7, None, 9, 22])
    assert ids_by_stage["decontamination"] == Counter([1, 5, 6, 7, 7, None, 9])
    assert (
        ids_by_stage["decontamination"]
        <= ids_by_stage["source_mixing"]
        == ids_by_stage["sharding"]
    )
    assert ids_by_stage["source_mixing"][5] == ids_by_stage["source_mixing"][6] == 2


def test_empty_corpus_produces_empty_output(spark, folder):
    make_documents(spark, []).write.parquet(f"{folder}/documents.parquet")

    assert corpus_pipeline.run(spark, folder).count() == 0


def test_sample_is_deduplicated_and_evenly_sharded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    monkeypatch.setattr(
        "sys.argv", ["pipeline", sample_dir("sf0.001"), f"{tmp_path}/shards"]
    )

    corpus_pipeline.main()

    output_rows = collect_objects(spark.read.parquet(f"{tmp_path}/shards"))
    shard_sizes = Counter(row.shard for row in output_rows)
    assert (
        len(shard_sizes) == 16
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assert (
        len({row.text for row in output_rows})
        == len({row.doc_id for row in output_rows})
        > 100
    )
