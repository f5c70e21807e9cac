"""Tests that source mixing meets its targets to within one document and samples without bias."""

import math
import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from footfall.llm import mixing, queries
from tests.builders import make_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    with_clashing_columns,
    words_of,
)
from tests.tables import assert_same_rows, load, collect_objects, rows, sample_dir

WEIGHTS_SCHEMA = {"source": "string", "weight": "int"}


def compute_redistributed_targets(sizes, weights, budget, max_epochs):
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        remaining_budget = budget * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if targets[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_on_target(plan_rows, source_by_doc):
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[source_by_doc[row.doc_id]].append(row)
    for source_rows in rows_by_source.values():
        target = source_rows[0].target
        epochs = source_rows[0].target / source_rows[0].source_size
        assert abs(sum(row.taken for row in source_rows) - target) < max(
            row.size for row in source_rows
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(epochs),
            math.ceil(epochs),
        }


def test_sample_meets_redistributed_targets(spark):
    data_dir = sample_dir("sf0.01")
    docs = load(data_dir, "documents")
    sizes = Counter()
    for doc in docs:
        sizes[doc.source] += len(words_of(doc.text))
    targets = compute_redistributed_targets(
        sizes, dict(zip(sorted(sizes), cycle([5, 2, 1]))), 1.5, 2.0
    )

    report_df = queries.source_mix(spark, data_dir)

    expected = [
        (d.doc_id, len(words_of(d.text)), sizes[d.source], targets[d.source])
        for d in docs
    ]
    assert_same_rows(
        report_df.select("doc_id", "size", "source_size", "target"), expected
    )
    assert_on_target(
        collect_objects(report_df), {doc.doc_id: doc.source for doc in docs}
    )


def test_deep_tree_meets_targets_regardless_of_partitioning(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(mixing, "FAN_IN", 6)
    rng = random.Random(0)
    source_by_doc = {
        n: rng.choice(["hot"] * 20 + list("abcdefghijklmnopqrst")) for n in range(900)
    }
    docs_df = make_documents(
        spark,
        [(n, "w " * rng.randint(1, 9), "en", s) for n, s in source_by_doc.items()],
    )
    weights_df = mixing.cyclic_weights(docs_df, [5, 2, 1])

    plan_df = mixing.plan_mix(docs_df, weights_df, 1.3, 2)

    assert_on_target(collect_objects(plan_df), source_by_doc)
    assert_same_rows(
        mixing.plan_mix(docs_df.repartition(3), weights_df, 1.3, 2), rows(plan_df)
    )


def test_sampling_rate_is_independent_of_document_length(spark):
    docs_df = make_documents(
        spark, [(n, "w " * (0, 1, 30)[n % 3]) for n in range(9_000)]
    )

    plan_df = mixing.plan_mix(
        docs_df, make_dataframe(spark, WEIGHTS_SCHEMA, [("web", 1)]), budget=0.3
    )

    sampling_rates = dict(rows(plan_df.groupBy("size").avg("copies")))
    assert sampling_rates == pytest.approx({0: 0.3, 1: 0.3, 30: 0.3}, abs=0.03)


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["", "Z", "a", "\uffff", "\U0001f600", None]
    docs_df = make_documents(
        spark, [(1, "w", "en", source) for source in reversed(sources)]
    )
    weights = [5.0, 2.0, 1.0, 7.0]

    assert_same_rows(
        mixing.cyclic_weights(docs_df, weights), zip(sources, cycle(weights))
    )


def test_edge_case_rows_are_upsampled_unchanged_or_dropped(spark):
    docs_df = with_clashing_columns(
        make_documents(spark, [*EDGE_CASE_ROWS, (20, None, "en", "blank")])
    )
    weights = [
        ("web", 1),
        ("web", None),
        (None, 3),
        ("books", 2),
        ("blank", 9),
        ("absent", 1),
    ]

    mixed_df = mixing.mix_sources(
        docs_df, make_dataframe(spark, WEIGHTS_SCHEMA, weights), budget=9, max_epochs=2
    )

    assert mixed_df.dtypes == docs_df.dtypes
    assert_same_rows(
        mixed_df.select("doc_id", "text", "lang", "source"), 2 * EDGE_CASE_ROWS[:-1]
    )


def test_report_totals_include_duplicate_rows(spark, tmp_path):
    input_rows = [(1, "a b c"), (1, "a b c"), (2, "d e"), (None, None), (None, None)]
    make_documents(spark, input_rows).write.parquet(f"{tmp_path}/documents.parquet")

    report_rows = collect_objects(queries.source_mix(spark, str(tmp_path)))

    assert Counter(row.doc_id for row in report_rows) == Counter(
        doc_id for doc_id, _ in input_rows
    )
    assert {row.source_size for row in report_rows} == {
        sum(row.size for row in report_rows)
    }


def test_empty_input_produces_empty_mix(spark):
    docs_df = make_documents(spark, [])

    assert mixing.plan_mix(docs_df, mixing.cyclic_weights(docs_df, [1])).count() == 0
