"""Tests that the containment search matches a brute-force comparison of all pairs."""

import pytest

from footfall.llm import decontamination, queries
from footfall.llm.decontamination import drop_contaminated, find_contamination
from tests.builders import make_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    with_clashing_columns,
    words_of,
)
from tests.tables import assert_same_rows, load, sample_dir

ITEMS_SCHEMA = {"item_id": "bigint", "text": "string"}


def shingles(text):
    normalised = ("".join(filter(str.isalnum, word.lower())) for word in words_of(text))
    words = [word for word in normalised if word]
    return {tuple(words[n : n + 5]) for n in range(len(words) - 4)}


def select_id_pairs(matches_df):
    return matches_df.select("doc_id", "item_id")


def test_sample_matches_brute_force(spark):
    data_dir = sample_dir("sf0.01")
    shingles_by_item = {
        item.item_id: shingles(item.text) for item in load(data_dir, "benchmark")
    }
    shingles_by_doc = {
        doc.doc_id: shingles(doc.text) for doc in load(data_dir, "documents")
    }
    expected = [
        (doc_id, item_id, overlap, len(item_shingles), overlap / len(item_shingles))
        for doc_id, doc_shingles in shingles_by_doc.items()
        for item_id, item_shingles in shingles_by_item.items()
        if 5 * (overlap := len(item_shingles & doc_shingles)) >= 4 * len(item_shingles)
    ]

    assert len(expected) > 10
    assert_same_rows(queries.benchmark_contamination(spark, data_dir), expected)


def test_containment_threshold_is_inclusive(spark):
    item_words = generate_text("item", 24).split()
    docs = [
        (n, f"{generate_text(n)} {' '.join(item_words[:n])} {generate_text(-n)}")
        for n in (19, 20, 24)
    ]

    matches_df = find_contamination(
        make_documents(spark, docs),
        make_dataframe(spark, ITEMS_SCHEMA, [(1, " ".join(item_words))]),
    )

    assert_same_rows(matches_df.select("doc_id", "containment"), [(20, 0.8), (24, 1.0)])


@pytest.mark.parametrize("block_bytes", [2**20, 8_000])
def test_finds_items_of_varying_length_in_long_document(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    items = [(n, f"q{n} {generate_text(('item', n), n - 1)}") for n in range(1, 70)]
    text = " ".join(f"{generate_text(n, 600)} «{item.upper()}»!" for n, item in items)
    docs_df = make_documents(spark, [(1, text), (2, generate_text(2))])

    matches_df = find_contamination(docs_df, make_dataframe(spark, ITEMS_SCHEMA, items))

    assert_same_rows(select_id_pairs(matches_df), [(1, n) for n, _ in items])


@pytest.mark.parametrize("block_bytes", [2**20, 600])
def test_handles_edge_cases_in_documents_and_benchmark(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    items = [
        (1, generate_text(6)),
        (1, generate_text(6)),
        (None, generate_text(8)),
        (2, None),
        (3, "?!"),
        (4, generate_text("7a")),
    ]
    docs_df = with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))
    benchmark_df = with_clashing_columns(make_dataframe(spark, ITEMS_SCHEMA, items))

    matches_df = find_contamination(docs_df, benchmark_df)
    clean_df = drop_contaminated(docs_df, benchmark_df)

    assert_same_rows(
        select_id_pairs(matches_df), [(6, 1), (6, 1), (None, None), (7, 4)]
    )
    assert clean_df.dtypes == docs_df.dtypes
    expected = [
        row[:2]
        for row in EDGE_CASE_ROWS
        if row[1] not in (generate_text(6), generate_text(8), generate_text("7a"))
    ]
    assert_same_rows(clean_df.select("doc_id", "text"), expected)


def test_supports_string_item_ids(spark):
    benchmark_df = make_dataframe(
        spark,
        {"item_id": "string", "text": "string"},
        [("quiz/1", generate_text(1, 9))],
    )

    matches_df = find_contamination(
        make_documents(spark, [(1, generate_text(1)), (2, generate_text(2))]),
        benchmark_df,
    )

    assert_same_rows(select_id_pairs(matches_df), [(1, "quiz/1")])


def test_dropping_many_contaminated_rows_does_not_shuffle(spark, as_if_large, capsys):
    docs_df = make_documents(
        spark,
        [
            (n, f"{generate_text(n)} {generate_text(('item', n % 2), 20)}")
            for n in range(40)
        ],
    )

    clean_df = drop_contaminated(
        docs_df,
        make_dataframe(spark, ITEMS_SCHEMA, [(1, generate_text(("item", 1), 20))]),
    )

    clean_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert_same_rows(clean_df.select("doc_id"), [(n,) for n in range(0, 40, 2)])


def test_empty_inputs_produce_no_matches(spark):
    docs_df = make_documents(spark, [(1, generate_text(1))])
    benchmark_df = make_dataframe(spark, ITEMS_SCHEMA, [(1, generate_text(1))])

    assert find_contamination(docs_df.limit(0), benchmark_df).count() == 0
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 1
