"""Tests that array-based tokenisation matches plain Python splitting."""

import numpy as np
import pyarrow as pa

from footfall.llm import words
from footfall.llm.words import Words, count_words, map_text_batches
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, words_of
from tests.tables import rows

TEXTS = ["", " a  b\t", "\n", "a\u00a0b \x1c c\x85d", "a b", "Don't, STOP -- É!"]


def test_splits_only_on_ascii_whitespace():
    tokens = Words.of(pa.array(["skipped", *TEXTS])[1:])

    assert [tokens.of_text(n) for n in range(len(TEXTS))] == list(map(words_of, TEXTS))


def test_normalisation_lowercases_and_strips_punctuation():
    assert Words.of(pa.array(TEXTS)).normalised().of_text(5) == ["dont", "stop", "é"]


def test_ngram_hashes_are_consistent_across_batches():
    hashes = Words.of(pa.array(["a b c", "b a a b"])).gram_hashes(2)

    assert hashes[0] == hashes[5] == Words.of(pa.array(["a\nb"])).gram_hashes(2)[0]
    assert hashes[0] != hashes[3]


def test_phrases_join_words_with_single_space():
    phrases = Words.of(pa.array([" é\n b  c"])).phrases(
        np.array([0, 2]), np.array([3, 3])
    )

    assert list(phrases) == ["é b c".encode(), b"c"]


def test_native_and_chunked_word_counts_match(spark, monkeypatch):
    monkeypatch.setattr(words, "CHUNK_BYTES", 100)
    chunked_count = map_text_batches(
        lambda texts: pa.array(Words.of(texts).counts()), pa.int32(), "text"
    )

    result_df = (
        make_documents(spark, EDGE_CASE_ROWS)
        .coalesce(1)
        .select(count_words("text"), chunked_count)
    )

    assert rows(result_df) == [(len(words_of(row[1])),) * 2 for row in EDGE_CASE_ROWS]
