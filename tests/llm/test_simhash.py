"""Tests that SimHash near-duplicate groups match a brute-force comparison of all pairs."""

import random
import string
from collections import Counter

import pytest
import xxhash

from footfall.llm import hamming_trie, queries, simhash
from tests.builders import make_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    with_clashing_columns,
    words_of,
)
from tests.tables import assert_same_rows, load, rows, sample_dir

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_simhash(text):
    words = words_of((text or "").translate(ASCII_LOWERCASE_TABLE))
    shingle_starts = range(max(len(words) - 2, min(len(words), 1)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + 3]).encode(), 42)
        for n in shingle_starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0"
        + "".join("01"[2 * column.count("1") > len(hashes)] for column in bit_columns),
        2,
    )


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def all_pairs_components(fingerprints, max_distance):
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return connected_components(fingerprints, edges)


def generate_clustered_fingerprints():
    """Generate fingerprints by repeatedly flipping a few bits of random and boundary values."""
    rng, fingerprints = random.Random(0), set()
    for value in [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(25))]:
        for _ in range(rng.choice([1, 4, 40])):
            fingerprints.add(value - 2**64 if value >= 2**63 else value)
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
    return fingerprints


@pytest.mark.parametrize(
    ("distance", "subtrie_keys"), [(0, 999), (3, 999), (4, 999), (3, 12)]
)
def test_trie_matches_brute_force(
    spark, monkeypatch, as_if_large, distance, subtrie_keys
):
    monkeypatch.setattr(hamming_trie, "SUBTRIE_KEYS", subtrie_keys)
    monkeypatch.setattr(hamming_trie, "PAIRS_PER_STEP", 16)
    fingerprints = generate_clustered_fingerprints()
    fingerprints_df = make_dataframe(
        spark, {"fingerprint": "bigint"}, [(value,) for value in fingerprints]
    )

    edges = rows(hamming_trie.find_spanning_links(fingerprints_df, distance))

    assert connected_components(fingerprints, edges) == all_pairs_components(
        fingerprints, distance
    )


def test_dense_cluster_produces_linear_edge_count(spark):
    fingerprints_df = spark.range(4096).toDF("fingerprint")

    assert hamming_trie.find_spanning_links(fingerprints_df, 3).count() == 2 * 4095


def test_outliers_are_not_merged_into_dense_cluster(spark, monkeypatch):
    monkeypatch.setattr(hamming_trie, "SUBTRIE_KEYS", 500)
    monkeypatch.setattr(hamming_trie, "CROWD_LINKS", 5)
    rng = random.Random(0)
    flip_probabilities = rng.sample([0.4] * 8 + [0.1] * 16 + [0.01] * 40, 64)
    flipped_bits = (
        [bit for bit in range(64) if rng.random() < flip_probabilities[bit]]
        for _ in range(900)
    )
    fingerprints = {sum(1 << bit for bit in bits) - 2**63 for bits in flipped_bits}
    fingerprints_df = make_dataframe(
        spark, {"fingerprint": "bigint"}, [(value,) for value in fingerprints]
    )

    edges = rows(hamming_trie.find_spanning_links(fingerprints_df, 3))

    assert connected_components(fingerprints, edges) == all_pairs_components(
        fingerprints, 3
    )


def test_sample_matches_brute_force(spark):
    data_dir = sample_dir("sf0.01")
    fingerprints = {
        doc.doc_id: reference_simhash(doc.text) for doc in load(data_dir, "documents")
    }
    groups = all_pairs_components(set(fingerprints.values()), 3)
    min_doc_ids = {
        value: doc_id for doc_id, value in sorted(fingerprints.items(), reverse=True)
    }
    group_ids = {
        value: min(map(min_doc_ids.get, group)) for value, group in groups.items()
    }
    expected = [
        (doc_id, f"{value:016x}", group_ids[value])
        for doc_id, value in fingerprints.items()
    ]

    assert_same_rows(queries.near_duplicate_groups(spark, data_dir), expected)


def test_assigns_group_to_every_edge_case_row(spark, as_if_large):
    duplicate_rows = [(100 + n, generate_text(1).upper()) for n in range(30)]
    short_rows = [(20, "One"), (21, "one two"), (None, " one\ntwo ")]
    input_rows = [*EDGE_CASE_ROWS, *duplicate_rows, *short_rows]
    expected_group_ids = [
        1,
        2,
        2,
        2,
        5,
        6,
        6,
        7,
        7,
        None,
        2,
        9,
        -10,
        11,
        *[1] * 30,
        20,
        21,
        21,
    ]

    groups_df = simhash.near_duplicate_groups(
        with_clashing_columns(make_documents(spark, input_rows))
    )

    assert Counter(
        (row[0], row[1] % 2**64, row[2]) for row in rows(groups_df)
    ) == Counter(
        (row[0], reference_simhash(row[1]), group_id)
        for row, group_id in zip(input_rows, expected_group_ids)
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    docs_df = with_clashing_columns(
        make_documents(spark, [*EDGE_CASE_ROWS, (0, generate_text(5) + "\n")])
    )

    deduplicated_df = simhash.drop_near_duplicates(docs_df)

    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(n,) for n in (0, 1, 2, 6, 7, 7, None, 9, -10, 11)],
    )


def test_empty_input_produces_no_groups(spark):
    assert simhash.near_duplicate_groups(make_documents(spark, [])).count() == 0
