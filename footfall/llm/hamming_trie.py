"""Link 64-bit fingerprints within a small Hamming distance using a binary trie self-join.

Trie nodes are traversed in pairs, tracking the Hamming distance between their prefixes. A pair over
the distance limit is pruned with all its descendants. Spark traverses the top of the trie as a table
of node pairs until both nodes of a pair are small; a task then traverses their two subtries.

Fingerprints within distance k differ by at most k // 2 bits in one of their halves. There are
therefore two tries, one starting with each half, and each allows only k // 2 mismatches in its first
half. No link is missed, and each node is compared with a few dozen others instead of thousands.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    when,
)

from footfall.scaling.hot_keys import find_hot_keys_from_counts, join_lookup
from footfall.sources.scratch import save_and_measure, stage

SUBTRIE_KEYS = 65_536
PAIRS_PER_STEP = 131_072
CROWD_LINKS = 1_000
_BITS = 64
_HALF = 32
_LEAST_DEPTH = 4
_LEVELS_PER_JOB = 4
_BITS_PER_TURN = 4
_NODE = ["trie", "node"]


def _swap_halves(key: Column) -> Column:
    return shiftleft(key, _HALF).bitwiseOR(shiftrightunsigned(key, _HALF))


def _key_prefix(key: str, depth: int) -> Column:
    """Return the key's trie node at `depth`: its leading `depth` bits, padded with zeros."""
    return col(key).bitwiseAND(-(1 << (_BITS - depth)) if depth else 0)


def _child_bounds(
    keys: np.ndarray, starts: np.ndarray, stops: np.ndarray, bit: int
) -> tuple:
    """Return the bounds of each node's two children, where a node is a range of sorted keys."""
    return starts, np.searchsorted(keys, (keys[starts] >> bit | 1) << bit), stops


def _find_leaf_pairs(
    left_keys: np.ndarray, right_keys: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse the tries of two sorted arrays, yielding indices of keys within `max_distance`.

    Each node pair is an array column holding both key ranges and their prefix distance. Traversing
    depth-first in batches of limited size bounds memory regardless of the total number of pairs.
    """
    is_self_join = np.array_equal(left_keys, right_keys)
    root_pair = np.vstack([0, len(left_keys), 0, len(right_keys), 0])
    stack = [(0, root_pair)] if len(left_keys) and len(right_keys) else []
    while stack:
        depth, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left = pairs[0, is_leaf_pair]
        right = pairs[2, is_leaf_pair]
        is_match = np.bitwise_count(left_keys[left] ^ right_keys[right]) <= max_distance
        yield left[is_match], right[is_match]
        if is_leaf_pair.all():
            continue

        pairs = pairs[:, ~is_leaf_pair]
        bit = _BITS - 1 - depth
        left = _child_bounds(left_keys, *pairs[:2], bit)
        right = _child_bounds(right_keys, *pairs[2:4], bit)
        distance_limit = max_distance // 2 if depth < _HALF else max_distance
        valid_children = []
        for a, b in product((0, 1), repeat=2):
            child = [*left[a : a + 2], *right[b : b + 2], pairs[4] + (a != b)]
            is_valid = (
                (child[0] < child[1])
                & (child[2] < child[3])
                & (child[4] <= distance_limit)
            )
            valid_indices = np.flatnonzero(
                is_valid & (child[0] <= child[2]) if is_self_join else is_valid
            )
            valid_children.append([row[valid_indices] for row in child])
        children = np.hstack(valid_children)
        for start in range(0, children.shape[1], PAIRS_PER_STEP):
            stack.append((depth + 1, children[:, start : start + PAIRS_PER_STEP]))


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of paired indices in place, using union-find with full path compression."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _cluster_roots(keys: np.ndarray, max_distance: int) -> np.ndarray:
    """Return union-find roots linking adjacent matches; if dense, repeat on bit-rotated keys."""
    roots = np.arange(len(keys))
    for rotation in range(0, _BITS, _BITS_PER_TURN):
        order = np.argsort(keys >> rotation | keys << (_BITS - rotation), kind="stable")
        is_match = np.bitwise_count(keys[order[1:]] ^ keys[order[:-1]]) <= max_distance
        _union_sets(roots, order[1:][is_match], order[:-1][is_match])
        if np.count_nonzero(is_match) < CROWD_LINKS:
            break
    return roots


def _find_spanning_edges(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> list[np.ndarray]:
    """Return the edge sources and targets of a spanning forest over two nodes' matching keys.

    Near-duplicates can have thousands of matches each. Pairs within the largest known connected
    component are redundant, so that part of the join is pruned too.
    """
    is_self_join = left.min() == right.min()
    keys = np.sort(left if is_self_join else np.concatenate([left, right]))
    roots = _cluster_roots(keys, max_distance)
    in_largest = roots == np.bincount(roots).argmax()
    in_lower = keys <= min(left.max(), right.max())
    in_upper = keys >= max(left.min(), right.min())
    join_masks = [
        (in_lower & ~in_largest, in_upper & ~in_largest),
        (in_lower & ~in_largest, in_upper & in_largest),
    ]
    if not is_self_join:
        join_masks.append((in_lower & in_largest, in_upper & ~in_largest))
    for left_indices, right_indices in (
        map(np.flatnonzero, masks) for masks in join_masks
    ):
        for left_hits, right_hits in _find_leaf_pairs(
            keys[left_indices], keys[right_indices], max_distance
        ):
            _union_sets(roots, left_indices[left_hits], right_indices[right_hits])
    has_parent = roots != np.arange(len(keys))
    return [keys[has_parent], keys[roots[has_parent]]]


def _join_subtries(pairs: DataFrame, keys: DataFrame, max_distance: int) -> DataFrame:
    """Find spanning edges for each pair of small nodes by traversing their subtries in a task."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for trie, *sides in zip(*batch.columns):
                node_keys = (side.values.to_numpy().view(np.uint64) for side in sides)
                endpoints = [
                    end.view(np.int64)
                    for end in _find_spanning_edges(*node_keys, max_distance)
                ]
                trie_ids = pa.repeat(trie, len(endpoints[0]))
                yield pa.record_batch(
                    [trie_ids, *endpoints], ["trie", "source", "target"]
                )

    def restore_fingerprint(name: str) -> Column:
        return (
            when(col("trie") == 0, col(name))
            .otherwise(_swap_halves(col(name)))
            .alias(name)
        )

    subtries = keys.groupBy(*_NODE).agg(collect_list("key"))
    for side in ("left", "right"):
        pairs = pairs.join(subtries.toDF("trie", side, f"{side}_keys"), ["trie", side])
    return (
        pairs.select("trie", "left_keys", "right_keys")
        .mapInArrow(find_edges, "trie int, source bigint, target bigint")
        .select(restore_fingerprint("source"), restore_fingerprint("target"))
    )


def _expand_node_pairs(
    pairs: DataFrame, nodes: DataFrame, parent_depth: int, depth: int, max_distance: int
) -> DataFrame:
    """Expand pairs at `parent_depth` into pairs of descendant `nodes` within the distance limit."""
    flip_masks = [
        sum(1 << bit for bit in bits)
        for num_flips in range(
            (max_distance // 2 if depth <= _HALF else max_distance) + 1
        )
        for bits in combinations(range(depth - parent_depth), num_flips)
    ]
    flip_mask = shiftleft(col("flip").cast("bigint"), _BITS - depth)
    diff_bits = col("left").bitwiseXOR(col("right")).bitwiseOR(flip_mask)
    right_node = col("node").bitwiseXOR(diff_bits)
    return (
        pairs.select("trie", "left", "right")
        .join(
            nodes.withColumn("left", _key_prefix("node", parent_depth)),
            ["trie", "left"],
        )
        .withColumn("flip", explode(lit(flip_masks)))
        .filter(bit_count(diff_bits) <= max_distance)
        .filter(bit_count(shiftrightunsigned(diff_bits, _HALF)) <= max_distance // 2)
        .filter(col("node") <= right_node)
        .select("trie", "node", right_node, "count")
        .toDF("trie", "left", "right", "left_count")
        .join(nodes.toDF("trie", "right", "right_count"), ["trie", "right"])
    )


def find_spanning_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges from `source` to `target` among the distinct, staged `fingerprint` values.

    The edges connect exactly the fingerprints reachable in steps of at most `max_distance` bits,
    without enumerating all matching pairs. No task holds more than 2 * `SUBTRIE_KEYS` keys at once:
    when near-duplicates make a node too large, Spark splits it further before tasks traverse it.
    """
    fingerprint = col("fingerprint")
    keys = fingerprints.select(
        posexplode(array(fingerprint, _swap_halves(fingerprint)))
    )
    keys = keys.toDF("trie", "key")
    roots = fingerprints.sparkSession.range(2, numPartitions=1)
    pairs = roots.selectExpr("int(id) AS trie", "0L AS left", "0L AS right")
    is_oversized = greatest("left_count", "right_count") > SUBTRIE_KEYS

    # At this depth uniformly distributed keys fill at most half a subtrie, so one job usually suffices.
    num_subtries = max(2**_LEAST_DEPTH, 2 * fingerprints.count() / SUBTRIE_KEYS)
    parent_depth = 0
    depth = math.ceil(math.log2(num_subtries))
    edges = []
    while True:
        keys = keys.withColumn("node", _key_prefix("key", depth))
        nodes, metrics = save_and_measure(
            stage,
            keys.groupBy(*_NODE).count(),
            crowded=count_if(col("count") > SUBTRIE_KEYS),
        )
        pairs = _expand_node_pairs(pairs, nodes, parent_depth, depth, max_distance)
        if not metrics["crowded"]:
            return reduce(
                DataFrame.union, edges, _join_subtries(pairs, keys, max_distance)
            )

        pairs = stage(pairs)
        hot_keys = find_hot_keys_from_counts(nodes, _NODE)
        small_nodes = nodes.filter(col("count") <= SUBTRIE_KEYS)
        small_node_keys = join_lookup(
            keys, small_nodes, _NODE, "left_semi", hot_keys=hot_keys
        )
        edges.append(
            _join_subtries(pairs.filter(~is_oversized), small_node_keys, max_distance)
        )

        pairs = pairs.filter(is_oversized)
        pending_nodes = pairs.select(
            "trie", explode(array("left", "right")).alias("node")
        ).distinct()
        keys = stage(
            join_lookup(keys, pending_nodes, _NODE, "left_semi", hot_keys=hot_keys)
        )
        parent_depth = depth
        depth = min(_BITS, depth + _LEVELS_PER_JOB)
