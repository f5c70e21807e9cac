"""Detect communities of pages that are browsed together, using a parallel Louvain method.

In a *sweep*, nodes move simultaneously to the neighbouring community with the highest modularity
gain. A *level* consists of a few sweeps, after which communities are contracted to nodes. Once
merging converges, refinement sweeps over the original graph correct early assignments.

Nodes have numeric IDs, and each level's edges stay on the executors for all of its sweeps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, getbit, lit, pmod, struct, when, xxhash64

from footfall.graph.components import add_reverse_edges, compose_labels, relabel_edges
from footfall.graph.numbering import index_pages
from footfall.scaling.hot_keys import (
    HotKeys,
    find_hot_keys,
    join_lookup,
    repeated_lookups,
)
from footfall.sources.scratch import save_and_measure, stage

_SWEEPS_PER_LEVEL = 3
_ONE_RESTS_IN = 5


@dataclass(frozen=True)
class _SweepResult:
    """The node assignments after a sweep (`moved`), and two metrics of the assignments before it.

    `headroom` is an upper bound on the `modularity` gain from merging any communities.
    """

    moved: DataFrame
    modularity: float
    headroom: float


@dataclass(frozen=True)
class _Graph:
    """A staged, symmetric, weighted graph; `total` is the sum of all degrees.

    `singletons` assigns each `node` to its own community, with its `degree` and `rests` skip mask.
    """

    level: int
    edges: DataFrame
    edge_count: int
    total: int
    hubs: HotKeys
    singletons: DataFrame
    join_targets: Callable[[DataFrame], DataFrame]

    @classmethod
    @contextmanager
    def of(cls, edges: DataFrame, pages: DataFrame, level: int = 0) -> Iterator[_Graph]:
        merged_edges = edges.groupBy("source", "target").agg(
            F.sum("weight").alias("weight")
        )
        staged, stats = save_and_measure(stage, merged_edges, total=F.sum("weight"))
        hubs = find_hot_keys(staged, ["target"], max_rows=stats["count"])
        degrees = staged.groupBy(col("source").alias("node")).agg(
            F.sum("weight").alias("degree")
        )
        initial_columns = {"rests": _skip_mask(level), "label": col("node")}
        nodes = stage(
            degrees.join(pages, "node").withColumns(initial_columns).drop("page")
        )
        # A zero-weight self-loop makes each node's current community one of its candidates.
        with_self_loops = staged.union(nodes.select("node", "node", lit(0)))
        with repeated_lookups(
            with_self_loops, ["target"], hubs, stats["count"]
        ) as join_targets:
            yield cls(
                level,
                staged,
                stats["count"],
                stats["total"] or 0,
                hubs,
                nodes,
                join_targets,
            )

    def sweep(self, nodes: DataFrame, can_move: Column) -> _SweepResult:
        """Move each node to the best neighbouring community (`option`) allowed by `can_move`."""
        volumes = nodes.groupBy("label").agg(F.sum("degree").alias("volume"))
        assignments = join_lookup(
            nodes, volumes, ["label"], max_rows=self.edge_count
        ).select("node", "degree", "rests", struct("volume", "label").alias("home"))
        candidates = assignments.select("node", "home").toDF("target", "option")
        non_loop_weight = when(col("source") != col("target"), col("weight")).otherwise(
            0
        )
        candidate_weights = (
            self.join_targets(candidates)
            .groupBy(col("source").alias("node"), "option")
            .agg(
                F.sum(non_loop_weight).alias("tie"),
                F.sum("weight").alias("tie_with_loop"),
            )
        )

        degree = col("degree")
        volume = col("option.volume")
        is_current = col("option") == col("home")
        degree_share = degree / self.total
        gain = col("tie") - degree_share * when(is_current, volume - degree).otherwise(
            volume
        )
        best_move = F.max(
            when(is_current | can_move, struct(gain, is_current, "option.label"))
        )
        # Nodes are evenly distributed; a shuffle hash join avoids sorting the candidate weights.
        updated_nodes = (
            join_lookup(
                candidate_weights,
                assignments.hint("shuffle_hash"),
                ["node"],
                hot_keys=self.hubs,
            )
            .groupBy("node", "degree", "rests")
            .agg(
                best_move["label"].alias("label"),
                F.sum(
                    when(is_current, col("tie_with_loop") - degree_share * volume)
                ).alias("won"),
                F.sum(when(~is_current & (gain > 0), gain).otherwise(0)).alias("open"),
            )
        )
        staged, stats = save_and_measure(
            stage, updated_nodes, won=F.sum("won"), open=F.sum("open")
        )
        modularity = stats["won"] / self.total
        headroom = stats["open"] / self.total
        return _SweepResult(staged.drop("won", "open"), modularity, headroom)


def _skip_mask(level: int) -> Column:
    """Hash `page` into a bitmask with one bit per sweep of a level, set if the node skips it."""
    hashes = (
        xxhash64(lit(f"{level}.{sweep}"), "page") for sweep in range(_SWEEPS_PER_LEVEL)
    )
    bits = ((pmod(page_hash, _ONE_RESTS_IN) == 0).cast("int") for page_hash in hashes)
    return sum(bit * 2**sweep for sweep, bit in enumerate(bits))


def _merge_move(sweep_index: int) -> Column:
    """Build the move predicate that lets communities merge despite simultaneous node updates.

    Moving only to a higher-volume community prevents neighbours from swapping labels, and skipping
    some nodes prevents labels from merely shifting along a chain.
    """
    is_active = getbit("rests", lit(sweep_index)) == 0
    return is_active & (col("option") > col("home"))


def _agglomerate(graph: _Graph, pages: DataFrame, min_gain: float) -> DataFrame:
    """Assign community labels, merging level by level until potential gain is below `min_gain`."""
    nodes = graph.singletons
    for sweep_index in range(_SWEEPS_PER_LEVEL):
        result = graph.sweep(nodes, _merge_move(sweep_index))
        if sweep_index == 0 and result.headroom < min_gain:
            return nodes
        nodes = result.moved
    community_edges = relabel_edges(graph.edges, nodes, graph.edge_count)
    with _Graph.of(community_edges, pages, graph.level + 1) as contracted:
        return compose_labels(
            nodes, _agglomerate(contracted, pages, min_gain), graph.edge_count
        )


def _refine_communities(graph: _Graph, nodes: DataFrame, min_gain: float) -> DataFrame:
    """Run unrestricted sweeps until modularity converges, and return the best assignments found."""
    best_nodes, best_modularity = nodes, float("-inf")
    while True:
        result = graph.sweep(nodes, lit(True))
        if result.modularity - best_modularity < min_gain:
            return nodes if result.modularity > best_modularity else best_nodes
        best_nodes = nodes
        best_modularity = result.modularity
        nodes = result.moved


def detect_page_communities(links: DataFrame, min_gain: float = 0.02) -> DataFrame:
    """Return each linked `page` with its `weight` and `community`, named after its minimum page.

    `links` comes from `build_navigation_graph` and is treated as undirected. Iteration stops when
    modularity improves by less than `min_gain`.
    """
    if min_gain <= 0:
        raise ValueError(f"min_gain must be positive, got {min_gain}")
    pages, indexed_edges, _ = index_pages(links.filter(col("weight") > 0))
    with _Graph.of(add_reverse_edges(indexed_edges), pages) as graph:
        if graph.total:
            nodes = _refine_communities(
                graph, _agglomerate(graph, pages, min_gain), min_gain
            )
        else:
            nodes = graph.singletons
    members = stage(nodes.join(pages, "node").select("page", "degree", "label"))
    community_names = members.groupBy("label").agg(F.min("page").alias("community"))
    return join_lookup(
        members, community_names, ["label"], max_rows=graph.edge_count
    ).select("page", col("degree").alias("weight"), "community")
