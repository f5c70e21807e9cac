"""Click depth: shortest paths from the home page in the observed navigation graph."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct, when

from footfall.scaling.hot_keys import HotKeys, find_hot_keys, join_lookup
from footfall.scaling.ranking import top_rows_per_group
from footfall.sources.scratch import delete_staged, save_and_measure, stage

# Most sites are fully traversed within this many clicks. Shortcuts only pay off on deeper ones.
_STEPS_WITHOUT_SHORTCUTS = 8
_MAX_SHORTCUT_HOPS = 2**30


def _top_inbound_routes(edges: DataFrame) -> DataFrame:
    """Return each page's two highest-weight inbound edges as one-hop routes with a `rank`.

    `source_rank` selects the inbound route of the source page that does not backtrack, so routes
    can be extended along a chain in both directions.
    """
    inbound = top_rows_per_group(edges, ["target"], [desc("weight"), "source"], 2)
    top_edges = (
        inbound.filter(col("rank") == 1)
        .select("target", "source")
        .toDF("source", "behind")
    )
    source_rank = (
        when(col("behind") == col("target"), 2).otherwise(1).alias("source_rank")
    )
    return join_lookup(inbound, top_edges, ["source"], "left").select(
        "target", "rank", "source", source_rank, lit(1).alias("hops")
    )


def _double_routes(routes: DataFrame) -> DataFrame:
    """Prepend to each route the inbound route of its source page (path doubling)."""
    suffixes = routes.toDF("target", "rank", "via", "via_rank", "hops")
    prefixes = routes.toDF("via", "via_rank", "source", "source_rank", "earlier_hops")
    return (
        join_lookup(
            suffixes.filter(col("hops") < _MAX_SHORTCUT_HOPS),
            prefixes,
            ["via", "via_rank"],
        )
        .withColumn("hops", col("earlier_hops") + col("hops"))
        .select(*routes.columns)
    )


def _compute_shortest_distances(
    pages: DataFrame, edges: DataFrame, home: str, hot_keys: HotKeys
) -> DataFrame:
    """Compute the `depth` of each reachable `page` by relaxing edges until convergence.

    Breadth-first search needs one step per level, and a crawled archive with "next" links can be
    thousands of levels deep. After the first few levels, shortcut edges are therefore added along
    each page's top inbound routes. They double in length while they improve a distance and reset
    otherwise. Every shortcut is a real path, so it speeds up convergence and the result stays exact.
    """
    distances = pages.filter(col("page") == home).withColumns(
        {"depth": lit(0).cast("bigint"), "hops": lit(1)}
    )
    candidate_cols = [
        col("target").alias("page"),
        (col("depth") + col("hops")).alias("depth"),
        "hops",
    ]
    initial_shortcuts = shortcuts = None
    for step in count():
        # `hops` is the length of the route that reduced a page's depth in the last step, or 0.
        sources = distances.select(
            col("page").alias("source"), "depth", col("hops").alias("fresh")
        )
        frontier_edges = join_lookup(
            edges, sources.filter(col("fresh") > 0), ["source"], hot_keys=hot_keys
        )
        candidates = distances.withColumn("hops", lit(0))
        candidates = candidates.union(
            frontier_edges.withColumn("hops", lit(1)).select(*candidate_cols)
        )
        if step == _STEPS_WITHOUT_SHORTCUTS:
            initial_shortcuts = shortcuts = stage(
                _double_routes(_top_inbound_routes(edges))
            )
        if shortcuts is not None:
            candidates = candidates.union(
                join_lookup(shortcuts, sources, ["source"]).select(*candidate_cols)
            )

        shortest = candidates.groupBy("page").agg(
            F.min(struct("depth", "hops")).alias("best")
        )
        previous_distances = distances
        distances, metrics = save_and_measure(
            stage, shortest.select("page", "best.*"), longest=F.max("hops")
        )
        delete_staged(previous_distances)
        if not metrics["longest"]:
            return distances.drop("hops")
        shortcuts = (
            stage(_double_routes(shortcuts))
            if metrics["longest"] > 1
            else initial_shortcuts
        )


def click_depth(links: DataFrame, home: str = "/") -> DataFrame:
    """Return the minimum number of clicks from `home` to each page, or null if it is unreachable.

    `links` is the output of `build_navigation_graph`. `via_page` is the page one level up with the
    most transitions to this page, with ties broken by code point order.
    """
    links = stage(links)
    pages = links.select(col("source").alias("page")).distinct()
    edges = links.filter(col("weight") > 0)
    hot_keys = find_hot_keys(edges, ["source"])
    depths = _compute_shortest_distances(pages, edges, home, hot_keys)
    # No edge skips a level, so a page's shallowest predecessors are exactly one level up.
    parents = (
        join_lookup(
            edges,
            depths.withColumnRenamed("page", "source"),
            ["source"],
            hot_keys=hot_keys,
        )
        .filter(col("target") != home)
        .groupBy(col("target").alias("page"))
        .agg(
            F.min(struct("depth", -col("weight"), "source"))["source"].alias("via_page")
        )
    )
    return (
        pages.join(depths, "page", "left")
        .join(parents, "page", "left")
        .select("page", col("depth").cast("int"), "via_page")
    )
