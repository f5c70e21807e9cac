"""Connected components by randomised contraction, used to detect scanning campaigns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from footfall.functions import http
from footfall.scaling.hot_keys import find_hot_keys, join_lookup
from footfall.sources.scratch import delete_staged, save_and_measure, stage


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return every edge from `source` to `target` together with its reverse."""
    other_columns = [name for name in edges.columns if name not in ("source", "target")]
    reverse = struct(col("target").alias("source"), col("source").alias("target"))
    return edges.select(
        inline(array(struct("source", "target"), reverse)), *other_columns
    )


def relabel_edges(edges: DataFrame, labels: DataFrame, edge_count: int) -> DataFrame:
    """Replace both endpoints of every edge with the `label` of their `node`, salting hot keys.

    Both inputs should be staged so that Spark can broadcast the labels if they are small enough.
    """
    hot_keys = {
        endpoint: find_hot_keys(edges, [endpoint], edge_count)
        for endpoint in ("source", "target")
    }
    for endpoint in hot_keys:
        lookup = labels.select(
            col("node").alias(endpoint), col("label").alias(f"new_{endpoint}")
        )
        edges = join_lookup(edges, lookup, [endpoint], hot_keys=hot_keys[endpoint])
    renames = {"new_source": "source", "new_target": "target"}
    return edges.drop("source", "target").withColumnsRenamed(renames)


def compose_labels(
    labels: DataFrame, next_labels: DataFrame, max_nodes: int
) -> DataFrame:
    """Map each node's `label` through `next_labels`, leaving unmatched labels unchanged.

    Skewed labels are salted. As in `relabel_edges`, both inputs should be staged. The result is
    returned staged.
    """
    lookup = next_labels.select(
        col("node").alias("label"), col("label").alias("onward")
    )
    return stage(
        join_lookup(labels, lookup, ["label"], "left", max_rows=max_nodes)
        .withColumn("label", coalesce("onward", "label"))
        .select(*labels.columns)
    )


def _random_priority(endpoint: str, seed: int) -> Column:
    return struct(
        xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("node")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each `node` that has an edge a `label` identifying its connected component.

    Each iteration rehashes the nodes, labels each with the lowest-hash node in its neighbourhood
    and contracts the graph. On average the graph shrinks by a constant factor regardless of shape,
    so a chain of n nodes takes about log n iterations, and the edge count never grows.
    """
    label_history: list[tuple[DataFrame, int]] = []
    edges, stats = save_and_measure(stage, edges)
    while stats["count"] or not label_history:
        seed = len(label_history)
        min_hash_node = F.min(
            least(_random_priority("source", seed), _random_priority("target", seed))
        )["node"]
        labels = stage(
            add_reverse_edges(edges)
            .groupBy(col("source").alias("node"))
            .agg(min_hash_node.alias("label"))
        )
        label_history.append((labels, 2 * stats["count"]))
        inter_cluster_edges = relabel_edges(edges, labels, stats["count"]).filter(
            col("source") != col("target")
        )
        contracted, stats = save_and_measure(stage, inter_cluster_edges.distinct())
        delete_staged(edges)
        edges = contracted

    components, _ = label_history.pop()
    for labels, max_nodes in reversed(label_history):
        components = compose_labels(labels, components, max_nodes)
    return components


def scanner_groups(
    records: DataFrame, min_probes: int = 5, max_sharers: int = 20
) -> DataFrame:
    """Group scanners into campaigns by the rare 404 paths that they share.

    A scanner is a client that gets 404 for most requests, on at least `min_probes` distinct paths.
    Paths probed by more than `max_sharers` scanners are considered too common to link them.
    """
    not_found_path = when(http.has_status(http.NOT_FOUND), col("path"))
    request_counts = stage(
        records.groupBy("host", not_found_path.alias("probe")).count()
    )
    not_found_count = F.sum(when(col("probe").isNotNull(), col("count")))
    scanners = stage(
        request_counts.groupBy("host")
        .agg(
            count("probe").alias("probes"),
            (2 * not_found_count > F.sum("count")).alias("mostly_fails"),
        )
        .filter(col("mostly_fails") & (col("probes") >= min_probes))
        .drop("mostly_fails")
    )
    probes = join_lookup(
        request_counts.filter(col("probe").isNotNull()), scanners, ["host"], "left_semi"
    )
    # Linking a path's scanners to their minimum host gives the same components as all pairs would.
    rare_probes = (
        probes.groupBy("probe")
        .agg(count("*").alias("sharers"), F.min("host").alias("target"))
        .filter(col("sharers").between(2, max_sharers))
    )
    edges = join_lookup(probes, rare_probes, ["probe"]).select(
        col("host").alias("source"), "target"
    )
    components = connected_components(edges.distinct()).withColumnRenamed(
        "node", "host"
    )

    members = stage(
        scanners.join(components, "host", "left").withColumn(
            "label", coalesce("label", "host")
        )
    )
    groups = members.groupBy("label").agg(
        F.min("host").alias("group_host"), count("*").alias("group_size")
    )
    return join_lookup(members, groups, ["label"]).drop("label")
