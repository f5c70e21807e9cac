"""PageRank over the navigation graph, with a guaranteed relative error bound.

Up to scale, the scores solve `x = 1 + damping * P'x`. If one iteration changes no score by more
than d, every score has a relative error of at most d, regardless of the starting values. The loop
uses this bound as its convergence criterion rather than running a fixed number of iterations.

Pages use integer IDs and the links stay on the executors, so an iteration shuffles only scores.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, try_divide, when

from footfall.graph.numbering import index_pages
from footfall.scaling.hot_keys import (
    HotKeys,
    find_hot_keys,
    join_lookup,
    repeated_lookups,
)
from footfall.sources.scratch import checkpoint, save_and_measure, stage

_ITERATIONS_PER_CHECKPOINT = 4


def _build_transitions(links: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Compute transition probabilities, adding zero-probability self-loops to retain every page."""
    out_weights = links.groupBy("source").agg(F.sum("weight").alias("leaving"))
    edges = join_lookup(
        links.filter(col("weight") > 0), out_weights, ["source"], hot_keys=hot_keys
    )
    probability = (col("weight") / col("leaving")).alias("chance")
    self_loops = out_weights.select("source", "source", lit(0.0), col("leaving") > 0)
    return edges.select(
        "source", "target", probability, lit(False).alias("leads_on")
    ).union(self_loops)


def _iteration_aggregates(damping: float) -> list[Column]:
    """Return aggregates over a page's inbound links: its new `score` and last two score deltas."""
    is_self_loop = col("source") == col("target")
    score = 1 + damping * F.sum(col("chance") * col("score"))
    return [
        score.alias("score"),
        (score - F.max(when(is_self_loop, col("score")))).alias("change"),
        F.max(when(is_self_loop, col("change"))).alias("change_before"),
        F.max("leads_on").alias("leads_on"),
    ]


def _convergence_metrics(damping: float) -> dict[str, Column]:
    """Return the global aggregates used by the convergence check and `_extrapolate_scores`."""
    delta = col("change")
    delta_decrease = col("change_before") - col("change")
    teleport_prob = when(col("leads_on"), 1 - damping).otherwise(1)
    return {
        "total": F.sum("score"),
        "largest_change": F.max(F.abs(delta)),
        "changes_to_come": try_divide(
            F.sum(delta * delta_decrease), F.sum(delta_decrease * delta_decrease)
        ),
        "jumping": F.sum(teleport_prob * col("score")),
        "jumping_change": F.sum(teleport_prob * delta),
    }


def _extrapolate_scores(metrics: dict[str, float], damping: float) -> Column:
    """Extrapolate the scores towards their limit, which saves about a third of the iterations.

    Adds the remaining deltas, assuming they keep decaying at the current rate, then rescales the
    scores so that outgoing and incoming teleport mass are equal, as they must be at convergence.
    """
    factor = min(max(metrics["changes_to_come"] or 0, -0.5), damping / (1 - damping))
    scale = metrics["count"] / (metrics["jumping"] + factor * metrics["jumping_change"])
    return (col("score") + factor * col("change")) * scale


def _iterate_until_converged(
    scores: DataFrame,
    join_links: Callable[[DataFrame], DataFrame],
    damping: float,
    tolerance: float,
) -> tuple[DataFrame, dict[str, float]]:
    """Iterate until all scores meet the relative `tolerance`; `join_links` joins scores to links."""
    aggregates = _iteration_aggregates(damping)
    metric_exprs = _convergence_metrics(damping)
    best_residual = math.inf
    while True:
        for _ in range(_ITERATIONS_PER_CHECKPOINT):
            contributions = join_links(scores.select("source", "score", "change"))
            scores = contributions.groupBy(col("target").alias("source")).agg(
                *aggregates
            )
        scores, metrics = save_and_measure(checkpoint, scores, **metric_exprs)

        if not metrics["count"] or metrics["largest_change"] <= tolerance:
            return scores, metrics
        # Plain iteration always converges, so only extrapolate while the residual clearly drops.
        if metrics["largest_change"] < damping * best_residual:
            best_residual = metrics["largest_change"]
            scores = scores.withColumn("score", _extrapolate_scores(metrics, damping))


def page_rank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute the PageRank `score` of each `page`, within a relative `tolerance` of its true value.

    `links` is the output of `build_navigation_graph`. With probability `damping`, the random surfer
    follows a link chosen in proportion to its weight. Otherwise, and always from a dangling node,
    it teleports to a random page. Scores sum to 1.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("damping must lie in [0, 1) and tolerance must be positive")
    pages, links, link_count = index_pages(links)
    hot_keys = find_hot_keys(links, ["source"], max_rows=link_count)
    transitions = stage(_build_transitions(links, hot_keys))

    initial_values = {"score": lit(1 / (1 - damping)), "change": lit(0.0)}
    scores = transitions.filter(col("source") == col("target")).withColumns(
        initial_values
    )
    with repeated_lookups(transitions, ["source"], hot_keys, link_count) as join_links:
        # Normalising can double the relative error, hence the factor of a little over two.
        scores, metrics = _iterate_until_converged(
            scores, join_links, damping, tolerance / (2 + tolerance)
        )

    normalised_score = col("score") / lit(metrics["total"]).cast("double")
    min_score = lit((1 - damping) / max(metrics["count"], 1))
    page_scores = scores.join(pages.withColumnRenamed("node", "source"), "source")
    return page_scores.select(
        "page", greatest(normalised_score, min_score).alias("score")
    )
