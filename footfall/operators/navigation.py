"""Clickstream analysis: page transitions, entry and exit pages, funnels and frequent page sets.

A *view* is a successful GET of a page. A host's views, ordered by `ts` and then `record_id`, form
one *visit* (session) until more than 30 minutes of inactivity. A *transition* is a pair of
consecutive views of different pages in the same visit. A proxy's visit can last for weeks, so no
step collects all rows of a host or visit.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    unix_seconds,
    when,
)

from footfall import schemas
from footfall.errors import require_positive
from footfall.functions import http, urls
from footfall.operators.sessions import (
    SESSION_GAP,
    aggregate_activity_spans,
    assign_session_numbers,
    span_number,
)
from footfall.scaling.hot_keys import join_lookup, get_shuffle_partitions
from footfall.scaling.ordering import IS_CUT, LENT, SLICE, RangeSlices
from footfall.sources.scratch import checkpoint, save_and_measure, stage

DOWNLOAD_FUNNEL = (
    "/",
    "/software/",
    "/software/download.html",
    "/software/thanks.html",
)
PAGE_SETS_SCHEMA = {
    "pages": "string",
    "page_count": "int",
    "visits": "bigint",
    "support": "double",
}


def extract_page_views(records: DataFrame) -> DataFrame:
    """Return page views as `host`, `ts`, `record_id` and `page` (the path without its query)."""
    return (
        records.filter(http.is_get() & http.has_status(http.OK, http.NOT_MODIFIED))
        .select("host", "ts", "record_id", urls.strip_query("path").alias("page"))
        .filter(urls.is_page(col("page")))
    )


def build_view_sequence(records: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Return each view with the host's `next_page`, `next_ts` and `next_record_id`.

    `dwell` is the number of seconds until the next view, or null for the last view of a visit.
    """
    views = extract_page_views(records)
    slices = RangeSlices.of(views, ["host"], ["ts", "record_id"])
    seconds_to_next = unix_seconds("next_ts") - unix_seconds("ts")
    sequence = slices.with_next(views, "page", "ts", "record_id")
    return sequence.withColumn(
        "dwell", when(seconds_to_next <= gap, seconds_to_next)
    ).drop(SLICE)


def _is_transition() -> Column:
    return col("dwell").isNotNull() & (col("page") != col("next_page"))


def extract_page_transitions(records: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Return transitions: `host`, `from_page`, `to_page` and the target's `ts` and `record_id`."""
    return (
        build_view_sequence(records, gap)
        .filter(_is_transition())
        .select("host", "page", "next_page", "next_ts", "next_record_id")
        .toDF("host", "from_page", "to_page", "ts", "record_id")
    )


def build_navigation_graph(records: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Build the navigation edge list: `source`, `target` and `weight` (the transition count).

    A page with any view that does not start a transition also gets a self-loop of weight 0. Every
    viewed page therefore appears as a source, so one table holds both the vertices and the edges.
    """
    target = when(_is_transition(), col("next_page")).otherwise(col("page"))
    return (
        build_view_sequence(records, gap)
        .groupBy(col("page").alias("source"), target.alias("target"))
        .agg(count_if(_is_transition()).alias("weight"))
    )


def page_transitions(records: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Compute the transition count, distinct hosts and transition probability per page pair."""
    transitions = stage(
        extract_page_transitions(records, gap)
        .groupBy("from_page", "to_page")
        .agg(count("*").alias("moves"), http.distinct_host_count())
    )
    outgoing_totals = transitions.groupBy("from_page").agg(
        F.sum("moves").alias("leaving")
    )
    return join_lookup(transitions, outgoing_totals, ["from_page"]).select(
        *transitions.columns, (col("moves") / col("leaving")).alias("probability")
    )


def entry_exit_pages(records: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Compute views, entries, exits, bounces and mean dwell time per page."""
    views = extract_page_views(records)
    slices = RangeSlices.of(views, ["host"], ["ts", "record_id"])
    second = unix_seconds("ts")
    is_boundary = col(IS_CUT)
    is_original = ~col(LENT)
    seconds_since_prev = second - lag(second).over(slices.window)
    seconds_to_next = lead(second).over(slices.window) - second
    is_entry = coalesce(seconds_since_prev > gap, lit(True)) & ~(
        is_boundary & is_original
    )
    is_exit = col("dwell").isNull() & is_original
    # Each of a boundary row's two copies sees only one neighbour, so aggregate the pair first.
    bounces = when(isnull("cut"), col("bounces")).otherwise(
        col("entries") * col("exits")
    )
    return (
        slices.overlapping(views)
        .withColumns(
            {"enters": is_entry, "dwell": when(seconds_to_next <= gap, seconds_to_next)}
        )
        .groupBy("page", when(is_boundary, col("record_id")).alias("cut"))
        .agg(
            count_if(is_original).alias("page_views"),
            count_if("enters").alias("entries"),
            count_if(is_exit).alias("exits"),
            count_if(col("enters") & is_exit).alias("bounces"),
            F.sum("dwell").alias("seconds"),
            count("dwell").alias("stays"),
        )
        .groupBy("page")
        .agg(
            *(F.sum(name).alias(name) for name in ("page_views", "entries", "exits")),
            F.sum(bounces).alias("bounces"),
            try_divide(F.sum("seconds"), F.sum("stays")).alias("mean_dwell_seconds"),
        )
    )


def _map_spans_to_visits(views: DataFrame, gap: int) -> DataFrame:
    spans = aggregate_activity_spans(views, gap=gap)
    return assign_session_numbers(spans, gap).select(
        "host", "span", "session_no", "opens"
    )


def _summarise_funnel_chunks(step_views: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Summarise funnel progress within bounded chunks of each host's funnel step views.

    `chains[k]` is the lowest step from which the chunk contains all steps up to k in order, or
    null if it does not contain step k. Steps are zero-indexed.
    """
    chunked = RangeSlices.of(step_views, ["host"], ["ts", "record_id"]).assign(
        step_views
    )
    chunk_keys = ["host", "span", SLICE]
    preceding_rows = (
        Window.partitionBy(*chunk_keys)
        .orderBy("ts", "record_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for index, page in enumerate(steps):
        start = lit(index)
        if index:
            start = coalesce(F.min(f"chain_{index - 1}").over(preceding_rows), start)
        chunked = chunked.withColumn(f"chain_{index}", when(col("page") == page, start))
    chains = array(*(F.min(f"chain_{index}") for index in range(len(steps))))
    return chunked.groupBy(*chunk_keys).agg(chains.alias("chains"))


def visit_funnel(
    records: DataFrame, steps: Sequence[str] = DOWNLOAD_FUNNEL, gap: int = SESSION_GAP
) -> DataFrame:
    """Count the visits that view the first k `steps` in order, allowing other views in between."""
    require_positive("the number of steps", len(steps))
    # In one scan, keep each funnel step view and reduce other views to their time range per span.
    is_step = col("page").isin(*steps)
    step_keys = [when(is_step, col(name)).alias(name) for name in ("page", "record_id")]
    views = stage(
        extract_page_views(records)
        .groupBy("host", span_number(gap), *step_keys)
        .agg(F.min("ts").alias("ts"), F.max("ts").alias("last_ts"))
    )
    spans = views.groupBy("host", "span").agg(
        F.min("ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    )

    def advance_funnel(completed: Column, chunk: Column) -> Column:
        reached = transform(
            chunk["chains"], lambda start, k: when(start <= completed, k + 1)
        )
        return greatest(completed, array_max(reached))

    # A visit has one chunk per span (30 minutes by default) and slice, regardless of view count.
    sorted_chunks = sort_array(collect_list(struct("span", SLICE, "chains")))
    progress = (
        _summarise_funnel_chunks(views.filter(isnotnull("page")), steps)
        .join(assign_session_numbers(spans, gap), ["host", "span"])
        .groupBy("host", "session_no")
        .agg(aggregate(sorted_chunks, lit(0), advance_funnel).alias("done"))
    )
    visits = [count_if(col("done") > index) for index in range(len(steps))]
    prev_step_visits = [lit(None), *visits]
    rows = [
        struct(
            lit(index + 1).alias("step_no"),
            lit(page).alias("page"),
            visits[index].alias("visits"),
            try_divide(visits[index], prev_step_visits[index]).alias("conversion"),
        )
        for index, page in enumerate(steps)
    ]
    return progress.agg(array(*rows).alias("rows")).select(inline("rows"))


def find_frequent_page_sets(
    records: DataFrame,
    min_support: float = 0.01,
    min_visits: int = 10,
    gap: int = SESSION_GAP,
) -> DataFrame:
    """Find all frequent itemsets of two or more pages across visits, using parallel FP-growth.

    A visit's basket includes only individually frequent pages. There are at most
    `1 / min_support` times as many of those as there are pages in the average visit, which bounds
    the basket size even for crawlers.
    """
    require_positive("min_visits", min_visits)
    spark = records.sparkSession
    views = extract_page_views(records)
    spans, span_stats = save_and_measure(
        stage, _map_spans_to_visits(views, gap), visits=http.sum_or_zero("opens")
    )
    min_count = max(
        min_visits, math.ceil(Fraction(str(min_support)) * span_stats["visits"])
    )

    visit_views = join_lookup(
        views.withColumn("span", span_number(gap)), spans, ["host", "span"]
    )
    visit_pages = stage(visit_views.select("host", "session_no", "page").distinct())
    frequent_pages = (
        visit_pages.groupBy("page").count().filter(col("count") >= min_count)
    )
    baskets, basket_stats = save_and_measure(
        checkpoint,
        join_lookup(visit_pages, frequent_pages, ["page"], "left_semi")
        .groupBy("host", "session_no")
        .agg(collect_list("page").alias("items"))
        .filter(size("items") > 1)
        .select("items"),
    )
    if basket_stats["count"] < min_count:
        return schemas.create_empty_dataframe(spark, PAGE_SETS_SCHEMA)

    # Subtract 0.5 so that floating-point error cannot shift the count threshold.
    support = (min_count - 0.5) / basket_stats["count"]
    return (
        FPGrowth(minSupport=support, numPartitions=get_shuffle_partitions(spark))
        .fit(baskets)
        .freqItemsets.filter(size("items") > 1)
        .select(
            array_join(sort_array("items"), " | ").alias("pages"),
            size("items").alias("page_count"),
            col("freq").alias("visits"),
            (col("freq") / span_stats["visits"]).alias("support"),
        )
    )
