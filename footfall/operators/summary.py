"""The standard traffic summary: totals, top paths, busiest days, statuses and sizes.

The summary is computed in a single scan. Grouping sets count statuses, days and GET paths together,
a map-side top-k limits the two unbounded lists, and the result is aggregated into one nested row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    collect_list,
    count,
    desc,
    get,
    grouping,
    inline,
    lit,
    map_entries,
    map_from_entries,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from footfall.errors import require_positive
from footfall.functions import http
from footfall.operators.parsing import filter_non_blank
from footfall.scaling.ranking import top_rows_per_group

TOP_DAYS = 10
STANDARD_REPORTS = (
    "totals",
    "top_get_paths",
    "busiest_day",
    "status_counts",
    "size_bytes",
)
NO_RECORDS_MESSAGE = "there are no valid log records to summarise"


def _summary_aggregates(totalled: bool) -> list[Column]:
    """Build the summary aggregates for raw records, or for pre-aggregated rows if `totalled`."""
    min_col, max_col, sum_col = (
        ("min_size", "max_size", "total_bytes") if totalled else ("size",) * 3
    )
    return [
        (F.sum("requests") if totalled else count("*")).alias("requests"),
        F.min(min_col).alias("min_size"),
        F.max(max_col).alias("max_size"),
        F.sum(col(sum_col).cast("double")).alias("size_sum"),
        (F.sum("known_sizes") if totalled else count("size")).alias("size_count"),
    ]


def _tally(
    df: DataFrame, by: Sequence[str], position: Sequence[str], totalled: bool
) -> DataFrame:
    """Aggregate each group by status, by day and by GET path; `facet` names the grouping set."""
    # Only the last position column is aggregated here: a minimum over a struct would force a
    # sort-based aggregation of every record instead of a hash aggregation.
    *prefix_cols, last_col = position
    facet = (
        when(grouping("status") == 0, "status")
        .when(grouping("day") == 0, "day")
        .otherwise("path")
    )
    grouping_sets = [[*by, "status"], [*by, "day", *prefix_cols], [*by, "get_path"]]
    facet_stats = (
        df.withColumns(
            {"day": col("request_date"), "get_path": when(http.is_get(), col("path"))}
        )
        .groupingSets(grouping_sets, *by, "status", "day", *prefix_cols, "get_path")
        .agg(
            facet.alias("facet"),
            F.min(last_col).alias("first"),
            *_summary_aggregates(totalled),
        )
    )
    if not prefix_cols:
        return facet_stats
    return facet_stats.groupBy(*by, "facet", "status", "day", "get_path").agg(
        F.min(struct(*prefix_cols, "first")).alias("first"),
        F.min("min_size").alias("min_size"),
        F.max("max_size").alias("max_size"),
        *(F.sum(name).alias(name) for name in ("requests", "size_sum", "size_count")),
    )


def _ranked_list(facet: str, item: Column, limit: int) -> Column:
    """Build an aggregate that collects a facet's top `limit` items into an array sorted by rank."""
    is_top_item = (col("facet") == facet) & (col("rank") <= limit)
    return sort_array(collect_list(when(is_top_item, struct("rank", item, "requests"))))


def summarise_traffic(
    df: DataFrame,
    *,
    by: Sequence[str] = (),
    top_n: int = 10,
    position: Sequence[str] = ("request_date",),
    malformed_lines: int = 0,
    totalled: bool = False,
) -> DataFrame:
    """Return one nested summary row per `by` group, or exactly one row if `by` is empty.

    `df` holds records, optionally mixed with malformed lines, which have null fields; their count
    is added to `malformed_lines`. Ties between days are broken by their first row in `position`
    order. With no records, counts are 0, lists are empty and statistics are null.

    If `totalled` is true, the rows are pre-aggregated: each has a `requests` count, along with
    `known_sizes`, `total_bytes`, `min_size` and `max_size` instead of `size`.
    """
    require_positive("top_n", top_n)
    is_status_facet = col("facet") == "status"
    requests = col("requests")
    is_reportable = (
        is_status_facet | col("day").isNotNull() | col("get_path").isNotNull()
    )
    ranked = top_rows_per_group(
        _tally(df, by, position, totalled).filter(is_reportable),
        by=[*by, "facet", "status"],
        order=[desc("requests"), "get_path", "first"],
        count=max(top_n, TOP_DAYS),
    )

    def count_where(condition: Column) -> Column:
        return http.sum_or_zero(when(is_status_facet & condition, requests))

    # Each group is now bounded: at most 1,000 statuses plus its top days and paths.
    is_valid = col("status").isNotNull()
    status_counts = sort_array(
        collect_list(when(is_valid, struct("status", "requests")))
    )
    size_sum, size_count = (
        F.sum(when(is_valid, col(c))) for c in ("size_sum", "size_count")
    )
    top_days = _ranked_list("day", col("day").alias("date"), TOP_DAYS)
    return ranked.groupBy(*by).agg(
        count_where(is_valid).alias("total_records"),
        (count_where(~is_valid) + malformed_lines).alias("malformed_lines"),
        _ranked_list("path", col("get_path").alias("path"), top_n).alias(
            "top_get_paths"
        ),
        top_days.alias("top_days"),
        get(top_days, 0).dropFields("rank").alias("busiest_day"),
        map_from_entries(status_counts).alias("status_counts"),
        count_where(http.is_success()).alias("successful_responses"),
        count_where(~http.is_success()).alias("non_200_responses"),
        struct(
            F.min("min_size").alias("minimum"),
            F.max("max_size").alias("maximum"),
            try_divide(size_sum, size_count).alias("average"),
        ).alias("response_size_bytes"),
    )


def _require_non_empty(summary: DataFrame) -> DataFrame:
    return summary.filter(
        assert_true(col("total_records") > 0, NO_RECORDS_MESSAGE).isNull()
    )


def summarise_records(
    records: DataFrame,
    *,
    malformed_lines: int = 0,
    top_n: int = 10,
    position: Sequence[str] = ("request_date",),
) -> DataFrame:
    """Summarise parsed records in one row. Evaluation fails if there are no records."""
    return _require_non_empty(
        summarise_traffic(
            records, top_n=top_n, position=position, malformed_lines=malformed_lines
        )
    )


def log_summary(
    parsed: DataFrame, *, top_n: int = 10, position: Sequence[str] = ("request_date",)
) -> DataFrame:
    """Summarise `parse_access_log` output in one row. Evaluation fails if no line is valid."""
    return _require_non_empty(
        summarise_traffic(filter_non_blank(parsed), top_n=top_n, position=position)
    )


def _report_entry(item: Column, amount: Column, rank: Column | None = None) -> Column:
    return struct(
        item.cast("string").alias("item"),
        lit(rank).cast("int").alias("rank"),
        amount.cast("double").alias("amount"),
    )


def _metric_entries(**fields: str) -> Column:
    return array(
        *(_report_entry(lit(item), col(field)) for item, field in fields.items())
    )


def _ranked_entries(column: str, item_field: str) -> Column:
    return transform(
        column, lambda row: _report_entry(row[item_field], row["requests"], row["rank"])
    )


_TOTAL_FIELDS = (
    "total_records",
    "malformed_lines",
    "successful_responses",
    "non_200_responses",
)
_SIZE_STAT_FIELDS = ("minimum", "maximum", "average")
_REPORTS = {
    "lines": lambda: _metric_entries(
        valid="total_records", malformed="malformed_lines"
    ),
    "totals": lambda: _metric_entries(**{name: name for name in _TOTAL_FIELDS}),
    "top_get_paths": lambda: _ranked_entries("top_get_paths", "path"),
    "top_days": lambda: _ranked_entries("top_days", "date"),
    "busiest_day": lambda: transform(
        F.slice("top_days", 1, 1),
        lambda day: _report_entry(day["date"], day["requests"]),
    ),
    "status_counts": lambda: transform(
        map_entries("status_counts"),
        lambda entry: _report_entry(entry["key"], entry["value"]),
    ),
    "size_bytes": lambda: _metric_entries(
        **{n: f"response_size_bytes.{n}" for n in _SIZE_STAT_FIELDS}
    ),
}


def flatten_summary(
    summary: DataFrame, reports: Sequence[str] = STANDARD_REPORTS
) -> DataFrame:
    """Flatten a summary row into `report`, `item`, `rank` and `amount` for the named reports.

    The reports are `lines`, `totals`, `top_get_paths`, `top_days`, `busiest_day`, `status_counts`
    and `size_bytes`. Only `top_get_paths` and `top_days` have ranks.
    """
    sections = [
        struct(lit(name).alias("report"), _REPORTS[name]().alias("entries"))
        for name in reports
    ]
    return summary.select(inline(array(*sections))).select("report", inline("entries"))
