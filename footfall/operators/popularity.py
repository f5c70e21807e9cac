"""Resource popularity: rankings over time, cache sizing, path variants and directory rollups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    length,
    lit,
    regexp_extract,
    replace,
    sequence,
    startswith,
    when,
)

from footfall.functions import http, urls
from footfall.operators.traffic import get_requests
from footfall.scaling.ordering import RangeSlices
from footfall.scaling.ranking import top_rows_per_group
from footfall.sources.scratch import stage


def _slice_by_popularity(
    counts: DataFrame, *keys: str
) -> tuple[DataFrame, RangeSlices]:
    """Return staged path counts and their range slices, ordered by requests descending, then path."""
    staged = stage(counts.withColumn("fewer", -col("requests")))
    return staged, RangeSlices.of(staged, keys, ["fewer", "path"])


def top_get_paths_by_day(records: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top GET paths, with their share and overall rank on the previous day."""
    counts, slices = _slice_by_popularity(
        get_requests(records).groupBy("request_date", "path").agg(http.request_count()),
        "request_date",
    )
    top_paths = top_rows_per_group(counts, ["request_date"], slices.order, top_n)
    daily_totals = counts.groupBy("request_date").agg(
        F.sum("requests").alias("day_requests")
    )
    previous_ranks = slices.with_running_sum(counts, previous_rank=lit(1)).select(
        date_add("request_date", 1).alias("request_date"), "path", "previous_rank"
    )
    share = (col("requests") / col("day_requests")).alias("get_share")
    return (
        top_paths.join(daily_totals, "request_date")
        .join(previous_ranks, ["request_date", "path"], "left")
        .select("request_date", "rank", "path", "requests", share, "previous_rank")
    )


def trending_paths(records: DataFrame, top_n: int = 10, days: int = 7) -> DataFrame:
    """Return the paths whose GET requests rose or fell most between the last two `days` periods."""
    age_days = datediff(records.agg(F.max("request_date")).scalar(), "request_date")
    start_date = records.agg(date_sub(F.max("request_date"), 2 * days - 1)).scalar()
    delta = col("difference")
    changes = (
        get_requests(records)
        .filter(col("request_date") >= start_date)
        .withColumn("recent", age_days < days)
        .groupBy("path")
        .agg(
            count_if("recent").alias("recent_requests"),
            count_if(~col("recent")).alias("earlier_requests"),
        )
        .withColumn("difference", col("recent_requests") - col("earlier_requests"))
        .filter(delta != 0)
        .withColumn("direction", when(delta > 0, "up").otherwise("down"))
    )
    top_changes = top_rows_per_group(
        changes, ["direction"], [F.abs(delta).desc(), "path"], top_n
    )
    return top_changes.select(
        "direction", "rank", "path", "recent_requests", "earlier_requests", "difference"
    )


def path_popularity_curve(records: DataFrame) -> DataFrame:
    """Rank served paths by popularity, with the cumulative cache hit rate and size at each rank."""
    counts, slices = _slice_by_popularity(
        records.filter(http.is_get() & http.is_success())
        .groupBy("path")
        .agg(
            http.request_count(),
            coalesce(F.max("size"), lit(0)).alias("resource_bytes"),
        )
    )
    curve = slices.with_running_sum(
        counts,
        rank=lit(1),
        served=col("requests"),
        cumulative_bytes=col("resource_bytes"),
    )
    share = (col("served") / col("served_overall")).alias("cumulative_share")
    return curve.select(
        "path", "rank", "requests", "resource_bytes", share, "cumulative_bytes"
    )


def count_canonical_paths(records: DataFrame) -> DataFrame:
    """Count GET requests and variants per canonical path, normalising each variant only once."""
    absolute_path_requests = get_requests(records).filter(col("path").startswith("/"))
    return (
        absolute_path_requests.groupBy("path")
        .agg(http.request_count())
        .groupBy(urls.canonical_path("path").alias("canonical_path"))
        .agg(F.sum("requests").alias("requests"), count("*").alias("spellings"))
    )


def query_parameter_values(records: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each query parameter's most frequent decoded values, with distinct host counts."""
    parameter = col("piece")
    value_counts = (
        records.filter(col("path").contains("?"))
        .select("host", explode(urls.split_query_parameters("path")).alias("piece"))
        .groupBy(
            urls.parameter_name(parameter).alias("parameter_name"),
            urls.parameter_value(parameter).alias("parameter_value"),
        )
        .agg(count("*").alias("uses"), http.distinct_host_count())
    )
    order_by = [desc("uses"), "parameter_value"]
    return top_rows_per_group(value_counts, ["parameter_name"], order_by, top_n).select(
        "parameter_name", "rank", "parameter_value", "uses", "hosts"
    )


def directory_rollup(records: DataFrame) -> DataFrame:
    """Roll up requests, exact distinct hosts and bytes per directory, including subdirectories.

    Records are pre-aggregated to one row per host and innermost directory, then exploded to the
    ancestor directories. Paths are not normalised, so `//` also counts as a directory.

    When a host's innermost directories are sorted, those in the same subtree are contiguous.
    Counting the host only at the last one turns the distinct count into a sum, so no task has to
    keep (host, directory) pairs in memory.
    """
    innermost = regexp_extract(urls.strip_query("path"), r"(?s)\A.*/", 0)
    host_directories = stage(
        records.filter(col("path").startswith("/"))
        .groupBy(innermost.alias("innermost"), "host")
        .agg(http.request_count(), http.total_bytes())
    )
    slash_count = length("innermost") - length(replace("innermost", lit("/")))
    prefix = call_function(
        "substring_index", col("innermost"), lit("/"), col("depth") + 1
    )
    next_in_subtree = coalesce(startswith("next_innermost", "directory"), lit(False))
    return (
        RangeSlices.of(host_directories, ["host"], ["innermost"])
        .with_next(host_directories, "innermost")
        .withColumn("depth", explode(sequence(lit(0), slash_count - 1)))
        .withColumn("directory", concat(prefix, lit("/")))
        .groupBy("directory", "depth")
        .agg(
            F.sum("requests").alias("requests"),
            count(when(~next_in_subtree, col("host"))).alias("hosts"),
            F.sum("total_bytes").alias("total_bytes"),
        )
    )
