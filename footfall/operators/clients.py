"""Client analytics: host profiles, networks, request rates, retention and sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    try_element_at,
    unix_seconds,
    weekday,
    xxhash64,
)

from footfall.errors import require_positive
from footfall.functions import hosts, http
from footfall.functions.clock import MINUTE
from footfall.scaling.ranking import most_frequent

_WINDOWS_PER_BLOCK = 60
_SAMPLE_RESOLUTION = 1_000_000


def host_profiles(records: DataFrame) -> DataFrame:
    """Compute each host's exact volume, distinct paths, active period, error rate and top path."""
    per_path = records.groupBy("host", "path").agg(http.request_count())
    path_stats = per_path.groupBy("host").agg(
        F.sum("requests").alias("requests"),
        count("*").alias("distinct_paths"),
        most_frequent("path", "requests").alias("top_path"),
    )
    activity_stats = records.groupBy("host").agg(
        count_distinct("request_date").alias("active_days"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        http.total_bytes(),
        (count_if(http.is_error()) / count("*")).alias("error_share"),
    )
    return path_stats.join(activity_stats, "host").select(
        "host", "requests", "distinct_paths", *activity_stats.columns[1:], "top_path"
    )


def traffic_by_network(records: DataFrame) -> DataFrame:
    """Aggregate requests, hosts and bytes by domain or address block, ignoring ASCII case."""
    host = col("host")
    return (
        records.groupBy("host")
        .agg(http.request_count(), http.total_bytes())
        .withColumn("host", hosts.ascii_lower(host))
        .withColumn("host_kind", hosts.host_type(host))
        .groupBy(
            "host_kind", hosts.host_network(host, col("host_kind")).alias("network")
        )
        .agg(
            F.sum("requests").alias("requests"),
            http.distinct_host_count(),
            F.sum("total_bytes").alias("total_bytes"),
        )
    )


def host_peak_rates(
    records: DataFrame, limit: int = 30, seconds: int = MINUTE
) -> DataFrame:
    """Return hosts that exceed `limit` requests in any sliding window, with peak rate and time.

    Requests are counted per host and second, and the window is partitioned by host and time block
    so that partitions stay small even for a proxy. The last seconds of each block are replicated
    into the next to cover windows that cross the boundary.
    """
    require_positive("seconds", seconds)
    second, load = col("second"), col("load")
    block_size = seconds * _WINDOWS_PER_BLOCK
    source_block = floor(second / block_size)
    last_block = floor((second + seconds - 1) / block_size)
    window = (
        Window.partitionBy("host", "block").orderBy(second).rangeBetween(1 - seconds, 0)
    )
    return (
        records.groupBy("host", unix_seconds("ts").alias("second"))
        .agg(http.request_count())
        .withColumn("block", explode(sequence(source_block, last_block)))
        .withColumn("load", F.sum("requests").over(window))
        .filter((col("block") == source_block) & (load > limit))
        .groupBy("host")
        .agg(
            F.max(load).alias("peak_requests"),
            timestamp_seconds(most_frequent("second", "load")).alias("peak_ts"),
            F.sum("requests").alias("over_limit"),
        )
    )


def host_retention_cohorts(records: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of hosts grouped by their first active week."""
    week_start = date_sub("request_date", weekday("request_date"))
    # Each collected list is bounded by the number of weeks, regardless of the host's traffic.
    weeks_per_host = (
        records.select("host", week_start.alias("week"))
        .distinct()
        .groupBy("host")
        .agg(F.min("week").alias("cohort_week"), collect_list("week").alias("weeks"))
    )
    active_weeks = weeks_per_host.select("cohort_week", explode("weeks").alias("week"))
    cohorts = (
        active_weeks.groupBy("cohort_week", "week")
        .count()
        .groupBy("cohort_week")
        .agg(
            map_from_entries(collect_list(struct("week", "count"))).alias("active"),
            F.max("week").alias("last_week"),
        )
        .withColumn("last_week", F.max("last_week").over(Window.partitionBy()))
    )
    max_week_offset = (datediff("last_week", "cohort_week") / 7).cast("int")
    week = date_add("cohort_week", col("weeks_later") * 7)
    return (
        cohorts.withColumn("weeks_later", explode(sequence(lit(0), max_week_offset)))
        .select(
            "cohort_week",
            "weeks_later",
            try_element_at("active", "cohort_week").alias("cohort_hosts"),
            coalesce(try_element_at("active", week), lit(0)).alias("active_hosts"),
        )
        .withColumn("retention", col("active_hosts") / col("cohort_hosts"))
    )


def sample_by_host(
    records: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return all records for a deterministic sample of hosts, chosen by a seeded hash of `host`."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, got {fraction}")
    hash_bucket = pmod(xxhash64(lit(seed), "host"), _SAMPLE_RESOLUTION)
    return records.filter(hash_bucket < fraction * _SAMPLE_RESOLUTION)
