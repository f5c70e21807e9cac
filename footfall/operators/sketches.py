"""Bounded-memory approximations for when exact quantiles and distinct counts are too expensive.

Distinct host counts use theta sketches. They are exact for small sets, and their estimate depends
only on the set of hosts, not on duplicates, row order or partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from footfall.errors import require_positive
from footfall.functions import http
from footfall.operators.traffic import get_requests

# A sketch keeps at most 2**14 hashes (128 KiB), for a relative standard error of 0.8%.
SKETCH_BITS = 14
_MAX_SUMMARIES_TO_MERGE = 10_000


def _host_sketch(bits: int) -> Column:
    # Sketches skip empty strings; hashing first lets an empty host count like any other.
    return theta_sketch_agg(xxhash64("host"), bits)


def approx_size_quantiles(
    records: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate daily percentiles as observed sizes, with rank error up to about `n / accuracy`."""
    estimates = percentile_approx(
        "size", [percent / 100 for percent in percentiles], accuracy
    )
    return (
        records.filter(col("size").isNotNull())
        .groupBy("request_date")
        .agg(count("*").alias("known_sizes"), estimates.alias("estimates"))
        .select("*", posexplode("estimates").alias("index", "size_estimate"))
        .withColumn("percent", get(lit(list(percentiles)), "index"))
        .select("request_date", "percent", "known_sizes", "size_estimate")
    )


def approx_hosts_per_path(records: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Return the exact request count and approximate distinct host count per GET path."""
    estimate = theta_sketch_estimate(_host_sketch(bits)).alias("hosts_estimate")
    return get_requests(records).groupBy("path").agg(http.request_count(), estimate)


def build_daily_host_sketches(records: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Build one mergeable, bounded-size `sketch` of distinct hosts per day."""
    return records.groupBy("request_date").agg(_host_sketch(bits).alias("sketch"))


def estimate_rolling_hosts(
    sketches: DataFrame,
    window_days: Sequence[int] = (1, 7, 28),
    bits: int = SKETCH_BITS,
) -> DataFrame:
    """Estimate distinct hosts over trailing windows from `build_daily_host_sketches` output alone."""
    require_positive("the shortest span", min(window_days))
    age_days = col("age")
    estimates = [
        theta_sketch_estimate(
            theta_union_agg(when(age_days < days, col("sketch")), bits)
        )
        for days in window_days
    ]
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
        .groupBy(date_add("request_date", age_days).alias("request_date"))
        .agg(
            F.min(age_days).alias("age"),
            *(
                estimate.alias(f"hosts_{days}d")
                for days, estimate in zip(window_days, estimates)
            ),
        )
        .filter(age_days == 0)
        .drop("age")
    )


def heavy_hitters(
    records: DataFrame,
    dimensions: Sequence[str] = ("path", "host"),
    min_share: float = 0.005,
) -> DataFrame:
    """Return the values of each dimension that account for at least `min_share` of the records.

    The first pass uses a fixed number of counters per task to find candidates, with no false
    negatives. The second pass counts only those candidates, so the reported counts are exact.
    """
    dimension_values = records.select(
        *(col(name).cast("string") for name in dimensions)
    )
    coalesced = dimension_values.coalesce(_MAX_SUMMARIES_TO_MERGE)
    candidates = coalesced.stat.freqItems(
        list(dimensions), support=0.8 * min_share
    ).first()
    items = [
        struct(
            lit(name).alias("dimension"),
            when(col(name).isin(candidate_values), col(name)).alias("item"),
        )
        for name, candidate_values in zip(dimensions, candidates)
    ]
    return (
        dimension_values.select(inline(array(*items)))
        .filter(col("item").isNotNull())
        .groupBy("dimension", "item")
        .agg(count("*").alias("requests_estimate"))
        .withColumn("total_requests", records.agg(count("*")).scalar())
        .filter(col("requests_estimate") / col("total_requests") >= min_share)
    )
