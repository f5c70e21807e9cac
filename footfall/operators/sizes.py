"""Exact distribution statistics for response sizes.

All methods and statuses are included. Zero and negative sizes are kept, and nulls are excluded.
Records are reduced to a frequency table of sizes in one scan, and quantiles are computed from it in
parallel. Functions that need a quantile compute the frequency table eagerly.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    least,
    lit,
    sequence,
    transform,
    try_divide,
    when,
)

from footfall import schemas
from footfall.errors import require_positive
from footfall.functions import http, urls
from footfall.scaling.quantiles import quantile, rank_values, sample_stddev
from footfall.sources.scratch import checkpoint

CAP_QUANTILE = 0.99
HISTOGRAM_SCHEMA = {
    "bin": "int",
    "lower_edge": "double",
    "upper_edge": "double",
    "requests": "bigint",
}


def known_sizes(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the non-null sizes along with the `keep` columns."""
    return records.filter(col("size").isNotNull()).select(*keep, "size")


def size_stats(records: DataFrame) -> DataFrame:
    """Return one row with the `minimum`, `maximum` and `average` size, null if none is known."""
    return records.agg(
        F.min("size").alias("minimum"),
        F.max("size").alias("maximum"),
        avg("size").alias("average"),
    )


class SizeDistribution:
    """A ranked frequency table of sizes, used to compute several statistics from one scan."""

    def __init__(self, records: DataFrame) -> None:
        self._tally = checkpoint(known_sizes(records).groupBy("size").count())
        self._ranked = rank_values(self._tally, "size")

    def quantile(self, q: float = CAP_QUANTILE) -> DataFrame:
        """Return one row with the requested `quantile` and its `size`, null if no size is known."""
        quantile_col = lit(float(q)).alias("quantile")
        return self._ranked.agg(quantile_col, quantile("size", q).alias("size"))

    def total_bytes(self) -> DataFrame:
        """Return one row with the sum of all sizes as a double, null if no size is known."""
        return self._tally.agg(F.sum(col("size").cast("double") * col("count")))

    def describe(self) -> DataFrame:
        """Return one row with the count, mean, sample stddev, min, max, quartiles and p99."""
        return self._ranked.agg(
            http.sum_or_zero("count").alias("known_sizes"),
            F.max("group_mean").alias("mean_size"),
            sample_stddev("size").alias("stddev_size"),
            F.min("size").alias("min_size"),
            *(
                quantile("size", percent / 100).alias(f"p{percent}")
                for percent in (25, 50, 75, 99)
            ),
            F.max("size").alias("max_size"),
        )

    def histogram(self, bins: int = 40, q: float = CAP_QUANTILE) -> DataFrame:
        """Return an equal-width histogram of sizes capped at quantile `q`.

        Bins include their lower edge, and the last bin also includes its upper edge. Empty bins
        have a count of 0. If all capped sizes are equal, the range is widened by 0.5 on each side.
        The result is empty if no size is known.
        """
        require_positive("bins", bins)
        spark = self._tally.sparkSession
        low, cap = self._ranked.agg(
            F.min("size").cast("double"), quantile("size", q)
        ).first()
        if cap is None:
            return schemas.create_empty_dataframe(spark, HISTOGRAM_SCHEMA)

        low, high = (low - 0.5, cap + 0.5) if low == cap else (low, cap)
        width = (high - low) / bins
        lower_edges = transform(
            sequence(lit(0), lit(bins - 1)), lambda i: low + i * width
        )
        capped_size = least(col("size").cast("double"), lit(cap))
        # Compare against the edges directly: dividing by the width could put a size that lies
        # exactly on an edge in the wrong bin.
        bin_index = F.size(F.filter(lower_edges, lambda edge: edge <= capped_size)) - 1
        binned_counts = self._tally.select(bin_index.alias("bin"), "count")
        zero_counts = spark.range(bins).select(col("id").cast("int"), lit(0))
        next_bin = col("bin") + 1
        upper_edge = when(next_bin < bins, low + next_bin * width).otherwise(high)
        return (
            binned_counts.union(zero_counts)
            .groupBy("bin")
            .agg(
                (low + col("bin") * width).alias("lower_edge"),
                upper_edge.alias("upper_edge"),
                F.sum("count").alias("requests"),
            )
            .orderBy("bin")
        )


def size_describe(records: DataFrame) -> DataFrame:
    """Return one row with the count, mean, sample stddev, min, max, quartiles and p99."""
    return SizeDistribution(records).describe()


def compute_size_quantile(records: DataFrame, q: float = CAP_QUANTILE) -> DataFrame:
    """Return one row with the exact size at quantile `q`, interpolated at index `q * (n - 1)`."""
    return SizeDistribution(records).quantile(q)


def size_histogram(
    records: DataFrame, bins: int = 40, q: float = CAP_QUANTILE
) -> DataFrame:
    """Return an equal-width histogram of sizes capped at quantile `q`."""
    return SizeDistribution(records).histogram(bins, q)


def clip_sizes(
    records: DataFrame, q: float = CAP_QUANTILE, keep: Sequence[str] = ()
) -> DataFrame:
    """Return non-null sizes with a `clipped_size` capped at quantile `q`, keeping outlier rows."""
    cap = lit(compute_size_quantile(records, q).first()["size"]).cast("double")
    return known_sizes(records, keep).withColumn("clipped_size", least("size", cap))


def summarise_size_outliers(records: DataFrame, q: float = CAP_QUANTILE) -> DataFrame:
    """Summarise responses strictly above quantile `q` by path, with their share of total bytes."""
    distribution = SizeDistribution(records)
    cap = distribution.quantile(q).first()["size"]
    total_bytes = distribution.total_bytes().scalar()
    # An integer literal lets the Parquet reader skip row groups that contain no outliers.
    outliers = records.filter(
        lit(False) if cap is None else col("size") > math.floor(cap)
    )
    return (
        outliers.groupBy("path")
        .agg(
            F.count("*").alias("responses"),
            http.distinct_host_count(),
            F.sum("size").alias("extreme_bytes"),
            F.max("size").alias("max_size"),
        )
        .withColumn("byte_share", try_divide("extreme_bytes", total_bytes))
    )


def size_profile_by_file_type(records: DataFrame) -> DataFrame:
    """Return requests, bytes and the exact median, p99 and maximum size per file extension."""
    size_counts = checkpoint(
        records.groupBy(urls.file_extension("path").alias("file_type"), "size").count()
    )
    size, count = col("size"), col("count")
    null_counts = size_counts.filter(size.isNull())
    return (
        rank_values(size_counts, "size", by=["file_type"])
        .unionByName(null_counts, allowMissingColumns=True)
        .groupBy("file_type")
        .agg(
            F.sum(count).alias("requests"),
            http.sum_or_zero(when(size.isNotNull(), count)).alias("known_sizes"),
            http.sum_or_zero(size * count).alias("total_bytes"),
            quantile("size", 0.5).alias("p50"),
            quantile("size", 0.99).alias("p99"),
            F.max(size).alias("max_size"),
        )
    )
