"""Mergeable quantile sketches of non-negative values, stored as rows of `bucket` and `count`.

Buckets grow geometrically, as in DDSketch, so each estimate is within `RELATIVE_ERROR` of the true
quantile and a sketch has about a hundred rows per order of magnitude, regardless of input size.
Merging sums the counts, so it is lossless and results do not depend on partitioning.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, ln, when

RELATIVE_ERROR = 0.01
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch of a non-null column per key. Zeros get a null bucket (ln 0 is undefined)."""
    bucket = ceil(ln(value_col) / math.log(_BUCKET_GROWTH_FACTOR))
    return df.groupBy(*keys, bucket.alias("bucket")).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same `keys` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **quantiles: float
) -> DataFrame:
    """Return the total `count` and one column per named quantile for each key."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    value = coalesce(
        2 * F.pow(_BUCKET_GROWTH_FACTOR, "bucket") / (_BUCKET_GROWTH_FACTOR + 1),
        lit(0.0),
    )
    aggs = [
        F.min(when(col("share") >= q, value)).alias(name)
        for name, q in quantiles.items()
    ]
    total = F.sum("count").alias("count")
    return sketches.withColumn("share", cdf).groupBy(*keys).agg(total, *aggs)
