"""Exact, linearly interpolated quantiles without collecting a group's values in one buffer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, sqrt, try_divide, when

from footfall.scaling.ordering import RangeSlices


def rank_values(
    counts_df: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Rank each distinct value of a frequency table (`by`, `value_col`, `count`) within its group.

    Adds `below`, the number of smaller values, and the group's `group_count` and `group_mean`.
    Null values are dropped. `counts_df` is read several times, so it should be checkpointed.
    """
    non_null_df = counts_df.filter(col(value_col).isNotNull())
    count = col("count")
    cumulative_df = RangeSlices.of(non_null_df, by, [value_col]).with_running_sum(
        non_null_df, seen=count, mass=count * col(value_col).cast("double")
    )
    return cumulative_df.select(
        *counts_df.columns,
        (col("seen") - count).alias("below"),
        col("seen_overall").alias("group_count"),
        (col("mass_overall") / col("seen_overall")).alias("group_mean"),
    )


def quantile(value_col: str, q: float) -> Column:
    """Aggregate `rank_values` output to the interpolated value at sorted position `q * (n - 1)`."""
    if not 0 <= q <= 1:
        raise ValueError(f"a quantile must lie between 0 and 1, got {q}")
    position = (col("group_count") - 1) * float(q)
    lower = F.max(when(col("below") <= floor(position), col(value_col))).cast("double")
    upper = F.max(when(col("below") <= ceil(position), col(value_col))).cast("double")
    return lower + F.max(position - floor(position)) * (upper - lower)


def sample_stddev(value_col: str) -> Column:
    """Aggregate `rank_values` output to the standard deviation (divisor n - 1), null if n < 2."""
    sum_of_squares = F.sum(col("count") * (col(value_col) - col("group_mean")) ** 2)
    return sqrt(try_divide(sum_of_squares, F.sum("count") - 1))
