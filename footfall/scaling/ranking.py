"""Top-k selections that reduce their input before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, row_number, struct

from footfall.errors import require_positive
from footfall.scaling.hot_keys import get_shuffle_partitions

_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_rows(df: DataFrame, order: Sequence[Column | str], count: int) -> DataFrame:
    """Return the first `count` rows in the given order, with a 1-based `rank` as the first column.

    Each task keeps its local top rows; only the final `count` rows are ranked.
    """
    require_positive("the number of top rows", count)
    top_df = df.orderBy(*order).limit(count)
    return top_df.select(row_number().over(Window.orderBy(*order)).alias("rank"), "*")


def top_rows_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first `count` rows of each group, with a 1-based `rank`.

    A large group is never shuffled whole to one task. Spark applies a small limit on the map side
    automatically; for a larger one, groups are salted and the top rows per salt are selected first.
    """
    require_positive("the number of top rows", count)

    def select_top_k(
        candidates_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return candidates_df.withColumn("rank", rank).filter(col("rank") <= count)

    if count > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_SETTING)):
        salt = pmod(F.hash(*df.columns), get_shuffle_partitions(df.sparkSession))
        df = select_top_k(df, *by, salt)
    return select_top_k(df, *by)


def most_frequent(value_col: str, count: str) -> Column:
    """Aggregate a frequency table to its most frequent value, breaking ties by lowest value."""
    return F.min(struct(-col(count), value_col))[value_col]
