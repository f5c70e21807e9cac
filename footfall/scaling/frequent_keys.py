"""A many-to-one join that uses a partial broadcast to avoid shuffling rows with frequent keys.

In a log, a few paths and clients account for much of the traffic. Their lookup rows are small
enough to broadcast however large the full lookup table is, so only the long tail needs a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from footfall.scaling import hot_keys
from footfall.sources.scratch import delete_staged, save_and_measure, stage

_SAMPLE_FRACTION = 0.05
# Hash table overhead per row, excluding its text.
_ENTRY_BYTES = 80


def filter_lookup_to_frequent_keys(
    facts: DataFrame, lookup: DataFrame, on: str, text_bytes: Column
) -> DataFrame:
    """Return the rows of `lookup` whose join key occurs more than once in a sample of `facts`.

    A row's share of `BROADCAST_BYTES` may not exceed its key's share of the facts. This bounds the
    result size without excluding any key frequent enough to overload a task. The selection never
    changes the result of `join_with_partial_broadcast`.
    """
    sample_df = facts.select(on).sample(fraction=_SAMPLE_FRACTION, seed=0)
    counts_df = sample_df.groupBy(on).agg(count("*").alias("_draws"))
    counts_df, metrics = save_and_measure(stage, counts_df, draws=F.sum("_draws"))
    byte_budget = col("_draws") / (metrics["draws"] or 1) * hot_keys.BROADCAST_BYTES
    repeated_df = lookup.join(counts_df.filter(col("_draws") > 1), on)
    frequent_df = stage(
        repeated_df.filter(text_bytes + _ENTRY_BYTES <= byte_budget).drop("_draws")
    )
    delete_staged(counts_df)
    return frequent_df


def join_with_partial_broadcast(
    facts: DataFrame, lookup: DataFrame, frequent_lookup: DataFrame, on: str
) -> DataFrame:
    """Inner join `facts` to a `lookup` with one row per key, broadcasting its frequent keys.

    `frequent_lookup` is the result of `filter_lookup_to_frequent_keys`.
    """
    joined_df = facts.join(
        broadcast(frequent_lookup.withColumn("_found", col(on))), on, "left"
    )
    is_matched = col("_found").isNotNull()
    # The lookup partitions evenly; a shuffle hash join avoids sorting and spilling the facts.
    tail_df = (
        joined_df.filter(~is_matched)
        .select(*facts.columns)
        .join(lookup.hint("shuffle_hash"), on)
    )
    return joined_df.filter(is_matched).drop("_found").unionByName(tail_df)
