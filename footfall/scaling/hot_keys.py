"""A many-to-one join that handles skew by salting keys with too many rows for one task."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from footfall.sources.scratch import cached

# Maps each hot key's hash to its number of salts, in descending order of row count.
HotKeys = dict[int, int]

HOT_KEY_ROWS = 50_000
BROADCAST_BYTES = 128 * 1024**2
_SAMPLED_ROWS_PER_HOT_KEY = 50
# Salts are hash partitioned, so several are needed per task to balance the load.
_SALTS_PER_TASK = 8


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _allocate_salts(counts_df: DataFrame, min_count: float) -> HotKeys:
    """Allocate a fixed budget of salts to the hot keys in proportion to their `count`.

    Allocations are rounded up to powers of two. Keys allocated at most one salt, which includes
    all keys outside the top `budget`, fit in a single task and are omitted.
    """
    budget = _SALTS_PER_TASK * get_shuffle_partitions(counts_df.sparkSession)
    hot_counts = dict(
        counts_df.filter(col("count") >= min_count).orderBy(desc("count")).take(budget)
    )
    total = sum(hot_counts.values())
    allocations = {key: budget * count / total for key, count in hot_counts.items()}
    return {
        key: 2 ** math.ceil(math.log2(salts))
        for key, salts in allocations.items()
        if salts > 1
    }


def _salt_count(hot_keys: HotKeys, key: str) -> Column:
    """Return the salt count for the hash in column `key`, using one set lookup per distinct count."""
    cases = (
        f"WHEN {key} IN ({', '.join(f'{key_hash}L' for key_hash in group)}) THEN {num_salts}"
        for num_salts, group in groupby(hot_keys, hot_keys.get)
    )
    return expr(f"CASE {' '.join(cases)} ELSE 1 END") if hot_keys else lit(1)


def find_hot_keys(
    facts: DataFrame, on: Sequence[str], max_rows: float = math.inf
) -> HotKeys:
    """Find the keys with about `HOT_KEY_ROWS` rows or more by sampling the key columns.

    The estimate only affects partitioning and never changes a join's result. Pass `max_rows`, a
    known upper bound on the row count of `facts`, to skip the sampling job for small inputs.
    """
    if max_rows < HOT_KEY_ROWS:
        return {}
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS)
    sample_df = facts.select(xxhash64(*on).alias("key")).sample(
        fraction=fraction, seed=0
    )
    return _allocate_salts(sample_df.groupBy("key").count(), HOT_KEY_ROWS * fraction)


def find_hot_keys_from_counts(counts_df: DataFrame, on: Sequence[str]) -> HotKeys:
    """Like `find_hot_keys`, but use a precomputed `count` per key instead of sampling."""
    return _allocate_salts(
        counts_df.select(xxhash64(*on).alias("key"), "count"), HOT_KEY_ROWS
    )


def _add_salts(
    facts: DataFrame,
    on: Sequence[str],
    hot_keys: HotKeys,
    spread_by: Sequence[str] = (),
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return `facts` with a `_salt` column, and a function that replicates lookup rows per salt."""
    key_hash = xxhash64(
        *(col(name).cast(facts.schema[name].dataType.simpleString()) for name in on)
    )
    num_salts = _salt_count(hot_keys, "_key")
    row_salt = when(
        num_salts > 1, pmod(F.hash(*(spread_by or facts.columns)), num_salts)
    ).otherwise(0)
    all_salts = explode(sequence(lit(0), num_salts - 1))

    def add_salt(df: DataFrame, salt: Column = all_salts) -> DataFrame:
        return df.withColumn("_key", key_hash).withColumn("_salt", salt).drop("_key")

    return add_salt(facts, row_salt), add_salt


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    hot_keys: HotKeys | None = None,
    max_rows: float = math.inf,
    lookup_bytes: float = math.inf,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join `facts`, which may be heavily skewed, to a `lookup` with few rows per key.

    Rows with a hot key are salted by a hash of all their columns, or of those in `spread_by`, so
    they should be distinct: include an id, or aggregate first. Only the lookup rows of hot keys
    are replicated, a few times per task in total. Neither side has to be small, but a lookup whose
    measured `lookup_bytes` is below `BROADCAST_BYTES` is broadcast instead. `how` is `inner`,
    `left`, `left_semi` or `left_anti`.

    Calls `find_hot_keys` unless the caller, typically a loop, passes precomputed `hot_keys`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup join cannot be of kind {how!r}")
    if lookup_bytes < BROADCAST_BYTES:
        return facts.join(broadcast(lookup), list(on), how)
    if hot_keys is None:
        hot_keys = find_hot_keys(facts, on, max_rows)
    if not hot_keys:
        return facts.join(lookup, list(on), how)

    salted_df, replicate = _add_salts(facts, on, hot_keys, spread_by)
    return salted_df.join(replicate(lookup), [*on, "_salt"], how).drop("_salt")


@contextmanager
def repeated_lookups(
    facts: DataFrame, on: Sequence[str], hot_keys: HotKeys, max_rows: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner joins `facts` to a lookup like `join_lookup`, for use in loops.

    The facts are shuffled once and cached until the context exits, so each join shuffles only its
    lookup.
    """
    salted_df, replicate = _add_salts(facts, on, hot_keys)
    # The explode stops constant folding from removing a constant salt from the partitioning.
    salted_df = salted_df.withColumn("_salt", explode(array("_salt")))
    join_keys = [*on, "_salt"]
    num_partitions = min(
        get_shuffle_partitions(facts.sparkSession), 2 + max_rows // HOT_KEY_ROWS
    )
    with cached(salted_df.repartition(num_partitions, *join_keys)) as cached_df:
        # The planner only relies on a cache's partitioning once it is materialized.
        cached_df.count()
        # The lookup partitions evenly; a shuffle hash join avoids sorting the facts each time.
        yield lambda lookup: cached_df.join(
            replicate(lookup).hint("shuffle_hash"), join_keys
        ).drop("_salt")
