"""Shuffle rows uniformly into exact-size shards using a hypergeometric communication matrix.

Under a uniformly random permutation, the number of rows that each input partition sends to each
shard follows a multivariate hypergeometric distribution. The algorithm permutes each partition
locally, samples that matrix, assigns each partition's rows to shards according to its matrix row,
and then permutes each shard. Every permutation is equally likely. Rows cross the network once, or
twice if the matrix is too large to broadcast.

The implementation uses only built-in Spark expressions.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    ln,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from footfall.errors import require_positive
from footfall.llm.rows import pack_row, deterministic_uniform, unpack_rows
from footfall.scaling.hot_keys import join_lookup, get_shuffle_partitions
from footfall.sources.filesystem import literal
from footfall.sources.scratch import save_and_measure, stage

# monotonically_increasing_id() stores the row number in these low bits, below the partition id.
_ROW_BITS = 33
_LEVELS_PER_JOB = 6
# A window function buffers one key range at a time, so split each task's rows into many ranges.
_RANGES_PER_TASK = 64


def hypergeometric(ngood: Column, nbad: Column, draws: Column, *seed: Column) -> Column:
    """Sample the number of successes in `draws` draws without replacement.

    The population has `ngood` successes and `nbad` failures. A single pass over the outcomes
    updates the log probability using the ratio between consecutive outcomes and selects one with
    the Gumbel-max trick. The pass covers ten standard deviations plus twenty outcomes on each side
    of the mean; the remaining tail probability is below the resolution of a 64-bit random value.
    """
    population = greatest(ngood + nbad, lit(1))
    mean = draws * (ngood / population)
    radius = 10 * sqrt(mean * (nbad / population) * (1 - draws / population)) + 20
    min_k = greatest(lit(0), draws - nbad, floor(mean - radius))
    max_k = least(ngood, draws, ceil(mean + radius))

    def gumbel_max_step(acc: Column, k: Column) -> Column:
        ratio = (ngood - k) / (k + 1) * (draws - k) / (nbad - draws + k + 1)
        score = acc["log_odds"] - ln(-ln(deterministic_uniform(*seed, k)))
        return struct(
            (acc["log_odds"] + ln(ratio)).alias("log_odds"),
            greatest(acc["best"], struct(score.alias("score"), k.alias("k"))).alias(
                "best"
            ),
        )

    initial_best = lit(None).cast("struct<score: double, k: bigint>")
    initial = struct(lit(0.0).alias("log_odds"), initial_best.alias("best"))
    return aggregate(sequence(min_k, max_k), initial, gumbel_max_step)["best"]["k"]


def _total_row_count(partitions: Column) -> Column:
    return aggregate(
        partitions["count"], lit(0).cast("bigint"), lambda total, n: total + n
    )


def _bisect_partitions(seed: int) -> Column:
    """Split `partitions` in half and randomly divide the per-shard `quotas` between the halves."""
    partitions = col("partitions")
    quotas = col("quotas")
    middle = (size(partitions) / 2).cast("int")
    left = F.slice(partitions, 1, middle)
    right = F.slice(partitions, middle + 1, middle + 1)

    def make_state(draws: Column, population: Column, samples: Column) -> Column:
        return struct(
            draws.alias("draws"), population.alias("balls"), samples.alias("drawn")
        )

    def sample_quota(acc: Column, quota: Column) -> Column:
        samples = acc["drawn"]
        remaining = acc["balls"] - quota
        draws = acc["draws"] - coalesce(try_element_at(samples, lit(-1)), lit(0))
        cell_seed = (
            lit(seed),
            partitions[0]["partition"],
            size(partitions),
            size(samples),
        )
        sample = hypergeometric(quota, remaining, draws, *cell_seed)
        return make_state(draws, remaining, array_append(samples, sample))

    def build_halves(acc: Column) -> Column:
        right_quotas = zip_with(
            quotas, acc["drawn"], lambda quota, sample: quota - sample
        )
        return array(
            struct(left.alias("partitions"), acc["drawn"].alias("quotas")),
            struct(right.alias("partitions"), right_quotas.alias("quotas")),
        )

    initial = make_state(
        _total_row_count(left),
        _total_row_count(partitions),
        array().cast("array<bigint>"),
    )
    halves = aggregate(quotas, initial, sample_quota, build_halves)
    return F.filter(halves, lambda half: size(half["partitions"]) > 0)


def communication_matrix(
    sizes: DataFrame, n_partitions: int, n_shards: int, seed: int
) -> DataFrame:
    """Sample the per-shard row `quotas` for each partition.

    `sizes` has at most `n_partitions` rows of `partition` and `count`. A partition's quotas sum to
    its count, and a shard's quotas sum to an equal share of all rows, with the first shards taking
    one extra row each to cover any remainder. Recursively bisecting the partitions distributes the
    sampling across tasks.
    """
    total_rows = _total_row_count(col("partitions"))
    shard_sizes = transform(
        sequence(lit(n_shards - 1), lit(0)),
        lambda offset: call_function("div", total_rows + offset, lit(n_shards)),
    )
    blocks = sizes.agg(
        sort_array(collect_list(struct("partition", "count"))).alias("partitions")
    ).withColumn("quotas", shard_sizes)
    halves = inline(_bisect_partitions(seed))
    for level in range((n_partitions - 1).bit_length()):
        if level and level % _LEVELS_PER_JOB == 0:
            n_tasks = min(2**level, get_shuffle_partitions(sizes.sparkSession))
            blocks = blocks.repartition(n_tasks, col("partitions")[0]["partition"])
        blocks = blocks.select(halves)
    return blocks.select(explode("partitions.partition").alias("partition"), "quotas")


def _assign_shards(
    df: DataFrame, matrix: DataFrame, n_partitions: int, n_shards: int
) -> DataFrame:
    """Assign each row to the `shard` whose quota range contains its `rank`, using binary search."""
    starts = aggregate(
        "quotas",
        array(lit(0)).cast("array<bigint>"),
        lambda acc, quota: array_append(acc, element_at(acc, -1) + quota),
    )
    offsets = stage(matrix.select("partition", starts.alias("starts")))
    lookup_bytes = 8 * (n_shards + 4) * n_partitions
    joined = join_lookup(
        df, offsets, ["partition"], hot_keys={}, lookup_bytes=lookup_bytes
    )
    joined = joined.withColumn("shard", lit(0))
    shard = col("shard")
    for bit in reversed(range((n_shards - 1).bit_length())):
        can_advance = get("starts", shard + 2**bit) <= col("rank")
        joined = joined.withColumn(
            "shard", when(can_advance, shard + 2**bit).otherwise(shard)
        )
    return joined.drop("starts")


def _permute_shards(
    df: DataFrame, n_shards: int, tasks_per_shard: int, seed: int
) -> DataFrame:
    """Assign a random `slot` within each shard. Each task sorts adjacent ranges of random keys.

    Each range starts with a null-key sentinel row whose `count` is the number of rows in the
    shard's earlier ranges. Sentinels are shuffled with the data, so computing slots needs no join,
    regardless of the number of tasks.
    """
    n_ranges = _RANGES_PER_TASK * tasks_per_shard
    key = deterministic_uniform(lit(seed), "partition", "rank")
    keyed = df.withColumns({"key": key, "stretch": floor(key * n_ranges)})

    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("stretch"))
    range_sizes = keyed.groupBy("shard", "stretch").count()
    sentinels = range_sizes.withColumn("count", running_count - col("count"))
    task = col("shard") * tasks_per_shard + (col("stretch") / _RANGES_PER_TASK).cast(
        "int"
    )
    range_window = Window.partitionBy("task", "stretch").orderBy(
        "key", "partition", "rank"
    )
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        keyed.withColumn("count", lit(1))
        .unionByName(sentinels, allowMissingColumns=True)
        .withColumn("task", task)
        .repartitionById(n_shards * tasks_per_shard, "task")
        .withColumn("slot", F.sum("count").over(running_window) - 1)
        .filter(isnotnull("key"))
    )


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a random `shard` and a `slot`, numbered consecutively from 0 per shard.

    Shard sizes differ by at most one row. Assignment ignores row content, so nulls, empty or long
    texts and duplicates are treated like any other row. Existing `shard` or `slot` columns are
    replaced, and empty input returns no rows. The result is deterministic for a given `seed` and
    input partitions. The permuted partitions are staged, so task retries give the same assignments.

    The output has as many partitions as the input, rounded up to a multiple of `n_shards`. They are
    roughly equal in size, and each contains consecutive slots of one shard.
    """
    require_positive("shards", n_shards)
    row_id = monotonically_increasing_id()
    permuted, stats = save_and_measure(
        stage,
        df.select(pack_row(), xxhash64(lit(seed), row_id).alias("key"))
        .sortWithinPartitions("key")
        .select(
            "row",
            spark_partition_id().alias("partition"),
            (row_id % 2**_ROW_BITS).alias("rank"),
        ),
        last=F.max("partition"),
    )
    n_partitions = (stats["last"] or 0) + 1
    matrix = communication_matrix(
        permuted.groupBy("partition").count(), n_partitions, n_shards, seed
    )
    assigned = _assign_shards(permuted, matrix, n_partitions, n_shards)
    sharded = _permute_shards(
        assigned, n_shards, math.ceil(n_partitions / n_shards), seed
    )
    return unpack_rows(sharded, ["shard", "slot"])


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the output of `shuffle_into_shards` to a new directory, partitioned by shard.

    Each Parquet file is sorted by slot. Returns a manifest with each file's `shard`, `file` name,
    `first_slot`, `last_slot`, `rows` and `bytes`, so a reader can resume at any slot. Empty shards
    produce no files.
    """
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )
    slots = sharded.sparkSession.read.schema("slot bigint, shard int").parquet(
        literal(path)
    )
    return (
        slots.select("shard", "slot", "_metadata.file_name", "_metadata.file_size")
        .groupBy("shard", col("file_name").alias("file"))
        .agg(
            F.min("slot").alias("first_slot"),
            F.max("slot").alias("last_slot"),
            count("*").alias("rows"),
            F.max("file_size").alias("bytes"),
        )
    )
