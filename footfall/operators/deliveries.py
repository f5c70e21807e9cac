"""Log file deliveries (uploads): latest versions, per-server summaries and overlap detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    length,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from footfall.functions import http
from footfall.operators import parsing
from footfall.operators.summary import summarise_traffic
from footfall.scaling.hot_keys import join_lookup, get_shuffle_partitions
from footfall.scaling.ranking import top_rows_per_group
from footfall.sources.scratch import checkpoint, save_and_measure, stage

_DELIVERIES_PER_SALT = 32


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each file name, breaking ties by highest id."""
    newest_first = [desc("delivered_at"), desc("delivery_id")]
    return top_rows_per_group(deliveries, ["file_name"], newest_first, 1).drop("rank")


def summarise_by_server(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Summarise traffic per server, using the latest delivery of each file."""
    server_lookup = get_latest_deliveries(deliveries).select(
        "delivery_id", http.server_label()
    )
    server_lookup, stats = save_and_measure(
        stage, server_lookup, bytes=F.sum(length("server_name") + 24)
    )
    server_lines = join_lookup(
        lines, server_lookup, ["delivery_id"], lookup_bytes=stats["bytes"] or 0
    )
    parsed = parsing.parse_access_log(server_lines)
    summaries = summarise_traffic(
        parsing.filter_non_blank(parsed),
        by=["server_name"],
        top_n=1,
        position=["line_id"],
    ).select(
        "server_name",
        col("total_records").alias("valid_lines"),
        "malformed_lines",
        col("successful_responses").alias("successful"),
        get("top_get_paths", 0)["path"].alias("top_get_path"),
        col("busiest_day.date").alias("busiest_date"),
        col("response_size_bytes.average").alias("mean_size"),
    )
    servers = server_lookup.select("server_name").distinct()
    count_cols = ["valid_lines", "malformed_lines", "successful"]
    return servers.join(summaries, "server_name", "left").fillna(0, count_cols)


def _group_lines_into_blocks(line_hashes: DataFrame) -> DataFrame:
    """Return each delivery's *blocks*: sets of lines that occur in exactly the same deliveries.

    A file delivered many times is one block, whatever its length. Lines are grouped by a 128-bit
    fingerprint of their delivery ids, and the smallest line digest is the block id. `holders` is
    the number of deliveries containing the block. Lines unique to one delivery are excluded.
    """
    fingerprint = [bit_xor(xxhash64(lit(seed), "delivery_id")) for seed in (1, 2)]
    blocks = (
        line_hashes.groupBy("digest")
        .agg(count("*").alias("holders"), struct(*fingerprint).alias("fingerprint"))
        .filter(col("holders") > 1)
        .groupBy("holders", "fingerprint")
        .agg(F.min("digest").alias("digest"), count("*").alias("lines"))
    )
    return join_lookup(line_hashes, blocks, ["digest"]).select(
        "delivery_id", col("digest").alias("block"), "holders", "lines"
    )


def _compute_probe_limits(
    blocks: DataFrame, sizes: DataFrame, min_share: float
) -> DataFrame:
    """Return each delivery's `size` and `probe_limit`, the maximum `holders` of a block to probe.

    More frequent blocks total less than `min_share` of the delivery, so any larger matching
    delivery must share a block within the limit. The limit is null if too few lines are shared.
    """
    by_frequency = blocks.groupBy("delivery_id", "holders").agg(
        F.sum("lines").alias("lines")
    )
    # Each window partition has one row per distinct `holders` value, regardless of line count.
    cum_lines = F.sum("lines").over(
        Window.partitionBy("delivery_id").orderBy(desc("holders"))
    )
    meets_threshold = col("as_common") / col("size") >= min_share
    return (
        by_frequency.withColumn("as_common", cum_lines)
        .join(sizes, "delivery_id")
        .groupBy("delivery_id", "size")
        .agg(F.max(when(meets_threshold, col("holders"))).alias("probe_limit"))
    )


def _count_shared_lines(blocks: DataFrame) -> DataFrame:
    """Count `shared_lines` for each (`smaller`, `larger`) delivery pair sharing a probed block."""
    delivery = struct("size", "delivery_id")
    is_probed = col("holders") <= col("probe_limit")
    smaller_blocks = blocks.withColumn("smaller", delivery)
    larger_blocks = blocks.withColumn("larger", delivery)
    # A block's join cost grows with its delivery count, so scale its salt buckets to limit skew.
    num_salts = ceil(col("holders") / _DELIVERIES_PER_SALT)
    probes = smaller_blocks.filter(is_probed).select(
        "smaller",
        "block",
        "lines",
        explode(sequence(lit(0), num_salts - 1)).alias("salt"),
    )
    candidates = checkpoint(
        larger_blocks.select(
            "larger", "block", pmod(xxhash64("delivery_id"), num_salts).alias("salt")
        )
        .repartition(get_shuffle_partitions(blocks.sparkSession), "block", "salt")
        .join(probes, ["block", "salt"])
        .filter(col("smaller") < col("larger"))
        .groupBy("smaller", "larger")
        .agg(F.sum("lines").alias("lines"))
    )
    unprobed = smaller_blocks.filter(~is_probed).select("smaller", "block", "lines")
    to_check = join_lookup(candidates.drop("lines"), unprobed, ["smaller"])
    unprobed_matches = join_lookup(
        to_check, larger_blocks, ["larger", "block"], "left_semi"
    )
    return (
        candidates.unionByName(unprobed_matches.select(*candidates.columns))
        .groupBy("smaller", "larger")
        .agg(F.sum("lines").alias("shared_lines"))
    )


def find_overlapping_deliveries(
    lines: DataFrame, deliveries: DataFrame, min_share: float = 0.5
) -> DataFrame:
    """Find delivery pairs sharing at least `min_share` of the smaller one's distinct valid lines.

    This is an exact containment join with prefix filtering: candidates are generated only from each
    delivery's rarest lines, so a line common to most deliveries does not create pairs by itself.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"min_share must be above 0 and at most 1, got {min_share}")
    valid = parsing.parse_access_log(lines).filter(col("outcome") == parsing.VALID)
    digest = unhex(sha2("line", 256)).alias("digest")
    line_hashes = stage(valid.select("delivery_id", digest).distinct())
    sizes = line_hashes.groupBy("delivery_id").agg(count("*").alias("size"))
    blocks = checkpoint(_group_lines_into_blocks(line_hashes))
    limits = _compute_probe_limits(blocks, sizes, min_share)
    blocks_with_limits = checkpoint(join_lookup(blocks, limits, ["delivery_id"]))

    smaller = col("smaller")
    larger = col("larger")
    in_id_order = smaller["delivery_id"] < larger["delivery_id"]
    first = when(in_id_order, smaller).otherwise(larger)
    second = when(in_id_order, larger).otherwise(smaller)
    pairs = checkpoint(
        _count_shared_lines(blocks_with_limits)
        .filter(col("shared_lines") / smaller["size"] >= min_share)
        .select(
            first["delivery_id"].alias("first_delivery_id"),
            second["delivery_id"].alias("second_delivery_id"),
            "shared_lines",
            first["size"].alias("first_lines"),
            second["size"].alias("second_lines"),
        )
    )
    named_pairs = pairs
    for side in ("first", "second"):
        file_names = deliveries.select("delivery_id", "file_name").toDF(
            f"{side}_delivery_id", side
        )
        named_pairs = join_lookup(
            named_pairs, file_names, [f"{side}_delivery_id"], "left"
        )
    same_name = coalesce(col("first") == col("second"), lit(False))
    return named_pairs.select(*pairs.columns, same_name.alias("same_name"))
