"""An exact nearest-neighbour join of texts of any length, for edit distances up to two.

*Blocking* filters out texts that cannot match. Each target is split into five chunks. Two edits
can affect at most two of them, so a matching text must contain the other three at nearly the same
offsets.

The remaining candidates are not compared pairwise either. Two texts within distance two share a
prefix up to a branch node of the trie of all texts, share a suffix from a branch node of the trie
of reversed texts, and need one edit at each. Every branch node has a *leader*, the text in its
subtree with the lowest hash, and a text diverges from the leader at only about log n of its branch
nodes. Edits are generated only there: delete the text's character, insert the leader's, or
substitute a wildcard to match another text that also diverges there. Two texts are within distance
two if and only if they can reach the same *variant* with at most two edits in total. Targets are
therefore reduced to the best one per variant, and queries are joined to them on the variant.

The work is linear in the length of a text, and the high-volume shuffles carry only ids and digests.
"""

import json
from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    bit_xor,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    from_json,
    lead,
    left,
    length,
    lit,
    md5,
    min_by,
    posexplode,
    reverse,
    right,
    split,
    struct,
    substr,
    unhex,
    when,
    xxhash64,
)

from footfall.scaling.hot_keys import (
    find_hot_keys_from_counts,
    join_lookup,
    get_shuffle_partitions,
)
from footfall.scaling.ordering import RangeSlices
from footfall.sources.scratch import stage

MAX_DISTANCE = 2
_NUM_CHUNKS = 5
# Edits at a branch node: (characters deleted, characters inserted from the leader, wildcards).
_EDITS = ((1, 0, 0), (0, 1, 0), (1, 1, 0), (1, 0, 1), (2, 0, 0), (0, 2, 0))


def _nested_array_literal(rows: list[list[int]]) -> Column:
    return from_json(lit(json.dumps(rows)), "array<array<int>>")


def _repartition_texts(texts_df: DataFrame) -> DataFrame:
    """Repartition before exploding, as Spark would size partitions by the much smaller input."""
    return texts_df.repartition(get_shuffle_partitions(texts_df.sparkSession), "id")


def _generate_blocking_keys(
    texts_df: DataFrame, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Generate each text's `block` keys for the given length changes of the two edited chunks."""
    edited_chunks = combinations(range(_NUM_CHUNKS), 2)
    layouts = [
        [*chunks, *deltas] for chunks, deltas in product(edited_chunks, length_deltas)
    ]
    first, second, first_delta, second_delta = (
        col("layout")[index] for index in range(4)
    )
    total_delta = first_delta + second_delta
    target_length = col("length") - total_delta

    def offset(chunk: Column) -> Column:
        return (target_length * chunk / _NUM_CHUNKS).cast("int")

    blocking_key = xxhash64(
        target_length,
        first,
        second,
        left("text", offset(first)),
        substr(
            "text",
            offset(first + 1) + first_delta + 1,
            offset(second) - offset(first + 1),
        ),
        substr("text", offset(second + 1) + total_delta + 1),
    )
    return (
        _repartition_texts(texts_df)
        .withColumn("length", length("text"))
        .withColumn("layout", explode(_nested_array_literal(layouts)))
        .filter(target_length >= 0)
        .select("id", "is_target", blocking_key.alias("block"))
    )


def _filter_match_candidates(texts_df: DataFrame) -> DataFrame:
    """Keep the texts that share a blocking key with a text on the other side of the join."""
    index_df = _generate_blocking_keys(texts_df.filter("is_target"), [(0, 0)])
    probes_df = _generate_blocking_keys(
        texts_df.filter(~col("is_target")), list(product((-1, 0, 1), repeat=2))
    )
    blocks_df = stage(index_df.union(probes_df))
    shared_df = stage(
        blocks_df.groupBy("block")
        .agg(_has_both_sides().alias("shared"), count("*").alias("count"))
        .filter("shared")
    )
    hot_keys = find_hot_keys_from_counts(shared_df, ["block"])
    candidates_df = join_lookup(
        blocks_df, shared_df, ["block"], "left_semi", hot_keys=hot_keys
    )
    return texts_df.join(candidates_df.select("id").distinct(), "id", "left_semi")


def _has_both_sides() -> Column:
    return bool_or("is_target") & ~bool_and("is_target")


def _build_trie_paths(texts_df: DataFrame) -> DataFrame:
    """Return each text's `node` and the two characters `ahead` at every `depth` of both tries.

    Nodes are identified by a running hash, so no prefix is hashed twice.
    """
    window = Window.partitionBy("id", "from_end").orderBy("depth")
    prefix_window = window.rowsBetween(Window.unboundedPreceding, -1)
    node = xxhash64("from_end", bit_xor(xxhash64("depth", "next")).over(prefix_window))
    characters = array_append(array_remove(split("reading", ""), ""), "")
    directions = posexplode(array("text", reverse("text"))).alias("from_end", "reading")
    return (
        _repartition_texts(texts_df)
        .select("id", "is_target", directions)
        .select(
            "id", "is_target", "from_end", posexplode(characters).alias("depth", "next")
        )
        .withColumns(
            {"node": node, "ahead": concat("next", lead("next", 1, "").over(window))}
        )
    )


def _generate_branch_edits(texts_df: DataFrame) -> DataFrame:
    """Collect, per `id`, the `heads` and `tails` edits where a text diverges from the leader."""
    paths_df = stage(_build_trie_paths(texts_df))
    is_branch = F.min(xxhash64("next")) != F.max(xxhash64("next"))
    branches_df = stage(
        paths_df.groupBy("node")
        .agg(
            (_has_both_sides() & is_branch).alias("forks"),
            min_by("id", xxhash64("id")).alias("leader"),
            count("*").alias("count"),
        )
        .filter("forks")
    )
    lookahead_df = paths_df.select(
        "node", col("id").alias("leader"), col("ahead").alias("lead")
    )
    leaders_df = branches_df.join(lookahead_df, ["node", "leader"]).select(
        "node", "lead"
    )

    def build_edit(deleted: int, inserted: int, wildcards: int) -> Column:
        added = lit("?") if wildcards else left("lead", lit(inserted))
        cost = max(deleted, inserted)
        fields = {
            "dropped": deleted,
            "added": added,
            "cost": cost,
            "wildcards": wildcards,
        }
        edit = struct(
            "depth", *(lit(value).alias(name) for name, value in fields.items())
        )
        is_valid = (length("ahead") >= deleted) & (length("lead") >= inserted)
        # Two adjacent edits only need to be generated in one direction.
        return when(is_valid & (cost + col("from_end") <= MAX_DISTANCE), edit)

    heads, tails = (
        collect_list(when(col("from_end") == n, col("edit"))) for n in (0, 1)
    )
    return (
        join_lookup(
            paths_df,
            leaders_df,
            ["node"],
            hot_keys=find_hot_keys_from_counts(branches_df, ["node"]),
        )
        .filter(col("next") != left("lead", lit(1)))
        .withColumn("edit", explode(array(*(build_edit(*spec) for spec in _EDITS))))
        .groupBy("id")
        .agg(heads.alias("heads"), tails.alias("tails"))
    )


def _generate_variants(texts_df: DataFrame) -> DataFrame:
    """Generate each text's `variant` digests, with their edit `cost` and number of `wildcards`."""
    noop_edit = expr(
        "struct(0 AS depth, 0 AS dropped, '' AS added, 0 AS cost, 0 AS wildcards)"
    )

    def explode_edits(edits_col: str) -> Column:
        return explode(coalesce(array_append(edits_col, noop_edit), array(noop_edit)))

    head, tail = col("head"), col("tail")
    start = head["depth"] + head["dropped"]
    end = col("length") - tail["depth"] - tail["dropped"]
    variant = concat(
        concat_ws(
            ",", *((edit["depth"] + 1) * edit["wildcards"] for edit in (head, tail))
        ),
        lit(":"),
        left("text", head["depth"]),
        head["added"],
        substr("text", start + 1, end - start),
        tail["added"],
        right("text", tail["depth"]),
    )
    return (
        _repartition_texts(texts_df)
        .withColumn("length", length("text"))
        .withColumn("head", explode_edits("heads"))
        .withColumn("tail", explode_edits("tails"))
        .withColumns({name: head[name] + tail[name] for name in ("cost", "wildcards")})
        .filter((start <= end) & (col("cost") <= MAX_DISTANCE))
        .select("id", "cost", "wildcards", explode(array(variant)).alias("variant"))
        .withColumn("variant", unhex(md5("variant")))
    )


def find_nearest_texts(queries_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Return the `nearest` target and its `distance` for each query with one within distance two.

    Both inputs need `text` and `weight` columns, and `text` must be unique across both. Distance
    counts edits of single code points. Ties are broken by highest weight, then code point order.
    """
    all_df = queries_df.withColumn("is_target", lit(False)).unionByName(
        targets_df.withColumn("is_target", lit(True))
    )
    # Assign ids in tie-break order, so the best of several targets has the lowest id.
    all_df = all_df.withColumn("lightness", -col("weight"))
    ranked_df = RangeSlices.of(all_df, [], ["lightness", "text"]).with_running_sum(
        all_df, id=lit(1)
    )
    ranked_df = stage(ranked_df.select("id", "is_target", "text", "weight"))
    candidates_df = stage(_filter_match_candidates(ranked_df))
    edits_df = stage(
        candidates_df.join(_generate_branch_edits(candidates_df), "id", "left")
    )

    target_variants_df = (
        _generate_variants(edits_df.filter("is_target"))
        .groupBy("variant", (col("cost") - col("wildcards")).alias("further_cost"))
        .agg(F.min("id").alias("target_id"))
    )
    query_variants_df = stage(_generate_variants(edits_df.filter(~col("is_target"))))
    distance = (col("cost") + col("further_cost")).alias("distance")
    best_df = (
        join_lookup(query_variants_df, target_variants_df, ["variant"])
        .filter(distance <= MAX_DISTANCE)
        .groupBy("id")
        .agg(F.min(struct(distance, "target_id")).alias("best"))
        .select("id", "best.*")
    )
    nearest_df = candidates_df.select(
        col("id").alias("target_id"), col("text").alias("nearest")
    )
    matched_df = candidates_df.join(best_df, "id").join(nearest_df, "target_id")
    return matched_df.select("text", "weight", "nearest", "distance")
