"""Mix sources to target weights using pivotal sampling (dependent rounding).

If a source's target is r times its size, each document gets floor(r) copies, plus one more with
probability r - floor(r). Independent sampling would miss the target by a random margin. Instead,
documents are paired and their mass (expected extra words) is redistributed without bias until one
is selected or rejected. The other carries the residual mass into the next pair, and the last
undecided document in a node moves up a reduction tree. Inclusion probabilities are preserved, and
each source ends within one document of its target.

The implementation uses only built-in Spark expressions, and no task processes more than a few
hundred documents from one source at a time.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from footfall.llm.rows import document_key, pack_row, deterministic_uniform, unpack_rows
from footfall.llm.words import count_words
from footfall.scaling.hot_keys import find_hot_keys_from_counts, join_lookup
from footfall.scaling.ordering import RangeSlices
from footfall.sources.scratch import save_and_measure, stage

FAN_IN = 128
# Give empty documents a small positive sampling weight so they are sampled like any other.
_LEAST_STAKE = 1e-3


def _source_key() -> Column:
    """Return a non-null source key that sorts by code point, with the null source last."""
    name = col("source").cast("string")
    return struct(name.isNull().alias("unknown"), coalesce(name, lit("")).alias("name"))


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin by code point with nulls last."""
    sources = stage(
        docs.select("source").distinct().withColumn("origin", _source_key())
    )
    ranked = RangeSlices.of(sources, [], ["origin"]).with_running_sum(
        sources, rank=lit(1)
    )
    index = ((col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", lit([float(value) for value in cycle])[index].alias("weight")
    )


def _allocate_targets(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Allocate `total` in proportion to `weight`, redistributing any excess over a source's cap.

    This is water-filling: sources reach their caps in order of cap per unit weight. Assuming that
    all earlier sources are capped gives each source a candidate number of words per unit weight,
    and the true value is the largest candidate.
    """
    size = col("source_size")
    weight = col("weight")
    eligible = sources.filter(weight > 0).withColumn(
        "capped_at", try_divide(size, weight)
    )
    running_totals = RangeSlices.of(
        eligible, [], ["capped_at", "origin"]
    ).with_running_sum(eligible, sizes=size, weights=weight)
    remaining_budget = total - max_epochs * (col("sizes") - size)
    remaining_weight = col("weights_overall") - col("weights") + weight
    (fill_level,) = running_totals.agg(
        F.max(remaining_budget / remaining_weight)
    ).first()
    return sources.withColumn(
        "target", least(max_epochs * size, weight * (fill_level or 0.0))
    )


def _pivotal_step(state: Column, challenger: Column) -> Column:
    """Transfer mass between the current pivot and `challenger` to select or reject one of them."""
    pivot = state["holder"]
    mass = pivot["mass"] + challenger["mass"]
    upper = least(pivot["stake"], mass)
    lower = greatest(mass - challenger["stake"], lit(0.0))

    def transfer(recipient: Column, donor: Column) -> Column:
        recipient_selected = struct(
            donor.withField("mass", mass - recipient["stake"]).alias("holder"),
            array_append(state["winners"], recipient["place"]).alias("winners"),
        )
        donor_rejected = struct(
            recipient.withField("mass", mass).alias("holder"),
            state["winners"].alias("winners"),
        )
        return when(mass >= recipient["stake"], recipient_selected).otherwise(
            donor_rejected
        )

    # This probability preserves the expected mass of both documents.
    pivot_gains = challenger["luck"] * (upper - lower) < pivot["mass"] - lower
    return when(pivot_gains, transfer(pivot, challenger)).otherwise(
        transfer(challenger, pivot)
    )


def _sample_level(undecided: DataFrame, level: int) -> DataFrame:
    """Sample within each `node`. The final pivot moves to the parent node with a null `extra`."""

    def to_candidate(member: Column, index: Column) -> Column:
        return struct(
            index.alias("place"),
            member["stake"].alias("stake"),
            member["mass"].alias("mass"),
            deterministic_uniform(member["ticket"], lit(level)).alias("luck"),
        )

    members = sort_array(collect_list(struct("ticket", "stake", "mass", "unit")))
    pool = col("field")
    initial = struct(
        pool[0].alias("holder"), array().cast("array<int>").alias("winners")
    )
    is_decided = col("place") != col("end.holder.place")
    return (
        undecided.groupBy("origin", "node")
        .agg(members.alias("members"))
        .withColumn("field", transform("members", to_candidate))
        .withColumn(
            "end", aggregate(F.slice(pool, 2, F.size(pool)), initial, _pivotal_step)
        )
        .select("origin", "node", "end", posexplode("members").alias("place", "member"))
        .select(
            "origin",
            floor(col("node") / FAN_IN).alias("node"),
            "member.ticket",
            "member.stake",
            "end.holder.mass",
            "member.unit",
            when(is_decided, array_contains("end.winners", col("place"))).alias(
                "extra"
            ),
        )
    )


def _pivotal_sample(undecided: DataFrame, max_per_source: int) -> DataFrame:
    """Determine whether each `unit` gets an `extra` copy."""
    decided = []
    while not decided or max_per_source > 1:
        sampled = stage(_sample_level(undecided, len(decided)))
        decided.append(sampled.filter(col("extra").isNotNull()))
        undecided = sampled.filter(col("extra").isNull())
        max_per_source = math.ceil(max_per_source / FAN_IN)
    last_draw = deterministic_uniform("ticket", lit(len(decided))) * col("stake") < col(
        "mass"
    )
    return reduce(DataFrame.union, decided, undecided.withColumn("extra", last_draw))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Compute the `copies` of each document needed for its `source` to reach its word target.

    A total of `budget` times the corpus word count is allocated to sources in proportion to their
    `weight` in `weights`. Each source is capped at `max_epochs` times its own word count, and the
    excess is redistributed. The output has `doc_id`, `source`, `size`, `source_size`, `target`,
    `copies`, `taken` (size times copies) and the `document` key. It depends only on the data and
    `seed`.

    A null source is treated as a separate source. Sources without a positive weight get no copies,
    and a source with several weights uses the highest. Null text has size 0. Rows with the same id,
    text and source all count towards the source size but are sampled as one unit, producing one row
    with their count in `repeats`. Documents are never split, regardless of length. Other columns
    are ignored, and empty input returns an empty plan.
    """
    if budget < 0 or max_epochs < 0:
        raise ValueError("budget and max_epochs cannot be negative")
    words = col("size") * col("repeats")
    units, totals = save_and_measure(
        stage,
        docs.select(document_key(), "source", count_words("text").alias("size"))
        .groupBy("document", "source", "size")
        .agg(count("*").alias("repeats"))
        .withColumn("origin", _source_key()),
        words=F.sum(words),
    )
    sizes = units.groupBy("origin").agg(
        F.sum(words).alias("source_size"), count("*").alias("count")
    )
    lookup = weights.groupBy(_source_key().alias("origin")).agg(
        F.max("weight").alias("weight")
    )
    sources, max_counts = save_and_measure(
        stage,
        sizes.join(lookup, "origin", "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        ),
        units=F.max("count"),
    )
    targets = _allocate_targets(
        sources, budget * (totals["words"] or 0), float(max_epochs)
    )

    epochs = coalesce(try_divide("target", "source_size"), lit(0.0))
    doc_hash = xxhash64(lit(seed), "document")
    max_mass = greatest(words, lit(_LEAST_STAKE))
    unit_columns = ["source", "size", "source_size", "target", "repeats", "document"]
    leaves = join_lookup(
        units,
        targets,
        ["origin"],
        hot_keys=find_hot_keys_from_counts(sources, ["origin"]),
    )
    leaves = leaves.select(
        "origin",
        pmod(doc_hash, ceil(col("count") / FAN_IN)).alias("node"),
        doc_hash.alias("ticket"),
        max_mass.alias("stake"),
        (max_mass * (epochs % 1)).alias("mass"),
        struct(*unit_columns).alias("unit"),
    )
    copies = floor(epochs) + col("extra").cast("int")
    return (
        _pivotal_sample(leaves, max_counts["units"] or 0)
        .select("unit.document.doc_id", "unit.*", "extra")
        .withColumns({"copies": copies, "taken": copies * col("size")})
        .drop("extra")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row by its number of `copies` from `plan_mix`, preserving all columns."""
    plan = plan_mix(docs, weights, budget, max_epochs, seed).filter(col("copies") > 0)
    source_key = _source_key().alias("origin")
    selected = docs.select(document_key(), source_key, pack_row()).join(
        plan.select("document", source_key, "copies"), ["document", "origin"]
    )
    return unpack_rows(selected.select("row", explode(sequence(lit(1), "copies"))))
