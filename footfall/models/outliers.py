"""Anomalous host detection using a histogram-based outlier score (HBOS)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    element_at,
    explode,
    floor,
    lit,
    log2,
    map_from_arrays,
    transform,
)

from footfall.models.features import COUNT_FEATURES, SHARE_FEATURES, host_features
from footfall.scaling.ordering import RangeSlices
from footfall.sources.scratch import checkpoint, save_and_measure

_FEATURES = [*COUNT_FEATURES, *SHARE_FEATURES]
_SHARE_BINS = 10
# Counts are 64-bit and binned by powers of two, so no feature needs more than 64 bins.
_BINS_PER_FEATURE = 64


def _feature_bin_ids() -> Column:
    """Return an array with each feature's histogram bin id, unique across features."""
    bins = [log2(name) for name in COUNT_FEATURES]
    bins += [col(name) * _SHARE_BINS for name in SHARE_FEATURES]
    return array(
        *(floor(value) + n * _BINS_PER_FEATURE for n, value in enumerate(bins))
    )


def rank_outlier_hosts(records: DataFrame) -> DataFrame:
    """Rank all hosts by descending outlier score and report the top contributing feature.

    Each feature's surprisal is `-log2` of the fraction of hosts in the same histogram bin, and
    `score` is the sum in bits. The method is unsupervised and non-parametric.
    """
    hosts, stats = save_and_measure(
        checkpoint, host_features(records).withColumn("cells", _feature_bin_ids())
    )
    bin_ids = hosts.select(explode("cells").alias("cell"))
    histogram = dict(bin_ids.groupBy("cell").count().collect())
    bin_counts = map_from_arrays(
        lit(list(histogram)).cast("array<bigint>"),
        lit(list(histogram.values())).cast("array<bigint>"),
    )
    surprisals = transform(
        "cells", lambda bin_id: log2(stats["count"] / bin_counts[bin_id])
    )
    top_feature_index = array_position("surprises", array_max("surprises")).cast("int")
    scored = checkpoint(
        hosts.withColumn("surprises", surprisals)
        .select(
            "host",
            aggregate("surprises", lit(0.0), lambda acc, x: acc + x).alias("score"),
            "requests",
            element_at(lit(_FEATURES), top_feature_index).alias("main_signal"),
            element_at(array(*_FEATURES), top_feature_index).alias("signal_value"),
        )
        .withColumn("ordinariness", -col("score"))
    )
    ranked = RangeSlices.of(scored, [], ["ordinariness", "host"]).with_running_sum(
        scored, rank=lit(1)
    )
    return ranked.select(
        "rank", "host", "score", "requests", "main_signal", "signal_value"
    )
