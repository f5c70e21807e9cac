"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve the input columns, whatever their names; the last adds `shard` and `slot`,
overwriting any existing columns with those names. Empty input produces empty output.

    spark-submit corpus_pipeline.py <data folder> <new output folder>
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from footfall.llm import decontamination, mixing, quality, queries, sharding, simhash
from footfall.session import build_session
from footfall.sources.scratch import delete_staged, stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within their language and source."""
    return quality.drop_low_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item; null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share of words."""
    weights = mixing.cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weights, queries.MIX_BUDGET, queries.MAX_EPOCHS)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle rows into shards of equal row count; each row, even a repeat, gets its own slot."""
    return sharding.shuffle_into_shards(docs, queries.SHARDS)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def _run_stages(
    spark: SparkSession, sf_dir: str, stages: list[tuple[str, Callable]]
) -> DataFrame:
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, transform in stages:
        result = stage(transform(spark, docs, sf_dir))
        delete_staged(docs)
        docs = result
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a data folder's `documents` table, staging each result as Parquet."""
    return _run_stages(spark, sf_dir, STAGES)


def main() -> None:
    """Run the pipeline and write its result as Parquet, with one folder per shard."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="the folder that holds the documents and benchmark tables"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    spark = build_session()
    # The last stage writes directly to the output to avoid staging another copy of the corpus.
    mixed_docs = _run_stages(spark, args.data, STAGES[:-1])
    manifest = sharding.write_shards(
        deal_into_shards(spark, mixed_docs, args.data), args.output
    )
    manifest.groupBy("shard").sum("rows", "bytes").orderBy("shard").show(queries.SHARDS)


if __name__ == "__main__":
    main()
