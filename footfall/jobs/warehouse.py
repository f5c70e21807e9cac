"""A star schema of requests: a fact table with surrogate keys to host and path dimensions.

Surrogate keys are consecutive from 1 and never change. Loads are append-only and write all three
tables in one commit.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length

from footfall.scaling.frequent_keys import (
    filter_lookup_to_frequent_keys,
    join_with_partial_broadcast,
)
from footfall.scaling.ordering import RangeSlices
from footfall.sources.scratch import stage
from footfall.sources.store import Snapshot, Store, Table

DIMENSIONS = {
    name: Table(f"{name}s", {f"{name}_key": "bigint", name: "string"})
    for name in ("host", "path")
}
FACTS = Table(
    "requests",
    {
        "source": "string",
        "source_id": "bigint",
        "host_key": "bigint",
        "path_key": "bigint",
        "ts": "timestamp",
        "request_date": "date",
        "method": "string",
        "status": "int",
        "size": "bigint",
    },
    period=lambda: col("request_date"),
)


def _build_new_dimension_rows(
    records: DataFrame, known: DataFrame, column: str
) -> DataFrame:
    """Assign the next surrogate keys to the values of `column` missing from dimension `known`."""
    new_values = stage(
        records.select(column).distinct().join(known, column, "left_anti")
    )
    numbered = RangeSlices.of(new_values, [], [column]).with_running_sum(
        new_values, number=lit(1)
    )
    return numbered.withColumn(f"{column}_key", col("number") + known.count())


def _join_dimensions(
    facts: DataFrame, snapshot: Snapshot, *join_keys: str
) -> DataFrame:
    """Join the dimensions to the facts in order, each on its natural or surrogate key."""
    joined = facts
    for join_key in join_keys:
        name = join_key.removesuffix("_key")
        dimension = snapshot.read(DIMENSIONS[name])
        frequent_rows = filter_lookup_to_frequent_keys(
            facts, dimension, join_key, octet_length(name)
        )
        joined = join_with_partial_broadcast(joined, dimension, frequent_rows, join_key)
    return joined


def load_requests(records: DataFrame, root: str, source: str, id_column: str) -> bool:
    """Append records from `source` to the fact table, using `id_column` as `source_id`.

    Returns False without writing anything if a source with this name is already loaded.
    """
    store = Store(records.sparkSession, root)
    if store.has_batch(source):
        return False
    requests = records.withColumn("source_id", col(id_column))
    with store.batch(source) as txn:
        for name, table in DIMENSIONS.items():
            txn.append(
                table, _build_new_dimension_rows(requests, store.read(table), name)
            )
        # Most hosts are rare, so most rows shuffle by host. Join path first to drop its text early.
        facts = _join_dimensions(requests, txn, "path", "host")
        txn.append(FACTS, facts.withColumn("source", lit(source)))
    return True


def read_requests(spark: SparkSession, root: str) -> DataFrame:
    """Read the fact table, with each surrogate key followed by its dimension value."""
    store = Store(spark, root)
    columns = (
        column for name in FACTS.schema for column in (name, name.removesuffix("_key"))
    )
    requests = _join_dimensions(store.read(FACTS), store, "host_key", "path_key")
    return requests.select(*dict.fromkeys(columns))
