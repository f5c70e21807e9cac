"""Incrementally maintain a table of failed requests and their first successful retry, if any.

A retry may arrive before or long after its failure, so successes are stored as well. Each
micro-batch reads only the hourly partitions within the retry window of its messages, and appends
its new failures along with stored failures for which it finds an earlier retry.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    unix_seconds,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from footfall.errors import require_positive
from footfall.functions import clock, http
from footfall.operators.parsing import parse_records
from footfall.scaling.hot_keys import join_lookup
from footfall.sources.scratch import cached
from footfall.sources.store import Batch, Store, Table
from footfall.streaming.runner import maintain

_WINDOWS_PER_BUCKET = 12
_REQUEST_KEY = ["host", "method", "path"]
_ATTEMPT_SCHEMA = {
    "message_id": "bigint",
    **dict.fromkeys(_REQUEST_KEY, "string"),
    "ts": "timestamp",
}


def _get_earliest_retries(failures: DataFrame) -> DataFrame:
    retry = when(isnotnull("recovery_id"), struct("wait_seconds", "recovery_id"))
    return (
        failures.groupBy(*_ATTEMPT_SCHEMA)
        .agg(F.min(retry).alias("retry"))
        .select(*_ATTEMPT_SCHEMA, "retry.*")
    )


SUCCESSES = Table("successes", _ATTEMPT_SCHEMA, period=lambda: clock.utc_hour("ts"))
FAILURES = Table(
    "failures",
    {**_ATTEMPT_SCHEMA, "recovery_id": "bigint", "wait_seconds": "bigint"},
    period=lambda: clock.utc_hour("ts"),
    fold=_get_earliest_retries,
)


def _time_bucket(patience: int, offset_seconds: int = 0) -> Column:
    return clock.period_number(
        clock.add_seconds("ts", offset_seconds), patience * _WINDOWS_PER_BUCKET
    )


def match_recoveries(
    failures: DataFrame, successes: DataFrame, patience: int
) -> DataFrame:
    """Match each failure to the next success with the same request key within `patience` seconds.

    To avoid a many-to-many join, attempts are aggregated to one row per request key and second, then
    searched with a window per time bucket. Rows near a bucket's start are copied to the previous one.
    """
    epoch_seconds = unix_seconds("ts")
    lookahead_window = (
        Window.partitionBy(*_REQUEST_KEY, "block")
        .orderBy(desc("ts"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    success = when(col("id").isNotNull(), struct(epoch_seconds.alias("second"), "id"))
    recoveries = (
        successes.unionByName(
            failures.select(*_REQUEST_KEY, "ts"), allowMissingColumns=True
        )
        .groupBy(*_REQUEST_KEY, "ts")
        .agg(
            F.min("message_id").alias("id"),
            bool_or(isnull("message_id")).alias("failed"),
        )
        .withColumn(
            "block",
            explode(
                sequence(_time_bucket(patience, -patience), _time_bucket(patience))
            ),
        )
        .withColumn("next", F.min(success).over(lookahead_window))
        .filter(col("failed") & (col("block") == _time_bucket(patience)))
        .withColumn("wait_seconds", col("next.second") - epoch_seconds)
        .filter(col("wait_seconds") <= patience)
        .select(
            *_REQUEST_KEY, "ts", col("next.id").alias("recovery_id"), "wait_seconds"
        )
    )
    return join_lookup(failures, recoveries, [*_REQUEST_KEY, "ts"], "left")


def _read_candidate_rows(
    store: Store, table: Table, attempts: DataFrame, seconds: int
) -> DataFrame:
    """Read stored rows that may share an attempt's request key and fall within `seconds` of it."""
    offsets = [*range(0, seconds, clock.HOUR if seconds > 0 else -clock.HOUR), seconds]
    probes = attempts.withColumn(
        "ts", explode(array(*(clock.add_seconds("ts", n) for n in offsets)))
    )
    join_key = xxhash64(*_REQUEST_KEY, _time_bucket(abs(seconds)))
    stored = store.read(table, store.periods_touched(table, probes))
    return stored.join(
        probes.select(join_key.alias("slot")).distinct(),
        join_key == col("slot"),
        "semi",
    )


def start_failure_recoveries(
    feed: DataFrame,
    output: str,
    every: str | None = None,
    patience: int = 5 * clock.MINUTE,
) -> StreamingQuery:
    """Maintain `FAILURES`: every server error, with the same client's first successful retry."""
    require_positive("patience", patience)

    def process_batch(attempts: DataFrame, store: Store, batch: Batch) -> None:
        new_failures = attempts.filter("failed").select(*_ATTEMPT_SCHEMA)
        new_successes = attempts.filter(~col("failed")).select(*_ATTEMPT_SCHEMA)
        stored_failures = _read_candidate_rows(
            store, FAILURES, new_successes, -patience
        ).select(*_ATTEMPT_SCHEMA)
        successes = new_successes.union(
            _read_candidate_rows(store, SUCCESSES, new_failures, patience)
        )
        flagged_failures = new_failures.withColumn("is_new", lit(True))
        with cached(
            flagged_failures.unionByName(stored_failures, allowMissingColumns=True)
        ) as failures:
            matched = match_recoveries(failures, successes, patience)
            batch.append(
                FAILURES, matched.filter(col("is_new") | isnotnull("recovery_id"))
            )
        batch.append(SUCCESSES, new_successes)

    records = parse_records(feed).filter(
        http.is_server_error() | col("status").between(200, 399)
    )
    columns = [*_REQUEST_KEY, "ts", http.is_server_error().alias("failed")]
    return maintain(records, columns, output, process_batch, every)
