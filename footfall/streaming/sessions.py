"""Streaming sessionisation in which late data can extend or merge existing client sessions.

Spark's session windows need a watermark, which would drop late data. The stored table serves as
the state instead: each micro-batch is aggregated into spans and merged with the sessions it affects.
Only the merged sessions are written, plus a negated retraction row for each session they replace.
"""

from bisect import bisect_left, bisect_right

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    floor,
    greatest,
    lit,
    log,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from footfall.functions import clock, http
from footfall.operators.parsing import parse_records
from footfall.operators.sessions import (
    SESSION_GAP,
    aggregate_activity_spans,
    merge_spans,
)
from footfall.sources.scratch import cached
from footfall.sources.store import Batch, Store, Table, summed_by
from footfall.streaming.runner import maintain

_PERIOD_GROWTH_FACTOR = 8


def _storage_period() -> Column:
    """Return a session's partition key, e.g. `8h56090` if it ends in 8-hour bucket number 56090.

    Buckets are 1, 8, 64 or more hours wide, and at least as long as their sessions. A request can
    therefore affect only neighbouring buckets, regardless of its age or the session's duration.
    """
    hours = (unix_seconds("last_ts") - unix_seconds("first_ts")) / clock.HOUR
    width = F.pow(
        _PERIOD_GROWTH_FACTOR,
        ceil(log(float(_PERIOD_GROWTH_FACTOR), greatest(hours, lit(1.0)))),
    )
    bucket = floor(clock.period_number("last_ts", clock.HOUR) / width)
    return concat_ws("h", width.cast("bigint"), bucket)


SESSIONS = Table(
    "sessions",
    {
        "host": "string",
        "first_ts": "timestamp",
        "last_ts": "timestamp",
        "requests": "bigint",
        "total_bytes": "bigint",
    },
    period=_storage_period,
    fold=lambda rows: summed_by("host", "first_ts", "last_ts")(rows).filter(
        "requests != 0"
    ),
)


def _find_candidate_periods(store: Store, requests: DataFrame, gap: int) -> list[str]:
    if not store.periods(SESSIONS):
        return []
    active_hours = requests.select(clock.period_number("ts", clock.HOUR)).distinct()
    hours = sorted(hour for (hour,) in active_hours.collect())
    margin = gap // clock.HOUR + 1

    def is_candidate(period: str) -> bool:
        width, bucket = map(int, period.split("h"))
        first_hour = (bucket - 1) * width - margin
        last_hour = (bucket + 1) * width - 1 + margin
        return bisect_left(hours, first_hour) < bisect_right(hours, last_hour)

    return list(filter(is_candidate, store.periods(SESSIONS)))


def _read_affected_sessions(store: Store, requests: DataFrame, gap: int) -> DataFrame:
    """Read stored sessions within `gap` seconds of the time range of their host's new requests."""
    bounds = requests.groupBy("host").agg(
        clock.add_seconds(F.min("ts"), -gap).alias("since"),
        clock.add_seconds(F.max("ts"), gap).alias("until"),
    )
    overlaps = (col("last_ts") >= col("since")) & (col("first_ts") <= col("until"))
    stored = store.read(SESSIONS, _find_candidate_periods(store, requests, gap))
    return stored.join(
        bounds, (stored["host"] == bounds["host"]) & overlaps, "left_semi"
    )


def start_host_sessions(
    feed: DataFrame, output: str, every: str | None = None, gap: int = SESSION_GAP
) -> StreamingQuery:
    """Maintain `SESSIONS`, including open sessions and retracting superseded rows."""
    negated_metrics = {name: -col(name) for name in ("requests", "total_bytes")}

    def process_batch(requests: DataFrame, store: Store, batch: Batch) -> None:
        spans = aggregate_activity_spans(
            requests, http.request_count(), http.total_bytes(), gap=gap
        )
        with cached(_read_affected_sessions(store, requests, gap)) as affected_sessions:
            merged = merge_spans(
                affected_sessions.unionByName(spans.drop("span")), gap=gap
            )
            retractions = affected_sessions.withColumns(negated_metrics)
            batch.append(SESSIONS, merged.drop("session_no").unionByName(retractions))

    return maintain(
        parse_records(feed), ["host", "ts", "size"], output, process_batch, every
    )
