"""Per-host behavioural features. The hostname itself is never used as a feature."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
)

from footfall.functions import clock, http, urls

COUNT_FEATURES = (
    "requests",
    "distinct_paths",
    "active_minutes",
    "hours_of_day",
    "peak_minute",
)
SHARE_FEATURES = (
    "page_share",
    "query_share",
    "non_get_share",
    "not_found_share",
    "denied_share",
    "not_modified_share",
    "robots_txt_share",
    "old_protocol_share",
    "repeat_share",
)

# Added to every share's denominator so that one unusual request cannot produce an extreme value.
_SMOOTHING_REQUESTS = 2


def _share_conditions() -> dict[str, Column]:
    return {
        "page_share": urls.is_page(urls.strip_query("path")),
        "query_share": col("path").contains("?"),
        "non_get_share": ~http.is_get(),
        "not_found_share": http.has_status(http.NOT_FOUND),
        "denied_share": http.has_status(401, 403, 429),
        "not_modified_share": http.has_status(http.NOT_MODIFIED),
        "robots_txt_share": col("path") == "/robots.txt",
        "old_protocol_share": col("protocol") == "HTTP/1.0",
    }


def host_features(records: DataFrame) -> DataFrame:
    """Return one row per `host` with the `COUNT_FEATURES` (all at least 1) and `SHARE_FEATURES`."""
    conditions = _share_conditions()
    minute = clock.period_number("ts", clock.MINUTE).alias("minute")
    per_minute = records.groupBy("host", minute).agg(
        http.request_count(),
        *(count_if(cond).alias(name) for name, cond in conditions.items()),
    )
    hour_bit = F.pow(lit(2), clock.hour_of_day(floor(col("minute") / 60))).cast("int")
    smoothed_total = F.sum("requests") + _SMOOTHING_REQUESTS
    activity_stats = per_minute.groupBy("host").agg(
        F.sum("requests").alias("requests"),
        count("*").alias("active_minutes"),
        bit_count(bit_or(hour_bit)).alias("hours_of_day"),
        F.max("requests").alias("peak_minute"),
        *((F.sum(name) / smoothed_total).alias(name) for name in conditions),
    )
    path_counts = records.groupBy("host").agg(
        count_distinct("path").alias("distinct_paths")
    )
    repeat_requests = col("requests") - col("distinct_paths")
    return activity_stats.join(path_counts, "host").withColumn(
        "repeat_share", repeat_requests / (col("requests") + _SMOOTHING_REQUESTS)
    )
