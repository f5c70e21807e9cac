"""Traffic time series: gap filling, seasonality, peaks, outages, incidents and anomalies.

Records are first aggregated into time buckets. The unpartitioned windows in this module process one
row per day, hour or quarter hour, so they scale with the time range rather than traffic volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    date_from_unix_date,
    element_at,
    explode,
    floor,
    greatest,
    grouping,
    lag,
    lead,
    least,
    lit,
    median,
    pmod,
    row_number,
    sequence,
    sort_array,
    try_divide,
    unix_date,
    unix_seconds,
    when,
)

from footfall.errors import require_positive
from footfall.functions import clock, http
from footfall.functions.clock import DAY, HOUR, MINUTE
from footfall.scaling.hot_keys import join_lookup, get_shuffle_partitions
from footfall.scaling.ranking import most_frequent
from footfall.sources.scratch import checkpoint

HOURS_PER_WEEK = 168
# Scales a median absolute deviation to the standard deviation of normally distributed values.
MAD_TO_STDDEV = 1.4826

# Burstable billing: of a day's 288 five-minute slots, the top 5% are free and the next is billed.
_BILLING_SLOT = 5 * MINUTE
_SLOTS_PER_DAY = DAY // _BILLING_SLOT
_BILLED_SLOT_RANK = 274
_ROWS_PER_CHUNK = 10_000


def fill_gaps(series: DataFrame, index_col: str) -> DataFrame:
    """Add a zero-filled row for each integer missing between the values of `index_col`.

    Gaps are chunked and repartitioned first, since one outlier date can create a gap of centuries.
    """
    index = col(index_col)
    filled_index = col("_filled")
    range_start = col("_first")
    range_end = col("_last")
    measures = [name for name in series.columns if name != index_col]
    return (
        series.withColumn(
            "_last", coalesce(lead(index).over(Window.orderBy(index)) - 1, index)
        )
        .withColumn("_first", explode(sequence(index, range_end, lit(_ROWS_PER_CHUNK))))
        .repartition(get_shuffle_partitions(series.sparkSession), range_start)
        .withColumn("_last", least(range_end, range_start + _ROWS_PER_CHUNK - 1))
        .withColumn("_filled", explode(sequence(range_start, range_end)))
        .select(
            filled_index.alias(index_col),
            *(
                when(filled_index == index, col(name)).otherwise(0).alias(name)
                for name in measures
            ),
        )
    )


def build_hourly_series(records: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate `requests` and `measures` per UTC `hour` since the epoch, zero-filling gaps."""
    hour = clock.period_number("ts", HOUR).alias("hour")
    return fill_gaps(records.groupBy(hour).agg(http.request_count(), *measures), "hour")


def hour_start() -> Column:
    """Return the start timestamp of the `hour` column produced by `build_hourly_series`."""
    return clock.period_start(col("hour"), HOUR).alias("hour_start")


def hourly_traffic(records: DataFrame) -> DataFrame:
    """Return requests, distinct hosts, server errors and bytes per UTC hour, zero-filling gaps."""
    server_errors = count_if(http.is_server_error()).alias("server_errors")
    series = build_hourly_series(
        records, http.distinct_host_count(), server_errors, http.total_bytes()
    )
    return series.select(
        hour_start(), "requests", "hosts", "server_errors", "total_bytes"
    )


def daily_trend(records: DataFrame) -> DataFrame:
    """Return requests, host growth, 7-day mean and week-over-week change for every calendar day."""
    day = unix_date("request_date")
    traffic = records.select(day.alias("day"), lit(1).alias("requests"))
    new_hosts = records.groupBy("host").agg(
        F.min(day).alias("day"), lit(1).alias("new_hosts")
    )
    daily_counts = (
        traffic.unionByName(new_hosts, allowMissingColumns=True)
        .groupBy("day")
        .agg(count("requests").alias("requests"), count("new_hosts").alias("new_hosts"))
    )
    day_window = Window.orderBy("day")
    week_window = day_window.rowsBetween(-6, Window.currentRow)
    return fill_gaps(daily_counts, "day").select(
        date_from_unix_date("day").alias("request_date"),
        "requests",
        "new_hosts",
        F.sum("new_hosts").over(day_window).alias("hosts_so_far"),
        when(
            count("*").over(week_window) == 7, avg("requests").over(week_window)
        ).alias("mean_7d"),
        (col("requests") - lag("requests", 7).over(day_window)).alias("week_change"),
    )


def weekday_hour_profile(records: DataFrame) -> DataFrame:
    """Aggregate traffic for each of the week's 168 hours, using the local time in the logs."""
    local_hour = floor((unix_seconds("ts") + col("utc_offset_seconds")) / HOUR)
    observed = records.select(
        pmod(local_hour, HOURS_PER_WEEK).alias("slot"), "ts", "size"
    )
    all_slots = records.sparkSession.range(HOURS_PER_WEEK).toDF("slot")
    slot_stats = (
        observed.unionByName(all_slots, allowMissingColumns=True)
        .groupBy("slot")
        .agg(count("ts").alias("requests"), avg("size").alias("mean_size"))
    )
    total_requests = F.sum("requests").over(Window.partitionBy())
    return slot_stats.select(
        clock.iso_weekday(col("slot")).alias("iso_weekday"),
        clock.hour_of_day(col("slot")).alias("local_hour"),
        "requests",
        try_divide("requests", total_requests).alias("request_share"),
        "mean_size",
    )


def daily_peak_load(records: DataFrame) -> DataFrame:
    """Return each UTC day's peak second and minute, and its p95 and maximum five-minute bytes."""
    # After the first aggregation a day has at most 86,400 rows, so one repartition by day is
    # enough for all the remaining aggregations.
    second_stats = (
        records.groupBy(unix_seconds("ts").alias("second"))
        .agg(http.request_count(), http.total_bytes())
        .withColumn("day", floor(col("second") / DAY))
        .repartition("day")
    )
    minute_stats = second_stats.groupBy(
        "day", floor(col("second") / MINUTE).alias("minute")
    ).agg(
        F.max("requests").alias("peak_second"),
        F.sum("requests").alias("requests"),
        F.sum("total_bytes").alias("bytes"),
    )
    slot_stats = minute_stats.groupBy(
        "day", floor(col("minute") * MINUTE / _BILLING_SLOT)
    ).agg(
        F.max("peak_second").alias("peak_second"),
        most_frequent("minute", "requests").alias("minute"),
        F.max("requests").alias("requests"),
        F.sum("bytes").alias("bytes"),
    )
    idle_slots = array_repeat(
        lit(0).cast("bigint"), _SLOTS_PER_DAY - count("*").cast("int")
    )
    sorted_slot_bytes = sort_array(concat(collect_list("bytes"), idle_slots))
    return (
        slot_stats.groupBy("day")
        .agg(
            date_from_unix_date("day").alias("utc_date"),
            F.max("peak_second").alias("peak_second_requests"),
            clock.period_start(most_frequent("minute", "requests"), MINUTE).alias(
                "peak_minute"
            ),
            F.max("requests").alias("peak_minute_requests"),
            element_at(sorted_slot_bytes, _BILLED_SLOT_RANK).alias("p95_slot_bytes"),
            element_at(sorted_slot_bytes, _SLOTS_PER_DAY).alias("max_slot_bytes"),
        )
        .drop("day")
    )


def traffic_gaps(records: DataFrame, longer_than: int = 30 * MINUTE) -> DataFrame:
    """Find gaps between consecutive requests that exceed `longer_than` seconds.

    No such gap fits inside a time bucket of that length, so only the first and last timestamps of
    each bucket are compared.
    """
    require_positive("longer_than", longer_than)
    period_bounds = records.groupBy(clock.period_number("ts", longer_than)).agg(
        F.min("ts").alias("gap_end"), F.max("ts").alias("last_ts")
    )
    gap_start = lag("last_ts").over(Window.orderBy("gap_end")).alias("gap_start")
    return (
        period_bounds.select(gap_start, "gap_end")
        .withColumn("gap_seconds", unix_seconds("gap_end") - unix_seconds("gap_start"))
        .filter(col("gap_seconds") > longer_than)
    )


def error_incidents(
    records: DataFrame,
    period: int = 15 * MINUTE,
    min_errors: int = 3,
    min_share: float = 0.2,
) -> DataFrame:
    """Group consecutive periods that meet the server error thresholds into incidents.

    Each incident includes the number of affected hosts and the path with the most errors.
    """
    require_positive("period", period)
    require_positive("min_errors", min_errors)
    with_period = records.withColumn("period", clock.period_number("ts", period))
    counts = with_period.groupBy("period").agg(
        http.request_count(), count_if(http.is_server_error()).alias("errors")
    )
    # Gaps and islands: period minus row number is constant within a run, so it is the incident ID.
    error_periods = checkpoint(
        counts.filter(
            http.exceeds_error_thresholds(
                col("errors"), col("requests"), min_errors, min_share
            )
        ).withColumn(
            "incident", col("period") - row_number().over(Window.orderBy("period"))
        )
    )
    incidents = error_periods.groupBy("incident").agg(
        clock.period_start(F.min("period"), period).alias("incident_start"),
        clock.period_start(F.max("period") + 1, period).alias("incident_end"),
        F.sum("requests").alias("requests"),
        F.sum("errors").alias("errors"),
    )
    errors = with_period.filter(http.is_server_error()).select(
        "period", "record_id", "host", "path"
    )
    path_errors = when(grouping("path") == 0, count("*")).otherwise(0)
    incident_impact = (
        join_lookup(errors, error_periods.select("period", "incident"), ["period"])
        .groupingSets(
            [["incident", "host"], ["incident", "path"]], "incident", "host", "path"
        )
        .agg(path_errors.alias("path_errors"))
        .groupBy("incident")
        .agg(
            count("host").alias("affected_hosts"),
            most_frequent("path", "path_errors").alias("worst_path"),
        )
    )
    return incidents.join(incident_impact, "incident").drop("incident")


def traffic_anomalies(records: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Find UTC hours whose request count is an outlier for the same hour on comparable days.

    Weekdays and weekends have separate baselines. The score is a robust z-score, so outages and
    spikes do not mask each other by inflating the spread.
    """
    hour, requests = col("hour"), col("requests")
    baseline_window = Window.partitionBy("hour_of_day", "weekend")
    deviation = requests - col("usual_requests")
    mad = greatest(median(F.abs(deviation)).over(baseline_window), lit(1.0))
    return (
        build_hourly_series(records)
        .withColumns(
            {"hour_of_day": clock.hour_of_day(hour), "weekend": clock.is_weekend(hour)}
        )
        .withColumn("usual_requests", median(requests).over(baseline_window))
        .withColumn("score", deviation / (MAD_TO_STDDEV * mad))
        .filter(F.abs("score") > threshold)
        .select(hour_start(), "requests", "usual_requests", "score")
    )
