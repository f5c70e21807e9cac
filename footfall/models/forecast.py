"""Hourly traffic forecasting based on daily and weekly seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, percentile, pmod, stack

from footfall import schemas
from footfall.errors import require_positive
from footfall.functions import clock, http
from footfall.operators.timeline import HOURS_PER_WEEK, hour_start
from footfall.sources.scratch import save_and_measure, stage

FORECAST_SCHEMA = {
    "hour_start": "timestamp",
    "requests": "bigint",
    "forecast": "double",
}

# Weight of the prior from similar days, in weeks of data, relative to a slot's own history.
_PRIOR_WEEKS = 4


def _tally(active_hours: DataFrame, start: int, end: int) -> DataFrame:
    """Count the `hours` in [`start`, `end`) by hour-of-week `slot` and number of `requests`.

    To avoid materialising empty hours, every hour in the range is first counted as having zero
    requests. Each active hour is then subtracted from that bucket and added to its actual one.
    """
    hour = col("hour")
    slot = pmod(hour, HOURS_PER_WEEK)
    week = active_hours.sparkSession.range(
        start, start + HOURS_PER_WEEK, numPartitions=1
    ).toDF("hour")
    zero_baseline = week.select(slot, lit(0), ceil((end - hour) / HOURS_PER_WEEK))
    adjustments = stack(lit(2), lit(0).cast("bigint"), lit(-1), "requests", lit(1))
    return (
        zero_baseline.union(active_hours.filter(hour < end).select(slot, adjustments))
        .toDF("slot", "requests", "hours")
        .groupBy("slot", "requests")
        .agg(F.sum("hours").alias("hours"))
    )


def _fit_weekly_model(histogram: DataFrame) -> DataFrame:
    """Compute the `forecast` for each hour-of-week `slot`."""
    slot = col("slot")
    same_hour = Window.partitionBy(clock.hour_of_day(slot))
    similar_days = Window.partitionBy(clock.hour_of_day(slot), clock.is_weekend(slot))
    same_slot = Window.partitionBy(clock.hour_of_day(slot), slot)

    median = percentile("requests", 0.5, col("hours"))
    global_median = histogram.agg(median).scalar()
    prior = coalesce(median.over(similar_days), median.over(same_hour), global_median)
    weeks = F.sum("hours").over(same_slot)
    slot_median = coalesce(median.over(same_slot), lit(0.0))
    forecast = (weeks * slot_median + _PRIOR_WEEKS * prior) / (weeks + _PRIOR_WEEKS)
    return histogram.select(slot, forecast.alias("forecast")).distinct()


def forecast_hourly_traffic(
    records: DataFrame, horizon: int = HOURS_PER_WEEK
) -> DataFrame:
    """Return the actual `requests` and a `forecast` for each of the last `horizon` UTC hours.

    The model trains on earlier hours only; if there are none, the result is empty. The forecast is
    a weighted average of the medians for the same hour of the week and the same hour on similar
    days (weekday or weekend), with the first gaining weight as weeks accumulate. Medians are robust
    to outages and spikes. Cost scales with the number of active hours, not with the date range.
    """
    require_positive("horizon", horizon)
    spark = records.sparkSession
    hour = clock.period_number("ts", clock.HOUR).alias("hour")
    hourly = records.groupBy(hour).agg(http.request_count())
    active_hours, stats = save_and_measure(
        stage, hourly, first=F.min("hour"), last=F.max("hour")
    )
    if not stats["count"] or stats["last"] - stats["first"] < horizon:
        return schemas.create_empty_dataframe(spark, FORECAST_SCHEMA)

    train_end = stats["last"] + 1 - horizon
    return (
        spark.range(train_end, train_end + horizon, numPartitions=1)
        .select(col("id").alias("hour"), pmod("id", HOURS_PER_WEEK).alias("slot"))
        .join(active_hours, "hour", "left")
        .join(
            _fit_weekly_model(_tally(active_hours, stats["first"], train_end)), "slot"
        )
        .select(
            hour_start(), coalesce("requests", lit(0)).alias("requests"), "forecast"
        )
    )
