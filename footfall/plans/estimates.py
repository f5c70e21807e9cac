"""Queries based on approximate aggregations and machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import audience
from footfall.models import forecast, next_page, outliers, robots, segments
from footfall.operators import sketches
from footfall.plans.common_sql import VISITS_CTE
from footfall.sources.scratch import make_scratch_folder
from footfall.sources.tables import access_records, host_labels


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's response size quartiles and 99th percentile."""
    return sketches.approx_size_quantiles(access_records(spark, data_dir))


def approx_hosts_per_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct hosts per path."""
    return sketches.approx_hosts_per_path(access_records(spark, data_dir))


def approx_rolling_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 1-, 7- and 28-day distinct host counts from stored daily sketches."""
    sketch_dir = make_scratch_folder(spark, "audience")
    audience.merge_host_sketches(access_records(spark, data_dir), sketch_dir)
    return audience.estimate_rolling_audience(spark, sketch_dir)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the paths and hosts with at least 0.5% of all requests, using bounded memory."""
    return sketches.heavy_hitters(access_records(spark, data_dir))


APPROX_HEAVY_HITTERS_SQL = """
SELECT dimension, item, count(*) AS requests_estimate,
    (SELECT count(*) FROM access_records) AS total_requests
FROM (UNPIVOT access_records ON path, host INTO NAME dimension VALUE item)
GROUP BY dimension, item HAVING 200 * count(*) >= (SELECT count(*) FROM access_records)
"""


def robot_host_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each host's probability of being a robot with a model trained on labelled hosts."""
    return robots.predict_robot_scores(
        access_records(spark, data_dir), host_labels(spark, data_dir)
    )


def host_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hosts into five behavioural segments."""
    return segments.cluster_hosts(access_records(spark, data_dir))


def unusual_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all hosts by outlier score, with the top contributing feature for each."""
    return outliers.rank_outlier_hosts(access_records(spark, data_dir))


def hourly_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last week's hourly requests from earlier weeks, alongside the actual counts."""
    return forecast.forecast_hourly_traffic(access_records(spark, data_dir))


def next_page_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual next page for each page transition in the last week."""
    return next_page.next_page_prediction(access_records(spark, data_dir))


NEXT_PAGE_PREDICTION_SQL = f"""
WITH {VISITS_CTE},
split AS (SELECT *, (SELECT max(t) FROM records) - t < 168 * 3600 AS tested FROM moves),
model AS (
    SELECT from_page, to_page AS predicted_page FROM split WHERE NOT tested
    GROUP BY from_page, to_page
    QUALIFY row_number() OVER (PARTITION BY from_page ORDER BY count(*) DESC, to_page) = 1
)
SELECT record_id, from_page, to_page AS actual_page, predicted_page
FROM split LEFT JOIN model USING (from_page) WHERE tested
"""
