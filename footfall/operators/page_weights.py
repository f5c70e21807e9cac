"""Page weight metrics: bytes loaded per page view, including images, styles and scripts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, unix_seconds, when

from footfall.functions import http, urls
from footfall.scaling.ordering import RangeSlices
from footfall.sources.scratch import stage

MAX_ASSET_DELAY_SECONDS = 10


def _aggregate_views_and_assets(records: DataFrame) -> DataFrame:
    """Aggregate page views and asset requests by host, second and path."""
    resource = col("resource")
    is_view = urls.is_page(resource) & http.has_status(http.OK, http.NOT_MODIFIED)
    return (
        records.filter(http.is_get())
        .withColumn("resource", urls.strip_query("path"))
        .filter(is_view | urls.is_asset(resource))
        .groupBy("host", unix_seconds("ts").alias("second"), resource)
        .agg(
            F.max("record_id").alias("record_id"),
            http.request_count(),
            count_if(http.is_error()).alias("failures"),
            http.total_bytes(),
        )
        .withColumn("is_asset", ~urls.is_page(resource))
    )


def compute_page_weights(
    records: DataFrame, max_delay: int = MAX_ASSET_DELAY_SECONDS
) -> DataFrame:
    """Return each page's view and asset counts, mean total bytes per view and heaviest asset.

    An asset request is attributed to the host's latest page view within the preceding `max_delay`
    seconds, or ignored if there is none. Ties within a second go to the highest `record_id`.
    """
    fetches = stage(_aggregate_views_and_assets(records))
    is_asset = col("is_asset")
    requests = col("requests")
    # Views sort before assets, so an asset can be attributed to a view in the same second.
    slices = RangeSlices.of(fetches, ["host"], ["second", "is_asset", "record_id"])
    page_view = when(~is_asset, struct("second", "record_id", "resource"))
    heaviest_asset = F.min(when(is_asset, struct(-col("total_bytes"), "resource")))[
        "resource"
    ]
    view_count = F.sum(when(~is_asset, requests))
    return (
        slices.with_running_max(fetches, view=page_view)
        .filter(col("second") - col("view.second") <= max_delay)
        .groupBy(col("view.resource").alias("page"), "resource", is_asset)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("requests", "failures", "total_bytes")
            )
        )
        .groupBy("page")
        .agg(
            view_count.alias("page_views"),
            http.sum_or_zero(when(is_asset, requests)).alias("asset_requests"),
            F.sum("failures").alias("failed_assets"),
            (F.sum("total_bytes") / view_count).alias("mean_bytes"),
            heaviest_asset.alias("heaviest_asset"),
        )
    )
