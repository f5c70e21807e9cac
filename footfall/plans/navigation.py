"""Queries on visitor navigation between pages."""

from pyspark.sql import DataFrame, SparkSession

from footfall.graph import communities, depth
from footfall.graph import page_rank as ranking
from footfall.operators import navigation
from footfall.operators import page_weights as weights
from footfall.plans.common_sql import RECORDS_CTE, VISITS_CTE
from footfall.sources.tables import access_records


def _load_navigation_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return navigation.build_navigation_graph(access_records(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the navigation graph as page-to-page transition counts and probabilities."""
    return navigation.page_transitions(access_records(spark, data_dir))


PAGE_TRANSITIONS_SQL = f"""
WITH {VISITS_CTE}
SELECT from_page, to_page, count(*) AS moves, count(DISTINCT host) AS hosts,
    count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS probability
FROM moves GROUP BY from_page, to_page
"""


def entry_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute entries, exits, bounces and mean dwell time per page."""
    return navigation.entry_exit_pages(access_records(spark, data_dir))


ENTRY_EXIT_PAGES_SQL = f"""
WITH {VISITS_CTE}
SELECT page, count(*) AS page_views, count(*) FILTER (opens) AS entries,
    count(*) FILTER (dwell IS NULL) AS exits, count(*) FILTER (opens AND dwell IS NULL) AS bounces,
    avg(dwell) AS mean_dwell_seconds
FROM steps GROUP BY page
"""


def visit_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visits that reach each funnel step, from home page to completed download."""
    return navigation.visit_funnel(access_records(spark, data_dir))


VISIT_FUNNEL_SQL = f"""
WITH {VISITS_CTE},
funnel(step_no, page, route) AS (
    VALUES (1, '/', '%1%'), (2, '/software/', '%1%2%'), (3, '/software/download.html', '%1%2%3%'),
        (4, '/software/thanks.html', '%1%2%3%4%')
),
trails AS (
    SELECT string_agg(step_no, '' ORDER BY t, record_id) AS trail
    FROM visits JOIN funnel USING (page) GROUP BY visit
)
SELECT step_no, page, count(trail) AS visits,
    count(trail) / nullif(lag(count(trail)) OVER (ORDER BY step_no), 0) AS conversion
FROM funnel LEFT JOIN trails ON trail LIKE route GROUP BY step_no, page
"""


def frequent_page_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent page itemsets with a minimum support of both 1% of visits and 10 visits."""
    return navigation.find_frequent_page_sets(access_records(spark, data_dir))


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's PageRank in the navigation graph."""
    return ranking.page_rank(_load_navigation_graph(spark, data_dir))


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's distance in clicks from the home page."""
    return depth.click_depth(_load_navigation_graph(spark, data_dir))


def page_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of pages that visitors browse together."""
    return communities.detect_page_communities(_load_navigation_graph(spark, data_dir))


def page_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's weight in bytes, including its images, stylesheets and scripts."""
    return weights.compute_page_weights(access_records(spark, data_dir))


PAGE_WEIGHTS_SQL = rf"""
WITH {RECORDS_CTE},
gets AS (
    SELECT host, t, record_id, status, split_part(path, '?', 1) AS cut, coalesce(size, 0) AS bytes
    FROM records WHERE method = 'GET'
),
views AS (SELECT * FROM gets WHERE status IN (200, 304) AND (cut LIKE '%/' OR cut LIKE '%.html')),
charged AS (
    SELECT views.cut AS page, asset.*
    FROM gets asset JOIN views ON asset.host = views.host AND asset.t - views.t BETWEEN 0 AND 10
    WHERE regexp_matches(asset.cut, '\.[A-Za-z]+$')
        AND regexp_matches(lower(asset.cut), '\.(css|js|gif|ico|jpg|jpeg|png|webp)$')
    QUALIFY row_number() OVER (
        PARTITION BY asset.record_id ORDER BY views.t DESC, views.record_id DESC) = 1
),
pages AS (SELECT cut AS page, count(*) AS page_views, sum(bytes) AS own FROM views GROUP BY cut)
SELECT page, page_views, count(cut) AS asset_requests,
    count(*) FILTER (status BETWEEN 400 AND 599) AS failed_assets,
    (own + coalesce(sum(bytes), 0)) / page_views AS mean_bytes,
    (SELECT cut FROM charged WHERE charged.page = pages.page
        GROUP BY cut ORDER BY sum(bytes) DESC, cut LIMIT 1) AS heaviest_asset
FROM pages LEFT JOIN charged USING (page) GROUP BY page, page_views, own
"""
