"""Map page names to integer node IDs so that graph iterations avoid shuffling strings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, lit

from footfall.graph.components import relabel_edges
from footfall.scaling.ordering import RangeSlices
from footfall.sources.scratch import delete_staged, save_and_measure, stage


def index_pages(links: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Return the `page` to `node` ID mapping, the links relabelled with IDs, and the link count.

    Node IDs preserve the sort order of the page names. Both DataFrames are staged.
    """
    staged_links, metrics = save_and_measure(stage, links)
    page_names = stage(
        staged_links.select(explode(array("source", "target")).alias("page")).distinct()
    )
    ranked = RangeSlices.of(page_names, [], ["page"]).with_running_sum(
        page_names, node=lit(1)
    )
    pages = stage(ranked.select("page", "node"))
    indexed_links = stage(
        relabel_edges(staged_links, pages.toDF("node", "label"), metrics["count"])
    )
    delete_staged(page_names)
    delete_staged(staged_links)
    return pages, indexed_links, metrics["count"]
