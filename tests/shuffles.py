"""Helpers for inspecting shuffle exchanges in a DataFrame's physical plan."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def _iter_exchanges(node) -> Iterator:
    node_type = node.getClass().getSimpleName()
    if node_type == "ShuffleExchangeExec":
        yield node
    if node_type == "AdaptiveSparkPlanExec":
        children = [node.executedPlan()]
    elif node_type.endswith("QueryStageExec"):
        children = [node.plan()]
    else:
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
    for child in children:
        yield from _iter_exchanges(child)


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute a DataFrame and return the total number of shuffle records written."""
    df.collect()
    exchanges = _iter_exchanges(df._jdf.queryExecution().executedPlan())
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges
    )


def get_shuffle_schemas(df: DataFrame) -> list[str]:
    """Return the schema string of each shuffle exchange in a DataFrame's physical plan."""
    exchanges = _iter_exchanges(df._jdf.queryExecution().executedPlan())
    return [node.schema().catalogString() for node in exchanges]
