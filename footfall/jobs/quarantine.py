"""Load uploaded lines into a record table and a quarantine, and reconcile the line counts.

Both outputs are partitions of one Parquet table, `outcome=valid` and `outcome=malformed`. A single
write populates them, so each line is parsed once and a rerun replaces them together. Lines repaired
later move to a third partition, `outcome=recovered`, which belongs to the record table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, lit

from footfall import schemas
from footfall.errors import ReconciliationError
from footfall.functions.log_format import is_blank
from footfall.operators import parsing
from footfall.operators.repairs import repair_lines
from footfall.sources import outputs
from footfall.sources.scratch import checkpoint, save_and_measure, stage

RECOVERED = "recovered"

_LOADED_SCHEMA = {
    **schemas.ACCESS_LINES,
    **schemas.REQUEST,
    "reason": "string",
    "outcome": "string",
}
_STORED_SCHEMA = {**_LOADED_SCHEMA, "repairs": "string"}
_LINE_COUNT_COLUMNS = ["blank_lines", "malformed_lines", "valid_lines"]


def _read_stored_lines(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(schemas.to_ddl(_STORED_SCHEMA)).parquet(output)


def loaded_records(spark: SparkSession, output: str) -> DataFrame:
    """Read the valid and recovered records with their `line_id`, `delivery_id` and any `repairs`."""
    records = _read_stored_lines(spark, output).filter(
        col("outcome").isin(parsing.VALID, RECOVERED)
    )
    return records.drop("line", "reason", "outcome")


def read_quarantined_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the stored malformed lines, verbatim, with their IDs and rejection `reason`."""
    return parsing.malformed_lines(_read_stored_lines(spark, output)).drop("repairs")


def reconcile(lines: DataFrame, deliveries: DataFrame, output: str) -> DataFrame:
    """Reconcile each delivery's input line count with the counts read back from the output.

    Raises `ReconciliationError` unless blank, quarantined and stored lines add up to the input.
    """
    input_counts = lines.groupBy("delivery_id").agg(
        count("*").alias("total_lines"),
        count_if(is_blank(col("line"))).alias("blank_lines"),
    )
    counts = parsing.outcome_counts()
    stored_counts = (
        _read_stored_lines(lines.sparkSession, output)
        .replace(RECOVERED, parsing.VALID, "outcome")
        .groupBy("delivery_id")
        .agg(
            *(
                counts[name].alias(f"{name}_lines")
                for name in (parsing.MALFORMED, parsing.VALID)
            )
        )
    )
    reconciliation, metrics = save_and_measure(
        checkpoint,
        deliveries.select("delivery_id", "file_name")
        .join(input_counts, "delivery_id", "full")
        .join(stored_counts, "delivery_id", "full")
        .fillna(0, ["total_lines", *_LINE_COUNT_COLUMNS]),
        unbalanced=count_if(col("total_lines") != sum(map(col, _LINE_COUNT_COLUMNS))),
    )
    if metrics["unbalanced"]:
        raise ReconciliationError(
            f"{metrics['unbalanced']} deliveries do not add up in {output}"
        )
    return reconciliation


def load_with_quarantine(
    lines: DataFrame, deliveries: DataFrame, output: str
) -> DataFrame:
    """Store valid and malformed lines separately, replacing any previous load, then `reconcile`."""
    parsed = parsing.prepare_for_storage(parsing.parse_access_log(lines)).select(
        *_LOADED_SCHEMA
    )
    unrepaired = parsed.withColumn("repairs", lit(None).cast("string"))
    outputs.publish_table(unrepaired, output, divide_by=["outcome"])
    return reconcile(lines, deliveries, output)


def repair_quarantine(spark: SparkSession, output: str) -> int:
    """Move quarantined lines recovered by `repair_lines` to the record table; return their count.

    Recovered records are upserted by `line_id` before the quarantine is rewritten. If a run fails
    between the two writes, no data is lost and the next run completes the move without duplicates.
    """
    stored_lines = _read_stored_lines(spark, output)
    repaired = repair_lines(read_quarantined_lines(spark, output)).filter(
        isnotnull("repairs")
    )
    recovered, metrics = save_and_measure(stage, repaired.select(*_STORED_SCHEMA))
    if metrics["count"]:
        unchanged = stored_lines.join(recovered, "line_id", "left_anti")
        partitions = {
            RECOVERED: unchanged.filter(col("outcome") == RECOVERED).unionByName(
                recovered
            ),
            parsing.MALFORMED: unchanged.filter(col("outcome") == parsing.MALFORMED),
        }
        for outcome, df in partitions.items():
            outputs.publish_table(df.drop("outcome"), f"{output}/outcome={outcome}")
    return metrics["count"]


def repair_report(spark: SparkSession, output: str) -> DataFrame:
    """Report each line ever quarantined as `recovered` (with repairs and request) or `rejected`."""
    request_cols = [name for name in schemas.REQUEST if name != "utc_offset_seconds"]
    return (
        _read_stored_lines(spark, output)
        .filter(col("outcome") != parsing.VALID)
        .replace(parsing.MALFORMED, "rejected", "outcome")
        .select("line_id", "outcome", "repairs", *request_cols)
    )
