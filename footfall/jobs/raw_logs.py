"""Jobs that build reports from raw log files. Each reads and parses its input exactly once."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from footfall.errors import NoValidRecordsError, require_positive
from footfall.functions import http
from footfall.operators import parsing, traffic
from footfall.operators.sizes import SizeDistribution
from footfall.operators.summary import (
    NO_RECORDS_MESSAGE,
    flatten_summary,
    summarise_traffic,
)
from footfall.sources import outputs
from footfall.sources.log_files import (
    LATIN_1,
    POSITION,
    UTF_8,
    Paths,
    to_path_list,
    read_log,
)
from footfall.sources.scratch import save_and_measure, stage

_JOB_REPORTS = ("lines", "top_get_paths", "top_days", "status_counts", "size_bytes")


def convert_logs(
    spark: SparkSession, inputs: Paths, output: str, encoding: str = UTF_8
) -> dict[str, int]:
    """Publish the valid lines of log files as a record table, replacing existing output.

    Returns the `valid`, `malformed` and `blank` line counts observed during the write. A failed run
    leaves the existing table unchanged.
    """
    outputs.require_no_path_overlap(spark, output, to_path_list(inputs))
    observation = Observation()
    parsed = parsing.parse_access_log(read_log(spark, inputs, encoding)).observe(
        observation,
        *(count.alias(name) for name, count in parsing.outcome_counts().items()),
    )
    outputs.write_records(parsing.valid_records(parsed), output)
    return observation.get


def run_log_job(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    top_n: int = 10,
    encoding: str = UTF_8,
) -> DataFrame:
    """Publish the record table and report line counts, top paths and days, statuses and sizes.

    The reports are computed from the published table, so they describe exactly what was stored.
    """
    require_positive("top_n", top_n)
    counts = convert_logs(spark, inputs, output, encoding)
    summary = summarise_traffic(
        outputs.read_records(spark, output),
        top_n=top_n,
        malformed_lines=counts[parsing.MALFORMED],
    )
    return flatten_summary(summary, _JOB_REPORTS)


def publish_summary(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    top_n: int = 10,
    encoding: str = LATIN_1,
) -> dict:
    """Write the summary of log files as one JSON document and return it.

    Ties for the busiest day are broken by first appearance in the input. If no line is valid, this
    raises `NoValidRecordsError` and writes nothing.
    """
    require_positive("top_n", top_n)
    outputs.require_no_path_overlap(spark, output, to_path_list(inputs))
    lines = read_log(spark, inputs, encoding, with_position=True)
    parsed = parsing.filter_non_blank(parsing.parse_access_log(lines))
    with outputs.writing(output):
        (summary,) = summarise_traffic(parsed, top_n=top_n, position=POSITION).collect()
    if not summary.total_records:
        raise NoValidRecordsError(NO_RECORDS_MESSAGE)
    document = outputs.build_summary_document(summary)
    outputs.write_summary(spark, document, output)
    return document


@dataclass(frozen=True)
class LogProfile:
    """Small summary DataFrames for a log, ready to display or chart."""

    overview: DataFrame
    preview: DataFrame
    top_get_paths: DataFrame
    status_counts: DataFrame
    requests_by_day: DataFrame
    busiest_day: DataFrame
    size_describe: DataFrame
    size_histogram: DataFrame

    def chart_data(self) -> DataFrame:
        """Return the counts, daily series and size distribution as `section`, `item`, `amount`."""
        item = col("item")
        metrics = _unpivot_metrics(self.overview)
        section = when(item == "success_share", "responses").otherwise("lines")
        return (
            _build_section(metrics, section, "item", "amount")
            .union(
                _build_section(
                    self.requests_by_day, "requests_by_day", "request_date", "requests"
                )
            )
            .union(
                _build_section(
                    _unpivot_metrics(self.size_describe),
                    "size_describe",
                    "item",
                    "amount",
                )
            )
            .union(
                _build_section(self.size_histogram, "size_histogram", "bin", "requests")
            )
        )


def _unpivot_metrics(df: DataFrame) -> DataFrame:
    metrics = df.select(*(col(name).cast("double") for name in df.columns))
    return metrics.unpivot([], df.columns, "item", "amount")


def _build_section(
    df: DataFrame, section: Column | str, item_col: str, amount_col: str
) -> DataFrame:
    return df.select(
        lit(section), col(item_col).cast("string"), col(amount_col).cast("double")
    ).toDF("section", "item", "amount")


def explore_logs(
    spark: SparkSession, inputs: Paths, top_n: int = 10, encoding: str = LATIN_1
) -> LogProfile:
    """Parse log files once and profile them; raises `NoValidRecordsError` if no line is valid."""
    require_positive("top_n", top_n)
    lines = read_log(spark, inputs, encoding, with_position=True)
    counts = parsing.outcome_counts()
    parsed, metrics = save_and_measure(
        stage,
        parsing.filter_non_blank(parsing.parse_access_log(lines)).drop(
            "line", "reason", "bad_text"
        ),
        valid=counts[parsing.VALID],
        malformed=counts[parsing.MALFORMED],
        successful=count_if(http.is_success()),
    )
    if not metrics["valid"]:
        raise NoValidRecordsError(NO_RECORDS_MESSAGE)

    records = parsing.valid_records(parsed)
    sizes = SizeDistribution(records)
    return LogProfile(
        overview=spark.range(1, numPartitions=1).select(
            *(
                lit(metrics[name]).cast("bigint").alias(name)
                for name in ("valid", "malformed")
            ),
            lit(metrics["successful"] / metrics["valid"]).alias("success_share"),
        ),
        preview=parsing.preview_records(records, POSITION).drop(*POSITION),
        top_get_paths=traffic.top_get_paths(records, top_n),
        status_counts=traffic.status_counts(records),
        requests_by_day=traffic.requests_by_day(records),
        busiest_day=traffic.busiest_day(records, POSITION),
        size_describe=sizes.describe(),
        size_histogram=sizes.histogram(),
    )
