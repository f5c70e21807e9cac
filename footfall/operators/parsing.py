"""Parse DataFrames of raw log lines into typed request records.

Each line is classified as *blank*, *valid* or *malformed*. Parsing never yields a partial record,
never fails the job and needs no shuffle, so every function here supports both batch and streaming
DataFrames. Columns other than the line are passed through.
"""

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, count_if, explode, when

from footfall.functions import clock, log_format
from footfall.scaling.ranking import top_rows
from footfall.schemas import REQUEST

BLANK = "blank"
VALID = "valid"
MALFORMED = "malformed"

TEXT_FIELDS = tuple(f"{field}_text" for field in log_format.FIELDS)

# Projections applied in order. Later steps reuse columns from earlier ones to avoid recomputation.
# Columns prefixed with an underscore are temporary and are dropped at the end.
Steps = list[dict[str, Column]]


def _apply_steps(df: DataFrame, steps: Steps) -> DataFrame:
    for step in steps:
        df = df.withColumns(step)
    return df.drop(*(name for step in steps for name in step if name.startswith("_")))


def _layout_steps(line: Column) -> Steps:
    tokens, fields = col("_words"), col("_fields")
    is_match = fields[0] != ""
    text_columns = {
        name: coalesce(plain, when(is_match, fields[index]))
        for index, (name, plain) in enumerate(
            zip(TEXT_FIELDS, log_format.extract_plain_fields(tokens))
        )
    }
    return [
        {"_words": log_format.split_plain_line(line)},
        {"_fields": when(tokens.isNull(), log_format.extract_lenient_fields(line))},
        text_columns,
    ]


def _time_steps() -> Steps:
    time, date = col("_time"), col("request_date")
    return [
        {"_time": log_format.normalise_log_time(col("time_text"))},
        {"request_date": log_format.parse_local_date(time)},
        {
            "utc_offset_seconds": when(
                date.isNotNull(), log_format.parse_utc_offset(time)
            )
        },
        {"ts": log_format.parse_timestamp(time, date, col("utc_offset_seconds"))},
    ]


def _status_steps() -> Steps:
    return [{"status": col("status_text").try_cast("int")}]


def _size_steps() -> Steps:
    size_text = col("size_text")
    return [
        {"size": log_format.parse_response_size(size_text)},
        {
            "size_is_valid": col("size").isNotNull()
            | size_text.eqNullSafe(log_format.UNKNOWN_SIZE)
        },
    ]


@lru_cache(maxsize=8)
def _build_parser(
    session: SparkSession, column: str
) -> tuple[Steps, dict[str, Column]]:
    """Build the parser's steps and output columns. This is slow, so it is cached per session."""
    line, verdict = col(column), col("verdict")
    unmatched_verdict = when(log_format.is_blank(line), BLANK).otherwise("layout")
    verdict_expr = (
        when(col("host_text").isNull(), unmatched_verdict)
        .when(col("request_date").isNull(), "time")
        .when(~col("size_is_valid"), "size")
        .otherwise(VALID)
    )
    # Predicate pushdown inlines projected expressions into filters, which would run the regexes
    # many times per line. Wrapping the verdict in a generator (explode) blocks the pushdown.
    validation_step = {"verdict": explode(array(verdict_expr))}

    is_valid = verdict == VALID
    is_malformed = ~verdict.isin(VALID, BLANK)
    source_columns = {
        name: f"{name}_text" for name in ("host", "method", "path", "protocol")
    }
    outputs = {
        "outcome": when(is_malformed, MALFORMED).otherwise(verdict),
        **{
            name: when(is_valid, col(source_columns.get(name, name)))
            for name in REQUEST
        },
        "reason": when(is_malformed, verdict),
        "bad_text": when(verdict == "layout", line)
        .when(verdict == "time", col("time_text"))
        .when(verdict == "size", col("size_text")),
    }
    return [
        *_layout_steps(line),
        *_time_steps(),
        *_status_steps(),
        *_size_steps(),
        validation_step,
    ], outputs


def drop_blank_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Drop lines that are null, empty or only whitespace."""
    return lines.filter(~log_format.is_blank(col(column)))


def extract_log_fields(lines: DataFrame, column: str = "line") -> DataFrame:
    """Add the seven raw `TEXT_FIELDS`, all null if the line does not match the log layout."""
    return _apply_steps(lines, _layout_steps(col(column)))


def parse_time(fields: DataFrame) -> DataFrame:
    """Add `request_date`, `utc_offset_seconds` and `ts`, all null unless `time_text` is valid."""
    return _apply_steps(fields, _time_steps())


def parse_status(fields: DataFrame) -> DataFrame:
    """Add `status` by casting the three-digit `status_text` to an integer, with no range check."""
    return _apply_steps(fields, _status_steps())


def parse_size(fields: DataFrame) -> DataFrame:
    """Add `size` and `size_is_valid`. Unparseable sizes are null, and invalid unless they are `-`."""
    return _apply_steps(fields, _size_steps())


def parse_access_log(lines: DataFrame, column: str = "line") -> DataFrame:
    """Parse each line, adding its `outcome` and the `REQUEST` columns (null unless it is valid).

    For a malformed line, `reason` names the first failed check (`layout`, `time` or `size`) and
    `bad_text` holds the offending text.
    """
    steps, outputs = _build_parser(lines.sparkSession, column)
    passthrough = [name for name in lines.columns if name not in outputs]
    return _apply_steps(lines, steps).select(
        *passthrough, *(outputs[name].alias(name) for name in outputs)
    )


def valid_records(parsed: DataFrame, column: str = "line") -> DataFrame:
    """Filter `parse_access_log` output to valid records and drop the raw text."""
    return parsed.filter(col("outcome") == VALID).drop(
        column, "outcome", "reason", "bad_text"
    )


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Filter `parse_access_log` output to malformed lines, with their `reason` and `bad_text`."""
    return parsed.filter(col("outcome") == MALFORMED).drop("outcome", *REQUEST)


def filter_non_blank(parsed: DataFrame) -> DataFrame:
    """Filter `parse_access_log` output to valid and malformed lines."""
    return parsed.filter(col("outcome") != BLANK)


def parse_records(lines: DataFrame, column: str = "line") -> DataFrame:
    """Parse lines and return the valid records. Duplicate lines produce duplicate records."""
    return valid_records(parse_access_log(lines, column), column)


def outcome_counts() -> dict[str, Column]:
    """Return aggregate expressions that count `parse_access_log` rows for each outcome."""
    return {
        name: count_if(col("outcome") == name) for name in (VALID, MALFORMED, BLANK)
    }


def count_lines_by_outcome(parsed: DataFrame) -> DataFrame:
    """Return one row with the `valid_lines`, `malformed_lines` and `blank_lines` counts."""
    return parsed.agg(
        *(count.alias(f"{name}_lines") for name, count in outcome_counts().items())
    )


def prepare_for_storage(parsed: DataFrame, column: str = "line") -> DataFrame:
    """Return the non-blank rows to store, keeping the raw text only for malformed lines."""
    rejected_text = when(col("outcome") == MALFORMED, col(column))
    return filter_non_blank(parsed).withColumn(column, rejected_text).drop("bad_text")


def serialise_records(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Format records for export, with ISO-8601 timestamps in each line's original UTC offset."""
    iso_time = clock.iso_time(col("ts"), col("utc_offset_seconds")).alias("iso_time")
    return records.select(
        *keep, "host", iso_time, "method", "path", "protocol", "status", "size"
    )


def preview_records(
    records: DataFrame, order_by: Sequence[str], limit: int = 5
) -> DataFrame:
    """Return the first `limit` records in the input order given by `order_by`, ranked from 1."""
    return serialise_records(
        top_rows(records, order_by, limit), keep=["rank", *order_by]
    )
