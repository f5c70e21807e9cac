"""Queries for the log parser, its individual stages and the lines it rejects."""

from pyspark.sql import DataFrame, SparkSession

from footfall import schemas
from footfall.operators import parsing, patterns
from footfall.operators import summary as summaries
from footfall.plans.common_sql import ISO_TIME, UPLOADED_LINES_CTE, build_summary_sql
from footfall.sources.tables import access_lines


def _load_parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.parse_access_log(access_lines(spark, data_dir))


def _fields(spark: SparkSession, data_dir: str) -> DataFrame:
    fields_df = parsing.extract_log_fields(access_lines(spark, data_dir))
    return fields_df.select("line_id", *parsing.TEXT_FIELDS)


def drop_blank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out empty and whitespace-only log lines."""
    return parsing.drop_blank_lines(access_lines(spark, data_dir))


DROP_BLANK_LINES_SQL = f"""
WITH {UPLOADED_LINES_CTE}
SELECT line_id, delivery_id, line FROM trimmed WHERE body <> ''
"""


def extract_log_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each line's seven text fields, or nulls if it does not match the log format."""
    return _fields(spark, data_dir)


EXTRACT_LOG_FIELDS_SQL = f"""
WITH {UPLOADED_LINES_CTE}
SELECT line_id, f.host AS host_text, f.time AS time_text, f.method AS method_text,
    f.path AS path_text, f.protocol AS protocol_text, f.status AS status_text, f.size AS size_text
FROM cut
"""


def parse_log_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's time field into a timestamp and UTC offset, or nulls if it is invalid."""
    parsed_df = parsing.parse_time(_fields(spark, data_dir))
    return parsed_df.select("line_id", "time_text", "ts", "utc_offset_seconds")


PARSE_LOG_TIMESTAMP_SQL = f"""
WITH {UPLOADED_LINES_CTE}
SELECT line_id, f.time AS time_text, if(time_ok, make_timestamp(t * 1000000), NULL) AS ts,
    if(time_ok, east, NULL) AS utc_offset_seconds
FROM typed
"""


def local_request_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's local request date, which can differ from its UTC date."""
    return parsing.parse_time(_fields(spark, data_dir)).select(
        "line_id", "request_date"
    )


LOCAL_REQUEST_DATE_SQL = f"""
WITH {UPLOADED_LINES_CTE}
SELECT line_id, if(time_ok, written, NULL) AS request_date FROM typed
"""


def parse_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's three-digit status code as an integer."""
    return parsing.parse_status(_fields(spark, data_dir)).select(
        "line_id", "status_text", "status"
    )


PARSE_STATUS_SQL = f"""
WITH {UPLOADED_LINES_CTE}
SELECT line_id, f.status AS status_text, f.status::INT AS status FROM cut
"""


def parse_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's size as an integer, distinguishing unknown sizes from invalid ones."""
    parsed_df = parsing.parse_size(_fields(spark, data_dir))
    return parsed_df.select("line_id", "size_text", "size", "size_is_valid")


PARSE_SIZE_SQL = f"""
WITH {UPLOADED_LINES_CTE}
SELECT line_id, f.size AS size_text, bytes AS size, size_ok AS size_is_valid FROM typed
"""


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each line as blank, malformed or valid, with typed fields for valid lines."""
    return _load_parsed_lines(spark, data_dir).select(
        "line_id", "outcome", *schemas.REQUEST
    )


PARSE_ACCESS_LOG_SQL = f"""
WITH {UPLOADED_LINES_CTE}
SELECT line_id, outcome, host, ts, request_date, utc_offset_seconds, method, path, protocol,
    status, size
FROM parsed
"""


def valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid lines as typed records, without deduplicating them."""
    return parsing.valid_records(_load_parsed_lines(spark, data_dir))


VALID_RECORDS_SQL = f"""
WITH {UPLOADED_LINES_CTE}
SELECT line_id, delivery_id, host, ts, request_date, utc_offset_seconds, method, path, protocol,
    status, size
FROM valid
"""


def count_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid lines."""
    return parsing.count_lines_by_outcome(_load_parsed_lines(spark, data_dir)).select(
        "valid_lines"
    )


COUNT_VALID_RECORDS_SQL = (
    f"WITH {UPLOADED_LINES_CTE} SELECT count(*) AS valid_lines FROM valid"
)


def count_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-blank lines that fail to parse."""
    return parsing.count_lines_by_outcome(_load_parsed_lines(spark, data_dir)).select(
        "malformed_lines"
    )


COUNT_MALFORMED_LINES_SQL = f"""
WITH {UPLOADED_LINES_CTE}
SELECT count(*) AS malformed_lines FROM parsed WHERE outcome = 'malformed'
"""


def malformed_line_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed parsing stage and the invalid text for each malformed line."""
    return parsing.malformed_lines(_load_parsed_lines(spark, data_dir)).select(
        "line_id", "reason", "bad_text"
    )


MALFORMED_LINE_REASONS_SQL = f"""
WITH {UPLOADED_LINES_CTE}
SELECT line_id,
    CASE WHEN f IS NULL THEN 'layout' WHEN NOT time_ok THEN 'time' ELSE 'size' END AS reason,
    CASE reason WHEN 'layout' THEN line WHEN 'time' THEN f.time ELSE f.size END AS bad_text
FROM parsed WHERE outcome = 'malformed'
"""


def malformed_line_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring malformed-line patterns to identify unsupported formats and faulty loggers."""
    return patterns.find_malformed_line_patterns(
        parsing.malformed_lines(_load_parsed_lines(spark, data_dir))
    )


def preview_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five valid records in input order."""
    return parsing.preview_records(valid_records(spark, data_dir), ["line_id"])


PREVIEW_RECORDS_SQL = f"""
WITH {UPLOADED_LINES_CTE}
SELECT row_number() OVER (ORDER BY line_id)::INT AS rank, line_id, host, {ISO_TIME},
    method, path, protocol, status, size
FROM valid ORDER BY line_id LIMIT 5
"""


def log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard log summary as report rows, including the malformed line count."""
    summary_df = summaries.log_summary(
        _load_parsed_lines(spark, data_dir), position=["line_id"]
    )
    return summaries.flatten_summary(summary_df)


LOG_SUMMARY_SQL = f"""
WITH {UPLOADED_LINES_CTE}
{build_summary_sql("valid", "line_id", "SELECT count(*) FROM parsed WHERE outcome = 'malformed'")}
"""
