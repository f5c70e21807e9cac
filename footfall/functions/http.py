"""Predicates and aggregates over request records, shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

OK = 200
NOT_MODIFIED = 304
NOT_FOUND = 404


def is_get() -> Column:
    """Check whether the method is `GET` (case-sensitive)."""
    return col("method") == "GET"


def has_status(*statuses: int) -> Column:
    """Check whether the status is one of the given codes."""
    return col("status").isin(*statuses)


def is_success() -> Column:
    """Check whether the status is exactly 200. Partial and not-modified responses do not count."""
    return has_status(OK)


def is_error() -> Column:
    """Check whether the status is a client or server error (4xx or 5xx)."""
    return col("status").between(400, 599)


def is_server_error() -> Column:
    """Check whether the status is a server error (5xx)."""
    return col("status").between(500, 599)


def exceeds_error_thresholds(
    errors: Column, requests: Column, min_errors: int, min_rate: float
) -> Column:
    """Check whether both the error count and the error rate reach their thresholds."""
    return (errors >= min_errors) & (errors / requests >= min_rate)


def server_label() -> Column:
    """Return the source server's name, or `unknown` if it is null."""
    return coalesce("server_name", lit("unknown")).alias("server_name")


def request_count() -> Column:
    """Count the requests in each group."""
    return count("*").alias("requests")


def distinct_host_count() -> Column:
    """Return the exact distinct client count for each group."""
    return count_distinct("host").alias("hosts")


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values in each group, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def total_bytes() -> Column:
    """Sum the non-null response sizes in each group, returning 0 if there are none."""
    return sum_or_zero("size").alias("total_bytes")
