"""Web-server access-log analytics on Apache Spark.

The top-level API covers reading, parsing and summarising raw log files. Further analyses are in
`footfall.operators`, `footfall.graph` and `footfall.models`; jobs that keep tables up to date are
in `footfall.jobs` and `footfall.streaming`.
"""

from footfall.jobs.raw_logs import (
    convert_logs,
    explore_logs,
    publish_summary,
    run_log_job,
)
from footfall.operators.parsing import (
    malformed_lines,
    parse_access_log,
    parse_records,
    serialise_records,
    valid_records,
)
from footfall.operators.summary import log_summary, summarise_records
from footfall.session import build_session
from footfall.sources.log_files import read_log, read_numbered_log
from footfall.sources.outputs import read_records, write_records

__all__ = [
    "build_session",
    "convert_logs",
    "explore_logs",
    "log_summary",
    "malformed_lines",
    "parse_access_log",
    "parse_records",
    "publish_summary",
    "read_log",
    "read_numbered_log",
    "read_records",
    "run_log_job",
    "serialise_records",
    "summarise_records",
    "valid_records",
    "write_records",
]
