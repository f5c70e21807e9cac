"""Access-log analytics on Spark: one subcommand per job."""

import argparse
import inspect
import json
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from footfall.errors import FootfallError
from footfall.jobs import (
    archive,
    audience,
    incremental,
    merged_logs,
    named_files,
    path_counts,
    pseudonymous,
    quarantine,
    raw_logs,
    upkeep,
    warehouse,
)
from footfall.operators.parsing import parse_records
from footfall.plans.catalog import discover_queries
from footfall.plans.exports import SECRET_SETTING
from footfall.session import build_session
from footfall.sources import log_files, tables
from footfall.sources.log_files import LATIN_1, UTF_8
from footfall.sources.scratch import checkpoint, save_and_measure
from footfall.sources.store import Store
from footfall.streaming import ingest, metrics, recoveries, sessions
from footfall.streaming.feed import read_feed

_FEED_JOBS = {
    "ingest": ingest.start_feed_ingest,
    "running-summary": metrics.start_running_summary,
    "status-windows": metrics.start_status_windows,
    "top-get-paths": metrics.start_top_get_paths,
    "error-alerts": metrics.start_error_alerts,
    "host-sessions": sessions.start_host_sessions,
    "failure-recoveries": recoveries.start_failure_recoveries,
}


def _show_report(report: DataFrame) -> None:
    """Print all rows of a report. Row counts are bounded by a top N, dates or status codes."""
    checkpointed, stats = save_and_measure(checkpoint, report)
    checkpointed.show(stats["count"], truncate=False)


def _read_records(spark: SparkSession, args: Namespace) -> DataFrame:
    return parse_records(log_files.read_log(spark, args.logs, args.encoding))


def _read_uploads(spark: SparkSession, args: Namespace) -> tuple[DataFrame, DataFrame]:
    return tables.access_lines(spark, args.data), tables.log_deliveries(
        spark, args.data
    )


def _run_report(spark: SparkSession, args: Namespace) -> None:
    """Parse log files, write the records and print the standard reports."""
    _show_report(
        raw_logs.run_log_job(spark, args.logs, args.output, args.top, args.encoding)
    )


def _run_summary(spark: SparkSession, args: Namespace) -> None:
    """Write a summary of the log files to a single JSON file and print it."""
    summary = raw_logs.publish_summary(
        spark, args.logs, args.output, args.top, args.encoding
    )
    print(json.dumps(summary, indent=2))


def _run_explore(spark: SparkSession, args: Namespace) -> None:
    """Print a preview, the daily time series and the response size distribution for log files."""
    exploration = raw_logs.explore_logs(spark, args.logs, args.top, args.encoding)
    for name, table in vars(exploration).items():
        print(name)
        _show_report(table)


def _run_convert(spark: SparkSession, args: Namespace) -> None:
    """Convert log files to the Parquet record table and print the line counts."""
    print(
        json.dumps(raw_logs.convert_logs(spark, args.logs, args.output, args.encoding))
    )


def _run_archive(spark: SparkSession, args: Namespace) -> None:
    """Add log files to the date-partitioned archive."""
    archive.add_to_archive(_read_records(spark, args), args.output, args.batch)


def _run_count_paths(spark: SparkSession, args: Namespace) -> None:
    """Merge log files into the stored daily GET counts per path."""
    merged = path_counts.merge_path_counts(
        _read_records(spark, args), args.output, args.batch
    )
    print(f"batch {args.batch} {'merged' if merged else 'was merged before'}")


def _run_audience(spark: SparkSession, args: Namespace) -> None:
    """Merge log files into the stored client sketches and print rolling audience estimates."""
    audience.merge_host_sketches(_read_records(spark, args), args.output)
    _show_report(
        audience.estimate_rolling_audience(spark, args.output).orderBy("request_date")
    )


def _run_load(spark: SparkSession, args: Namespace) -> None:
    """Load all uploaded lines, quarantine the malformed ones and print the totals."""
    delivery_counts = quarantine.load_with_quarantine(
        *_read_uploads(spark, args), args.output
    )
    _show_report(delivery_counts.drop("delivery_id").groupBy().sum())


def _run_repair(spark: SparkSession, args: Namespace) -> None:
    """Repair a load's quarantined lines where possible and move them to the record table."""
    print(f"recovered {quarantine.repair_quarantine(spark, args.output)} lines")


def _run_load_files(spark: SparkSession, args: Namespace) -> None:
    """Load the given files, isolating corrupt ones, and print a per-file report."""
    _show_report(
        named_files.load_named_files(spark, args.files, args.output, args.encoding)
    )


def _run_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the current uploads into one time-ordered, compressed log per day."""
    merged_logs.merge_server_logs(*_read_uploads(spark, args), args.output)


def _run_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Load archived records into the fact table and its host and path dimensions."""
    records = tables.access_records(spark, args.data)
    loaded = warehouse.load_requests(records, args.output, args.batch, "record_id")
    print(f"batch {args.batch} {'loaded' if loaded else 'was loaded before'}")


def _run_retain(spark: SparkSession, args: Namespace) -> None:
    """Add archived records to a store whose older days are rolled up by the upkeep command."""
    records = tables.access_records(spark, args.data)
    stored = upkeep.store_records(Store(spark, args.output), records, args.batch)
    print(f"batch {args.batch} {'stored' if stored else 'was stored before'}")


def _run_upkeep(spark: SparkSession, args: Namespace) -> None:
    """Roll up retained days before a cutoff, compact small files and list orphaned data."""
    result = upkeep.maintain_archive(
        Store(spark, args.output), args.cutoff, args.file_bytes
    )
    print(json.dumps(vars(result), indent=2))


def _run_pseudonymise(spark: SparkSession, args: Namespace) -> None:
    """Publish a pseudonymised archive, using spark.footfall.pseudonymSecret as the secret key."""
    records = tables.access_records(spark, args.data)
    secret = spark.conf.get(SECRET_SETTING, "")
    pseudonymous.publish_pseudonymous(records, args.output, secret)


def _run_sync(spark: SparkSession, args: Namespace) -> None:
    """Load new uploads incrementally, replacing records from older versions of the same files."""
    print(
        f"loaded {incremental.load_new_deliveries(*_read_uploads(spark, args), args.output)} uploads"
    )


def _run_watch(spark: SparkSession, args: Namespace) -> None:
    """Watch a folder and ingest each new log file exactly once."""
    lines = log_files.watch_log_folder(spark, args.folder, args.encoding)
    ingest.start_folder_ingest(lines, args.output, args.every).awaitTermination()


def _run_follow(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table from the live feed folder."""
    _FEED_JOBS[args.job](
        read_feed(spark, args.folder), args.output, args.every
    ).awaitTermination()


def _run_follow_404s(spark: SparkSession, args: Namespace) -> None:
    """Track paths that fail in the live feed but succeeded in the archive."""
    feed = read_feed(spark, args.folder)
    records = tables.access_records(spark, args.data)
    query = metrics.start_newly_broken_paths(
        feed, args.output, args.every, archive=records
    )
    query.awaitTermination()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data folder, and print or save its result."""
    result = discover_queries()[args.name](spark, args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError("must be a whole number of at least 1")
    return int(text)


_ARGUMENTS = {
    "logs": {"nargs": "+", "help": "log files, folders or globs; plain or gzip"},
    "files": {"nargs": "+", "help": "log files, each by its literal path"},
    "folder": {"help": "the folder in which new files arrive"},
    "data": {"help": "the folder that holds the input tables"},
    "job": {"choices": list(_FEED_JOBS)},
    "name": {
        "choices": list(discover_queries()),
        "metavar": "name",
        "help": "see the list command",
    },
    "--output": {"required": True, "help": "where to write"},
    "--batch": {
        "required": True,
        "help": "a name for this input, so that a repeat is harmless",
    },
    "--cutoff": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the first day to keep",
    },
    "--file-bytes": {
        "type": _parse_positive_int,
        "default": upkeep.TARGET_FILE_BYTES,
        "help": "target file size",
    },
    "--top": {
        "type": _parse_positive_int,
        "default": 10,
        "help": "how many paths to rank (default 10)",
    },
    "--encoding": {"choices": [UTF_8, LATIN_1], "help": "default %(default)s"},
    "--every": {
        "help": "keep running at an interval like '1 minute' instead of catching up once"
    },
    "--save": {"help": "a new folder to store the whole result in, as Parquet"},
    "--rows": {
        "type": _parse_positive_int,
        "default": 50,
        "help": "how many rows to print (default 50)",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="footfall", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, arguments: str, encoding: str = UTF_8
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.set_defaults(run=handler, encoding=encoding)

    add_command("report", _run_report, "logs --output --top --encoding")
    add_command("summary", _run_summary, "logs --output --top --encoding", LATIN_1)
    add_command("explore", _run_explore, "logs --top --encoding", LATIN_1)
    add_command("convert", _run_convert, "logs --output --encoding")
    add_command("archive", _run_archive, "logs --output --batch --encoding")
    add_command("count-paths", _run_count_paths, "logs --output --batch --encoding")
    add_command("audience", _run_audience, "logs --output --encoding")
    add_command("load", _run_load, "data --output")
    add_command("repair", _run_repair, "--output")
    add_command("load-files", _run_load_files, "files --output --encoding", LATIN_1)
    add_command("merge", _run_merge, "data --output")
    add_command("warehouse", _run_warehouse, "data --output --batch")
    add_command("retain", _run_retain, "data --output --batch")
    add_command("upkeep", _run_upkeep, "--output --cutoff --file-bytes")
    add_command("pseudonymise", _run_pseudonymise, "data --output")
    add_command("sync", _run_sync, "data --output")
    add_command("watch", _run_watch, "folder --output --every --encoding", LATIN_1)
    add_command("follow", _run_follow, "job folder --output --every")
    add_command("follow-404s", _run_follow_404s, "folder data --output --every")
    add_command("query", _run_query, "name data --save --rows")
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:28}{inspect.getdoc(query)}")
        return 0
    try:
        args.run(build_session(), args)
    except (FootfallError, AnalysisException, ValueError) as error:
        print(f"footfall: {error}", file=sys.stderr)
        if error.__cause__:
            print(error.__cause__, file=sys.stderr)
        return 1
    return 0
