"""Tests for streaming ingestion with late-arriving files and restarts."""

import gzip
import os

import pyarrow.parquet as pq
import pytest
from footfall.operators import parsing
from footfall.sources.log_files import watch_log_folder
from footfall.streaming import ingest
from tests.builders import timestamp_at, line, make_dataframe
from tests.tables import load, rows

DAY = 86_400


def test_folder_ingest_loads_each_file_once_regardless_of_age(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    log_bytes = f"{line()}\r\n{line()}\n\njunk \xe9".encode("latin-1")

    for name, content in [
        ("a.log", log_bytes),
        ("b.log.gz", gzip.compress(log_bytes)),
        ("c.log", b""),
    ]:
        (input_dir / name).write_bytes(content)
        if name != "a.log":
            os.utime(input_dir / name, (DAY, DAY))
        ingest.start_folder_ingest(
            watch_log_folder(spark, str(input_dir)), output_dir
        ).awaitTermination()

    ingested_df = ingest.read_ingested_lines(spark, output_dir)
    assert parsing.valid_records(ingested_df).count() == 4
    assert (
        rows(parsing.malformed_lines(ingested_df).select("line")) == [("junk é",)] * 2
    )
