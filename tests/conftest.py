"""Shared fixtures for the Spark session and the input data directories."""

from contextlib import ExitStack

import pytest

from footfall.session import build_session
from tests import awkward_site
from tests.settings import large_data_routes, setting
from tests.tables import sample_dir


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a half-hour-offset time zone with DST, which must not affect results."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Thousands of tiny jobs run faster without the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/St_Johns",
            # The default manager forks a process for every rename on a local disk.
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing"
                ".FileSystemBasedCheckpointFileManager"
            ),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings for one test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(setting(spark, name, value))


@pytest.fixture
def as_if_large(spark):
    """Force the large-data code paths for one test, using `large_data_routes`."""
    with large_data_routes(spark):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small synthetic tables with ties, duplicates, hot keys and unusual text."""
    directory = tmp_path_factory.mktemp("awkward")
    awkward_site.write_tables(directory, awkward_site.generate_tables(seed=1))
    return str(directory)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory in which every input table is empty."""
    directory = tmp_path_factory.mktemp("empty")
    awkward_site.write_tables(directory, {})
    return str(directory)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Return the sample directory, or the edge-case directory with large-data code paths forced."""
    if request.param == "sample":
        return sample_dir("sf0.01")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("awkward_dir")
