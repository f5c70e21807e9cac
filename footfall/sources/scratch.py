"""Materialise intermediate results in shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from footfall.errors import FootfallError
from footfall.session import is_local_mode
from footfall.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_STAGING_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be accessible to every executor.

    It may be unset only in local mode, where it defaults to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise FootfallError(
                f"set {SHARED_FOLDER_SETTING} to a folder shared by the cluster"
            )
        folder = tempfile.mkdtemp(prefix="footfall-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def make_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder under the shared folder for the lifetime of the application."""
    return filesystem.make_temporary_folder(spark, get_shared_folder(spark), label)


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path inside a new folder created by `make_scratch_folder`."""
    return f"{make_scratch_folder(spark, label)}/{label}"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a block; lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint an aggregate for reuse and truncate its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, divide_by: Sequence[str] = ()) -> DataFrame:
    """Materialise a DataFrame as Parquet, partitioned by `divide_by`, and truncate its lineage.

    Unlike a checkpoint, a staged table supports column pruning and gives the optimiser accurate size
    statistics. This suits record-level data and the state of iterative algorithms, where size
    estimates would compound with each iteration.
    """
    spark = rows.sparkSession
    folder = make_scratch_folder(spark, "stage")
    rows.write.parquet(f"{folder}/rows", partitionBy=list(divide_by))
    staged = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    _STAGING_FOLDERS[staged] = folder
    return staged


def delete_staged(rows: DataFrame) -> None:
    """Delete the files backing a DataFrame returned by `stage`. It must not be read afterwards.

    This is a no-op for any other DataFrame.
    """
    if folder := _STAGING_FOLDERS.pop(rows, None):
        filesystem.remove_temporary_folder(rows.sparkSession, folder)


def save_and_measure(
    save: Callable[[DataFrame], DataFrame], rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Apply `checkpoint` or `stage`, observing the row `count` and other metrics in the same pass."""
    observation = Observation()
    columns = [
        expr.alias(name) for name, expr in {"count": count("*"), **metrics}.items()
    ]
    return save(rows.observe(observation, *columns)), observation.get
