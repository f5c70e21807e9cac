"""File and folder operations on the Hadoop FileSystem API, so any path that Spark accepts works."""

import posixpath
import re
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from footfall.errors import OutputError

DRAFT = "_draft-"
REPLACED = "_replaced-"
# Names of the markers, checksums, temporary files and backups of Spark, Hadoop and this library.
BOOKKEEPING = re.compile(
    r"_SUCCESS|_temporary|\.spark-staging-.*|\..+\.crc|.+\._COPYING_"
    rf"|({DRAFT}|{REPLACED})[0-9a-f]{{32}}.*"
)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _unique_sibling_path(path: str, prefix: str) -> str:
    folder, name = posixpath.split(path)
    # Spark treats any name containing an equals sign as a partition, even a hidden one.
    return posixpath.join(
        folder, f"{prefix}{uuid.uuid4().hex}-{name.replace('=', '-')}"
    )


def _rename(spark: SparkSession, source: str, target: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, source)
    return fs.rename(hadoop_path, _get_filesystem_and_path(spark, target)[1])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_arrow_path(hadoop_path: str) -> str:
    """Convert a qualified Hadoop path to the format that Arrow's file systems expect."""
    return re.sub(r"^s3[an]:", "s3:", hadoop_path.removeprefix("file:"))


def literal(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def _extract_paths(spark: SparkSession, statuses: JavaObject | None) -> list[str]:
    """Fetch the paths of a `FileStatus` array in bulk, avoiding a JVM call per path."""
    if not statuses:
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly inside a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        map(posixpath.basename, _extract_paths(spark, fs.listStatus(hadoop_path)))
    )


def expand_glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the qualified paths that match a glob."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return _extract_paths(spark, fs.globStatus(hadoop_path))


def list_files_recursive(spark: SparkSession, path: str) -> Iterator[tuple[str, int]]:
    """Yield the URI and size of a file, or of every non-`BOOKKEEPING` file under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    if status.isFile():
        yield status.getPath().toUri().toString(), status.getLen()
        return
    for name in list_names(spark, path):
        if not BOOKKEEPING.fullmatch(name):
            yield from list_files_recursive(spark, f"{path}/{name}")


def get_folder_usage(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the number of files under a folder and their total size in bytes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named folder in `parent` that is deleted when the application exits."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark, f"{parent}/{label}-{uuid.uuid4().hex}"
    )
    hadoop_path = fs.makeQualified(hadoop_path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return hadoop_path.toString()


def remove_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder early, but only if `make_temporary_folder` created it in this application."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


class ManagedFolder:
    """A uniquely named folder created by `write`. Only this object can delete it."""

    def __init__(
        self, spark: SparkSession, parent: str, write: Callable[[str], None]
    ) -> None:
        self._spark = spark
        self.name = uuid.uuid4().hex
        self.path = posixpath.join(parent, self.name)
        write(self.path)
        self.contents = set(list_names(spark, self.path))

    def keep_only(self, names: Collection[str]) -> None:
        """Delete the entries created by `write` except `names`, then the folder if it is empty."""
        for name in self.contents.difference(names):
            fs, hadoop_path = _get_filesystem_and_path(
                self._spark, f"{self.path}/{name}"
            )
            fs.delete(hadoop_path, True)
        self.contents.intersection_update(names)
        if not list_names(self._spark, self.path):
            fs, hadoop_path = _get_filesystem_and_path(self._spark, self.path)
            fs.delete(hadoop_path, False)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new, small UTF-8 file, creating its parent folders."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a temporary path that replaces `path` on success and is deleted on failure.

    Existing data is never deleted. It is backed up with the `REPLACED` prefix in the same folder.
    """
    path = qualify_path(spark, path)
    temp_path = _unique_sibling_path(path, DRAFT)
    backup_path = _unique_sibling_path(path, REPLACED)
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    try:
        yield temp_path
        target_exists = exists(spark, path)
        if target_exists and not _rename(spark, path, backup_path):
            raise OutputError(f"could not move {path} aside")
        if not _rename(spark, temp_path, path):
            if target_exists:
                _rename(spark, backup_path, path)
            raise OutputError(f"could not put the new {path} in place")
    finally:
        fs.delete(hadoop_path, True)


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file in its own new folder, so that only one concurrent writer succeeds.

    Renaming a file overwrites its target on some file systems, but renaming a folder never
    replaces a non-empty one. A marker file in the folder identifies whose rename succeeded.
    """
    folder, name = posixpath.split(path)
    temp_folder = _unique_sibling_path(folder, DRAFT)
    marker = f"_by-{uuid.uuid4().hex}"
    write_text(spark, f"{temp_folder}/{name}", text)
    write_text(spark, f"{temp_folder}/{marker}", "")
    if not (
        _rename(spark, temp_folder, folder) and exists(spark, f"{folder}/{marker}")
    ):
        raise OutputError(f"could not create {path}; is another job writing there?")
