"""Restore log files stored as table rows to a folder that the jobs can read."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lpad,
    substring,
    substring_index,
    when,
)

from footfall.sources import filesystem

# Ids are offset into the positive range and zero-padded, so that file names sort in id order.
_ID_OFFSET = str(10**19)
_NAME_DIGITS = 20
_WIDE_INTEGER = f"decimal({_NAME_DIGITS}, 0)"


def restored_file_id(file_path: Column | str) -> Column:
    """Extract the original `file_id` from the path of a file written by `restore_log_files`."""
    digits = substring(substring_index(file_path, "/", -1), 1, _NAME_DIGITS)
    return (digits.cast(_WIDE_INTEGER) - lit(_ID_OFFSET).cast(_WIDE_INTEGER)).cast(
        "bigint"
    )


def _restored_name() -> Column:
    offset_id = col("file_id") + lit(_ID_OFFSET).cast(_WIDE_INTEGER)
    extension = when(col("file_name").endswith(".gz"), ".log.gz").otherwise(".log")
    return concat(lpad(offset_id.cast("string"), _NAME_DIGITS, "0"), extension)


def write_files(files_df: DataFrame, folder: str) -> None:
    """Write each (`name`, `content`) row as a file in a shared folder.

    Executors write each file under a temporary name and rename it when complete, so this is safe
    for task retries and for streaming queries that read the folder.
    """
    location = filesystem.to_arrow_path(
        filesystem.qualify_path(files_df.sparkSession, folder)
    )
    temp_prefix = filesystem.DRAFT

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(location)
        fs.create_dir(root)
        temp_path = f"{root}/{temp_prefix}{uuid.uuid4().hex}"
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"]):
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{root}/{name}")
            yield batch.select(["name"])

    files_df.mapInArrow(write_batches, "name string").write.format("noop").mode(
        "append"
    ).save()


def restore_log_files(files_df: DataFrame, folder: str) -> None:
    """Write each (`file_id`, `file_name`, `file_bytes`) row as a file in a shared folder.

    Files are named by id, because stored names may be duplicated or unsafe as paths.
    """
    write_files(
        files_df.select(_restored_name(), "file_bytes").toDF("name", "content"), folder
    )
