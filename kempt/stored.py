"""Intermediate tables that several steps read: written once, read by column, deleted after use."""

from __future__ import annotations

import atexit
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from kempt.session import new_run_id, shared_dir, work_path

#: For each table that was written here and is still there, what deletes it.
_delete: list[Callable[[], object]] = []


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as Parquet in the shared folder, so that each later step reads only its columns.

    It is deleted at the end of the ``stored_for`` block around the call, or else when the program
    ends.  Without a shared folder, the rows are persisted by the executors instead.
    """
    spark = df.sparkSession
    if not shared_dir(spark):
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    path = work_path(spark, "stored", new_run_id())
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    _delete.append(lambda: files.delete(folder, True))
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _clear(keep: int = 0) -> None:
    while len(_delete) > keep:
        with suppress(Py4JError, OSError):  # Spark has ended before the program
            _delete.pop()()


@contextmanager
def stored_for() -> Iterator[None]:
    """Deletes the tables stored within the block at its end; nothing lazy that reads them may leave it."""
    before = len(_delete)
    try:
        yield
    finally:
        _clear(before)


atexit.register(_clear)
