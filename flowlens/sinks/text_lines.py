"""Text-line sinks: a parallel custom line writer and plain text folders.

:class:`LineFileWriter` is a ``foreach`` writer: each task opens its own
output (``open``), writes rows (``process``) and publishes the file on
``close``.  A file is named after its epoch and partition and written through
a temporary name, so a retried task replaces its own file and a line is
written once per run.  The folder's URI chooses the file system (``file:``,
``hdfs:``, ``s3:`` and others that Arrow knows).
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``folder``, and its path there; a plain path is local."""
    if folder.startswith("file:") and not folder.startswith("file://"):
        folder = "file://" + folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder)


class LineFileWriter:
    """Writes one text line per row (column ``line``) into ``folder``."""

    def __init__(self, folder: str, column: str = "line"):
        self.folder = folder
        self.column = column
        self._system = None
        self._out = None
        self._tmp = None
        self._final = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self._system, root = file_system(self.folder)
        self._system.create_dir(root, recursive=True)
        self._final = f"{root}/part-{epoch_id:08d}-{partition_id:05d}.txt"
        self._tmp = f"{self._final}.{uuid.uuid4().hex}.inprogress"
        self._out = self._system.open_output_stream(self._tmp)
        return True

    def process(self, row) -> None:
        value = row[self.column]
        self._out.write((("null" if value is None else value) + "\n").encode("utf-8"))

    def close(self, error) -> None:
        if self._out is None:
            return
        self._out.close()
        if error is None:
            self._system.move(self._tmp, self._final)
        else:
            self._system.delete_file(self._tmp)


def write_lines(df: DataFrame, folder: str, column: str = "line") -> None:
    """Write a column as text lines (``\\n`` separated) into a new folder."""
    df.select(F.col(column).alias("value")).write.option("lineSep", "\n").text(folder)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of a text folder split on ``\\n`` only (a ``\\r`` stays in the line)."""
    return (spark.read.option("lineSep", "\n").option("pathGlobFilter", "*.txt").text(folder)
                 .withColumnRenamed("value", "line"))
