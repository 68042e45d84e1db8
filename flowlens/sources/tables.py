"""Parquet tables by name: one ``<name>.parquet`` file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of table ``name`` stored under ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType | str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read table ``name`` as a stream of new files.

    A folder ``<name>.parquet/`` is watched directly.  A single-file table is
    read by watching ``folder`` with a glob filter, because the file source
    only watches folders.  Spark's own file system for the path tells which it
    is, and a missing table is an error.
    """
    if schema is None:
        schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(folder, name)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(jvm_path):
        raise FileNotFoundError(f"no table at {path}")
    if files.getFileStatus(jvm_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files in ``folder`` as a stream of lines (column ``value``).

    A folder replaces a socket as the line source: it is read in parallel and
    replays after a restart from the checkpointed file list.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder)
