"""Bringing rows with equal keys to the same task.

Grouping and joining operators do this themselves (the planner inserts the
exchange).  ``key_by`` is for the other cases: a keyed sink or a
per-partition writer that must see all rows of a key together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_by(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` (into ``partitions`` tasks if given)."""
    cols = [F.col(k) for k in keys]
    return df.repartition(partitions, *cols) if partitions else df.repartition(*cols)


def placement(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: rows and the number of distinct tasks holding them (1 once keyed)."""
    tagged = df.withColumn("__task", F.spark_partition_id())
    return tagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("__task").alias("tasks"),
    )
