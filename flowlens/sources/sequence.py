"""Counting sources: 0, 1, 2, ... as a batch or as a restartable stream.

The batch form is ``spark.range``.  The stream form uses Spark's
``rate-micro-batch`` source, which emits a fixed number of rows per
micro-batch and records its position in the query checkpoint, so a
restarted query continues where it stopped.  ``limit`` keeps the first
``limit`` numbers; ``wrap`` folds the counter back to 0 on reaching it (the
source then never ends).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INT_MAX = 2_147_483_647


def sequence_batch(spark: SparkSession, n: int, partitions: int | None = None) -> DataFrame:
    """Numbers ``0 .. n-1`` as column ``n`` (int)."""
    return spark.range(0, n, 1, partitions).select(F.col("id").cast("int").alias("n"))


def sequence_stream(spark: SparkSession, rows_per_batch: int = 1000, limit: int | None = None,
                    wrap: int | None = INT_MAX, partitions: int | None = None) -> DataFrame:
    """A stream of counters ``n``; ``limit`` keeps the first numbers only."""
    reader = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", str(rows_per_batch))
    if partitions:
        reader = reader.option("numPartitions", str(partitions))
    df = reader.load()
    if limit is not None:
        df = df.filter(F.col("value") < F.lit(limit))
    value = F.col("value") % F.lit(wrap) if wrap else F.col("value")
    return df.select(value.cast("int").alias("n"))
