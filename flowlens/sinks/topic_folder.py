"""A message topic kept as Parquet files in a folder.

Where no broker is at hand (tests, backfills, air-gapped replays), a folder
stands in for a topic: publishing appends files with the topic columns
``partition, offset, timestamp, key, value`` and reading returns them.  Each
Spark task becomes one topic partition per publish call and numbers its
messages from the partition's next free offset, so offsets stay unique and
increasing within a partition across calls.  Use
:func:`flowlens.sources.topics.write_kafka` for a real broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

TOPIC_COLUMNS = ["partition", "offset", "timestamp", "key", "value"]


def publish(df: DataFrame, folder: str) -> None:
    """Append ``key``/``value`` rows (value text or binary) to the folder topic."""
    spark = df.sparkSession
    try:
        base = (spark.read.parquet(folder).groupBy("partition")
                .agg((F.max("offset") + 1).alias("__base")))
    except AnalysisException:  # nothing published yet
        base = None
    rows = df.select(
        F.spark_partition_id().alias("partition"),
        # Row index inside the task: the low 33 bits of monotonically_increasing_id.
        F.expr("monotonically_increasing_id() & 8589934591").alias("__idx"),
        F.current_timestamp().alias("timestamp"),
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
    )
    if base is not None:
        # One row per topic partition: bounded by the publisher's task count.
        rows = rows.join(F.broadcast(base), "partition", "left")
        offset = F.coalesce(F.col("__base"), F.lit(0)) + F.col("__idx")
    else:
        offset = F.col("__idx")
    rows.select("partition", offset.cast("bigint").alias("offset"), "timestamp", "key", "value") \
        .write.mode("append").parquet(folder)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """All messages of the folder topic, earliest first within each partition."""
    return spark.read.parquet(folder).select(*TOPIC_COLUMNS)
