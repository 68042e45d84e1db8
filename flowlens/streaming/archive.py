"""Land message topics in one archive table, partitioned by topic and day.

A micro-batch writes partitions of its own, ``topic/day/batch``, and replaces only
these when it is done again.  So every message is in the archive once, whatever
stops and restarts there are.  The value's bytes stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlens.functions.timecols import utc_day

ARCHIVE_SCHEMA = ("partition int, offset bigint, timestamp timestamp, value binary, arrived_at timestamp, "
                  "topic string, day date, batch_id bigint")


def start_archive_stream(spark: SparkSession, messages: DataFrame, topic: str, archive: str, checkpoint: str,
                         trigger: dict | None = None, lane: int = 0, lanes: int = 1) -> StreamingQuery:
    """Append the messages of ``topic`` to ``archive``; several topics can do so at the same time.

    So can several streams that share a topic, each with a ``lane`` of its own below ``lanes``.
    """
    arrived = F.col("arrived_at") if "arrived_at" in messages.columns else F.lit(None).cast("timestamp")
    rows = messages.select(
        "partition", "offset", "timestamp", "value", arrived.alias("arrived_at"),
        F.lit(topic).alias("topic"), utc_day("timestamp").alias("day"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        numbered = batch.withColumn("batch_id", F.lit(batch_id * lanes + lane))
        (numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("topic", "day", "batch_id").parquet(archive))

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return writer.queryName(f"archive_{topic}_{lane}").trigger(**(trigger or {"availableNow": True})).start()


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """All archived messages; filters on ``topic`` and ``day`` read only their partitions."""
    rows = spark.read.schema(ARCHIVE_SCHEMA).parquet(archive)
    return rows.select("topic", "day", "partition", "offset", "timestamp", "value", "arrived_at")
