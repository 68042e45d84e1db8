"""Streaming metric ingest: decode, split valid and malformed, write both tables.

Each micro-batch is decoded once (cached for the two writes) and written
into ``batch_id=<n>`` folders of the event and quarantine tables with
overwrite, so a replayed batch replaces its first attempt: every message is
written exactly once whatever stops and restarts happen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlens.plans.metrics import decode_messages

EVENT_COLUMNS = ["partition", "offset", "name", "timestamp", "field", "tags"]


def start_metric_ingest_stream(spark: SparkSession, messages: DataFrame, events_path: str,
                               quarantine_path: str, checkpoint: str,
                               trigger: dict | None = None) -> StreamingQuery:
    decoded = decode_messages(messages)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            (batch.filter("valid")
                  .select("partition", "offset", "name", F.col("event_ms").alias("timestamp"), "field", "tags")
                  .write.mode("overwrite").parquet(f"{events_path}/batch_id={batch_id}"))
            (batch.filter(~F.col("valid"))
                  .select("partition", "offset", "timestamp", F.col("text").alias("value"))
                  .write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}"))
        finally:
            batch.unpersist()

    writer = (decoded.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint).queryName("metric_ingest"))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_events(spark: SparkSession, events_path: str) -> DataFrame:
    return spark.read.parquet(events_path).select(*EVENT_COLUMNS)
