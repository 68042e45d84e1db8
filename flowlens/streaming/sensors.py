"""Streaming sensor averages with an event-time watermark.

Readings are stamped with their epoch-millisecond event time, the watermark
trails the greatest event time seen by 5 seconds, and 1-second tumbling
window means are emitted in append mode: each window once, after the
watermark passes its end.  Rows for windows that have already closed are
dropped by Spark (``numRowsDroppedByWatermark``).  Spark advances the
watermark between micro-batches, so within a batch no row is dropped; the
per-row rule of :func:`flowlens.operators.lateness.flag_late_rows` is the
limit of one arrival per micro-batch, and a subset of its late rows is
dropped here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlens.functions.temperature import to_celsius
from flowlens.streaming.runner import state_partitions as partitions_for_state

SENSOR_SCHEMA = "id string, timestamp bigint, temperature double, arrived_at timestamp"


def windowed_means(readings: DataFrame, delay: str = "5 seconds", size: str = "1 second") -> DataFrame:
    stamped = readings.withColumn("event_time", F.timestamp_millis("timestamp"))
    stamped = stamped.withWatermark("event_time", delay)
    grouped = stamped.groupBy("id", F.window("event_time", size).alias("w")).agg(
        F.avg(to_celsius("temperature")).alias("temperature")
    )
    return grouped.select("id", F.unix_millis("w.end").alias("timestamp"), "temperature")


def start_sensor_window_stream(spark: SparkSession, readings: DataFrame, out_path: str, checkpoint: str,
                               trigger: dict | None = None, delay: str = "5 seconds",
                               state_partitions: int | None = None) -> StreamingQuery:
    """Append closed window means to a Parquet folder (exactly-once file sink)."""
    writer = (windowed_means(readings, delay).writeStream.outputMode("append").format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint)
              .queryName("sensor_window_averages"))
    with partitions_for_state(spark, state_partitions):
        return writer.trigger(**(trigger or {"availableNow": True})).start()


def rows_dropped_by_watermark(query: StreamingQuery) -> int:
    """Late rows the query's stateful operators dropped, summed over its recent progress reports."""
    total = 0
    for progress in query.recentProgress:
        for op in progress.get("stateOperators", []) if isinstance(progress, dict) else progress.stateOperators:
            value = op.get("numRowsDroppedByWatermark", 0) if isinstance(op, dict) else op.numRowsDroppedByWatermark
            total += int(value or 0)
    return total
