"""Streaming word counts per arrival hour, updated as lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flowlens.plans.text_feed import hourly_word_counts
from flowlens.sinks.keyed_table import KeyedTable
from flowlens.streaming.runner import state_partitions as partitions_for_state


def start_word_count_stream(spark: SparkSession, lines: DataFrame, table: KeyedTable, checkpoint: str,
                            trigger: dict | None = None, delay: str | None = None,
                            state_partitions: int | None = None) -> StreamingQuery:
    """Emit updated (window, token) counts each micro-batch into a keyed table.

    With ``delay`` set, a watermark on ``received_at`` lets Spark drop the
    state of hours that can no longer change.
    """
    if delay:
        lines = lines.withWatermark("received_at", delay)
    writer = (hourly_word_counts(lines).writeStream.outputMode("update")
              .foreachBatch(lambda batch, batch_id: table.upsert(batch, batch_id))
              .option("checkpointLocation", checkpoint).queryName("hourly_word_counts"))
    with partitions_for_state(spark, state_partitions):
        return writer.trigger(**(trigger or {"availableNow": True})).start()
