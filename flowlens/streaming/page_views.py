"""Streaming page-view counts kept in a keyed table.

``groupBy(app_id).count()`` in update mode: Spark counts per task before the
shuffle (so a hot app sends one partial count per task), keeps the running
totals in the state store, and emits the updated totals after each
micro-batch.  ``foreachBatch`` upserts them by ``app_id`` into a
:class:`KeyedTable`; offsets and totals are checkpointed, so a restart
neither loses nor double-counts a view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlens.sinks.keyed_table import KeyedTable
from flowlens.sources.topics import message_text
from flowlens.streaming.runner import state_partitions as partitions_for_state


def view_counts(messages: DataFrame) -> DataFrame:
    views = messages.select(message_text("value").alias("app_id")).filter(F.col("app_id").isNotNull())
    return views.groupBy("app_id").agg(F.count(F.lit(1)).alias("pv"))


def start_page_view_stream(spark: SparkSession, messages: DataFrame, table: KeyedTable,
                           checkpoint: str, trigger: dict | None = None,
                           state_partitions: int | None = None) -> StreamingQuery:
    """Start the running page-view count over a message stream."""
    writer = (view_counts(messages).writeStream.outputMode("update")
              .foreachBatch(lambda batch, batch_id: table.upsert(batch, batch_id))
              .option("checkpointLocation", checkpoint)
              .queryName("page_view_running"))
    with partitions_for_state(spark, state_partitions):
        return writer.trigger(**(trigger or {"availableNow": True})).start()
