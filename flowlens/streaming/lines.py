"""Streaming lines into parallel custom writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flowlens.executor_code import ship_by_value
from flowlens.plans.text_feed import tagged_lines
from flowlens.sinks.text_lines import LineFileWriter


def start_tagged_lines_stream(spark: SparkSession, lines: DataFrame, tag: str, out_folder: str,
                              checkpoint: str, writers: int = 5,
                              trigger: dict | None = None) -> StreamingQuery:
    """Write ``value + ' ' + tag`` for every line through ``writers`` parallel writers.

    The tag is a job argument; each writer task opens, fills and publishes
    its own file per micro-batch.
    """
    ship_by_value()
    tagged = tagged_lines(lines, tag).repartition(writers)
    writer = (tagged.writeStream.foreach(LineFileWriter(out_folder))
              .option("checkpointLocation", checkpoint).queryName("tagged_lines"))
    return writer.trigger(**(trigger or {"availableNow": True})).start()
