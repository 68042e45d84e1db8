"""Streaming student sink: decode, set rejects aside, upsert by id.

Within a micro-batch each id's last usable message (message order) is
chosen with ``max_by``; the keyed table keeps, per id, the version with the
greatest message order, so replays and out-of-order batches leave the table
unchanged.  :func:`flowlens.sources.jdbc.upsert_jdbc` is the same step
against a SQL table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlens.functions.json_records import parse, student_from_variant
from flowlens.sinks.keyed_table import KeyedTable
from flowlens.sources.topics import message_text

STUDENT_COLUMNS = ["id", "name", "password", "age"]
ORDER_COLUMNS = ["__src", "__ts", "__partition", "__offset"]


def student_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["id"], ORDER_COLUMNS)


def initial_rows(students: DataFrame) -> DataFrame:
    """Existing table rows, ordered before every message."""
    return students.select(
        *STUDENT_COLUMNS, F.lit(0).alias("__src"), F.lit(None).cast("timestamp").alias("__ts"),
        F.lit(None).cast("int").alias("__partition"), F.lit(None).cast("bigint").alias("__offset"),
    )


def start_student_sink_stream(spark: SparkSession, messages: DataFrame, table: KeyedTable,
                              rejects_path: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    parsed = messages.withColumn("__json", parse(message_text("value")))
    decoded = parsed.withColumn("__s", student_from_variant(F.col("__json"))).drop("__json")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            (batch.filter(~F.col("__s.usable"))
                  .select("partition", "offset", "timestamp", message_text("value").alias("value"))
                  .write.mode("overwrite").parquet(f"{rejects_path}/batch_id={batch_id}"))
            usable = batch.filter("__s.usable").select(
                *[F.col(f"__s.{c}").alias(c) for c in STUDENT_COLUMNS],
                F.lit(1).alias("__src"), F.col("timestamp").alias("__ts"),
                F.col("partition").alias("__partition"), F.col("offset").alias("__offset"),
            )
            order = F.struct(*ORDER_COLUMNS)
            values = [c for c in STUDENT_COLUMNS if c != "id"] + ORDER_COLUMNS
            last = usable.groupBy("id").agg(F.max_by(F.struct(*values), order).alias("__r"))
            table.upsert(last.select("id", *[F.col(f"__r.{c}").alias(c) for c in values]), batch_id)
        finally:
            batch.unpersist()

    writer = (decoded.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint).queryName("student_sink"))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def current_students(table: KeyedTable) -> DataFrame:
    return table.read().select(*STUDENT_COLUMNS)
