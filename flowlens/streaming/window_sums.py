"""Restartable 1-second window means per sensor, kept as sums that later readings add to.

Every micro-batch judges which of its readings are late, and writes its part of
each window: sum and count of the readings in time, and of the late ones.  A mean is
one division over the parts, so a window can grow over many batches without any
reading being read again, and a correction for late readings needs the parts of
its own windows only.

The clock, which says how far the watermark has come, is written beside the sums.
Batches write folders of their own, with overwrite, and go by the clock of the batch
before.  A batch that a stop interrupts is therefore done again with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlens.functions.temperature import to_celsius
from flowlens.operators.lateness import Clock, flag_late_batches, flag_late_windows
from flowlens.streaming.runner import JobFolders

CLOCK_SCHEMA = "latest long, latest_but_last long"
SUMS_SCHEMA = "id string, timestamp long, total double, n long, kept long, late_total double, late_n long, late long"


def _clock_before(spark: SparkSession, dirs: JobFolders, batch_id: int) -> Clock:
    if batch_id == 0:
        return Clock()
    return Clock(*spark.read.schema(CLOCK_SCHEMA).parquet(f"{dirs.table('clock')}/batch_id={batch_id - 1}").first())


def window_parts(flagged: DataFrame) -> DataFrame:
    """What the readings add to their windows; combined per task before the shuffle."""
    celsius, late = to_celsius("temperature"), F.col("late")
    return flagged.groupBy("id", F.col("window_end").alias("timestamp")).agg(
        F.sum(F.when(~late, celsius)).alias("total"), F.count(F.when(~late, celsius)).alias("n"),
        F.count_if(~late).alias("kept"),
        F.sum(F.when(late, celsius)).alias("late_total"), F.count(F.when(late, celsius)).alias("late_n"),
        F.count_if(late).alias("late"),
    )


def start_window_sums_stream(spark: SparkSession, readings: DataFrame, dirs: JobFolders, interval_us: int | None = None,
                             trigger: dict | None = None) -> StreamingQuery:
    """Add the readings of a stream to the sums below ``dirs``.

    Lateness is judged reading by reading, or once per ``interval_us`` of
    arrival.  The stream must bring readings in order of arrival from one batch to the next,
    and intervals whole.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        clock = _clock_before(batch.sparkSession, dirs, batch_id)
        if interval_us:
            flagged, clock = flag_late_batches(batch, interval_us, clock=clock)
        else:
            flagged = flag_late_windows(batch, clock=clock)
            latest = [t for t in (clock.latest, batch.agg(F.max("timestamp")).first()[0]) if t is not None]
            clock = Clock(max(latest, default=None))
        window_parts(flagged).write.mode("overwrite").parquet(f"{dirs.table('sums')}/batch_id={batch_id}")
        after = batch.sparkSession.createDataFrame([clock], CLOCK_SCHEMA)
        after.coalesce(1).write.mode("overwrite").parquet(f"{dirs.table('clock')}/batch_id={batch_id}")

    writer = readings.writeStream.foreachBatch(write_batch).option("checkpointLocation", dirs.checkpoint)
    return writer.queryName("sensor_window_sums").trigger(**(trigger or {"availableNow": True})).start()


def read_sums(spark: SparkSession, dirs: JobFolders) -> DataFrame:
    return spark.read.schema(SUMS_SCHEMA).parquet(dirs.table("sums"))


def window_means(sums: DataFrame) -> DataFrame:
    """Mean of every window that holds a reading in time: ``id``, ``timestamp`` (its end) and ``temperature``."""
    whole = sums.groupBy("id", "timestamp").agg(F.try_divide(F.sum("total"), F.sum("n")).alias("temperature"), F.sum("kept").alias("kept"))
    return whole.where("kept > 0").drop("kept")


def late_corrections(sums: DataFrame) -> DataFrame:
    """Windows that lost late readings, with their mean as published and as it should have been."""
    touched = sums.where("late > 0").select("id", "timestamp").distinct()
    parts = sums.join(touched, ["id", "timestamp"], "left_semi")
    both = F.coalesce(F.sum("total"), F.lit(0.0)) + F.coalesce(F.sum("late_total"), F.lit(0.0))
    return parts.groupBy("id", "timestamp").agg(
        F.sum("kept").alias("kept"), F.sum("late").alias("late"),
        F.try_divide(F.sum("total"), F.sum("n")).alias("published"),
        F.try_divide(both, F.sum("n") + F.sum("late_n")).alias("corrected"),
    )
