"""Streaming visit deduplication that forgets an id 36 hours after accepting it.

A message is accepted when its id was never accepted before, or at least ``ttl``
ago; repeats in between are dropped and don't extend that time.  The job needs
no state of its own: what it must remember are the visits it accepted within the
last ``ttl``, and these are in its output table.  Every micro-batch looks its ids up
there, in the recent part only, and keeps the first message of each id that is
left.  That is exact as long as a batch spans less than ``ttl``, so longer ones are
handled in pieces.

Time is whatever column orders the messages: the message time of a topic read in
that order, or the arrival time where messages come in long after they were
made.  No message is dropped for being old.  Equal times go by partition and offset.

Each batch writes folders of its own, with overwrite, and never looks at what an
earlier attempt at itself has left.  So a stop at any point loses and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlens.functions.json_records import VISIT_DDL, VISIT_FIELDS
from flowlens.operators.dedup import first_per_key
from flowlens.streaming.runner import JobFolders

TTL_US = 36 * 3600 * 1_000_000


def _times(time_column: str) -> list[str]:
    return list(dict.fromkeys(["timestamp", time_column]))


def read_accepted(spark: SparkSession, dirs: JobFolders, time_column: str = "timestamp") -> DataFrame:
    """The accepted visits written so far."""
    times = ", ".join(f"{t} timestamp" for t in _times(time_column))
    schema = f"partition int, offset bigint, {times}, {VISIT_DDL}, batch_id bigint, piece int"
    return spark.read.schema(schema).parquet(dirs.table("accepted"))


def read_malformed(spark: SparkSession, dirs: JobFolders) -> DataFrame:
    """The messages set aside so far, with their text."""
    return spark.read.parquet(dirs.table("decoded")).where("NOT valid").drop("valid", "batch_id", *VISIT_FIELDS)


def newly_seen(visits: DataFrame, recent: DataFrame, time_column: str, ttl_us: int) -> DataFrame:
    """The first visit of each id that ``recent`` doesn't hold or has held for ``ttl_us``.

    ``recent`` has at most one row per id, and ``visits`` span less than ``ttl_us``.
    """
    known = recent.select("id", F.unix_micros(time_column).alias("__last"))
    left = visits.join(known, "id", "left")
    left = left.where(F.col("__last").isNull() | (F.unix_micros(time_column) >= F.col("__last") + F.lit(ttl_us)))
    return first_per_key(left.select(visits.columns), ["id"], [time_column, "partition", "offset"])


def start_visit_dedup_stream(spark: SparkSession, decoded: DataFrame, dirs: JobFolders, time_column: str = "timestamp",
                             trigger: dict | None = None, ttl_us: int = TTL_US) -> StreamingQuery:
    """Write accepted visits, and set malformed messages aside, in tables below ``dirs``.

    ``decoded`` is a stream of messages with their position and times,
    ``valid``, their ``text`` and the visit fields.
    """
    columns = ["partition", "offset", *_times(time_column), *VISIT_FIELDS]
    rows = decoded.select(*columns, "valid", F.when(~F.col("valid"), F.col("text")).alias("value"))
    at = F.unix_micros(time_column)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        path = f"{dirs.table('decoded')}/batch_id={batch_id}"
        batch.write.mode("overwrite").partitionBy("valid").parquet(path)
        visits = session.read.schema(batch.schema).parquet(path).where("valid").select(*columns)
        low, high = visits.agg(F.min(at), F.max(at)).first()
        if low is None:
            low = high = 0  # no valid visits: write an empty table
        for piece, start in enumerate(range(low, high + 1, ttl_us)):
            part = visits.where((at >= F.lit(start)) & (at < F.lit(start + ttl_us)))
            if batch_id or piece:
                earlier = (F.col("batch_id") < batch_id) | (F.col("batch_id") == batch_id) & (F.col("piece") < piece)
                recent = read_accepted(session, dirs, time_column).where(
                    earlier & (F.col(time_column) > F.timestamp_micros(F.lit(start - ttl_us))))
                part = newly_seen(part, recent, time_column, ttl_us)
            else:
                part = first_per_key(part, ["id"], [time_column, "partition", "offset"])
            part.write.mode("overwrite").parquet(f"{dirs.table('accepted')}/batch_id={batch_id}/piece={piece}")

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", dirs.checkpoint)
    return writer.queryName("visit_dedup_ttl").trigger(**(trigger or {"availableNow": True})).start()
