"""Replay a table to a streaming job in order, a bounded number of rows at a time.

A stored topic or reading table is often one large piece, and the file source
takes new files in no set order.  So the table is landed in the folder that
the job watches slice by slice, cut by time, and the job runs after each.  A
slice is one micro-batch: it bounds what a batch reads and what one key can bring to
a task, and everything in it is later than all that came before.  Rows of the same
time are never parted.

A replay can be stopped anywhere.  The next one on the same folder lands what is
missing, and the job's checkpoint knows what it has read.  Rows added to the
table since then are landed too if they are later than the last slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

#: Rows of a micro-batch, and the least number of micro-batches that a replay is cut into.
BATCH_ROWS = 50_000_000
LEAST_BATCHES = 3

#: Streams that can share the slices of one message topic.
LANES = 4


def edges(rows: DataFrame, time_us: str, batch_rows: int | None = None, align_us: int = 1) -> list[int]:
    """Times (epoch µs) that cut ``rows`` into slices of about ``batch_rows``: the first time, the cuts, and one past the last.

    Cuts lie at multiples of ``align_us``.  Only they reach the driver, one for each slice.
    """
    low, high, n = rows.agg(F.min(time_us), F.max(time_us), F.count(time_us)).first()
    if not n:
        return []
    parts = -(-n // batch_rows) if batch_rows else max(LEAST_BATCHES, -(-n // BATCH_ROWS))
    shares = [i / parts for i in range(1, parts)]
    inner = rows.agg(F.percentile_approx(time_us, shares, max(10_000, 10 * parts))).first()[0] if shares else []
    cuts = {(t // align_us + 1) * align_us for t in inner}
    return [low, *sorted(t for t in cuts if low < t <= high), high + 1]


def _finished(spark: SparkSession, folders: str) -> int:
    """How many of the folders that match a pattern were written completely."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folders}/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return len(found or [])


def landed_slices(spark: SparkSession, folder: str) -> int:
    """How many slices a replay has landed completely."""
    return _finished(spark, f"{folder}/slice=*")


def land(table: DataFrame, time_column: str, folder: str, batch_rows: int | None = None, align_us: int = 1) -> Iterator[int]:
    """Write ``table`` into ``folder`` by ``time_column``, one slice per step; yields each slice's number.

    Rows without a time are left out.  A slice that a stop left unfinished is
    written anew.
    """
    spark = table.sparkSession
    done = landed_slices(spark, folder)
    rest = table
    if done:
        last = spark.read.schema(table.schema).parquet(*(f"{folder}/slice={i}" for i in range(done)))
        last = last.agg(F.max(F.unix_micros(time_column))).first()[0]
        rest = table.where(F.col(time_column) > F.timestamp_micros(F.lit(last)))
        yield done - 1  # a stop may have come before the job read it
    times = rest.select(F.unix_micros(time_column).alias("__us"))
    for i, (start, end) in enumerate(pairwise(edges(times, "__us", batch_rows, align_us)), done):
        at = F.col(time_column)
        part = rest.where((at >= F.timestamp_micros(F.lit(start))) & (at < F.timestamp_micros(F.lit(end))))
        part.write.mode("overwrite").parquet(f"{folder}/slice={i}")
        yield i


def land_offsets(topic: DataFrame, folder: str, batch_rows: int) -> list[int]:
    """Cut a message topic into slices of at most ``batch_rows``, in order of offset within each partition.

    All that is new is landed in one pass, a file for each slice, so a stream that takes one
    file at a time has micro-batches of that size.  Returns the numbers of the slices that
    the job may not have read.  A slice takes the same stretch of offsets from each
    partition, as a broker's limit per batch would.  Lost offsets cost no slices.
    Slices are dealt to ``LANES`` folders, ``lane=0`` first, which streams can read side by side.
    """
    spark = topic.sparkSession
    passes = _finished(spark, f"{folder}/pass=*")
    starts, done = topic, 0
    if passes:
        schema = StructType([*topic.schema.fields]).add("lane", IntegerType()).add("slice", IntegerType())
        starts = spark.read.schema(schema).option("basePath", folder).parquet(*(f"{folder}/pass={i}" for i in range(passes)))
        done = starts.agg(F.max("slice") + 1).first()[0]
    unread = [done - 1] if done else []  # a stop may have come before the job read it
    # one row per partition of the topic
    first = starts.groupBy("partition").agg((F.max("offset") + 1 if done else F.min("offset")).alias("__start")).collect()
    width = max(1, batch_rows // max(1, topic.select("partition").distinct().count()))
    known = F.create_map(*(F.lit(v) for r in first for v in (r["partition"], r["__start"]))) if first else None
    start = F.coalesce(known[F.col("partition")], F.lit(0)) if first else F.lit(0)
    rows = topic.withColumn("__stretch", F.floor((F.col("offset") - start) / F.lit(width)).cast("bigint")).where("__stretch >= 0")
    taken, number, slices = batch_rows, done - 1, []
    for stretch, n in sorted(tuple(r) for r in rows.groupBy("__stretch").count().collect()):
        if taken + n > batch_rows:
            number, taken = number + 1, 0
        slices.append((stretch, number))
        taken += n
    if slices:
        numbered = rows.join(F.broadcast(spark.createDataFrame(slices, "__stretch bigint, slice int")), "__stretch").drop("__stretch")
        (numbered.withColumn("lane", F.col("slice") % LANES).repartition("slice").write.mode("overwrite").option("maxRecordsPerFile", batch_rows)
         .partitionBy("lane", "slice").parquet(f"{folder}/pass={passes}"))
    return [*unread, *range(done, number + 1)]


def landed_stream(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """The stream of what a replay lands in ``folder``; all that is new is one micro-batch, or ``files_per_batch`` of its files."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay(table: DataFrame, time_column: str, folder: str, run: Callable[[DataFrame], None],
           batch_rows: int | None = None, align_us: int = 1) -> None:
    """Land ``table`` slice by slice and call ``run`` with the stream after each.

    ``run`` starts the job on its checkpoint, waits until it has read all there is,
    and returns.
    """
    for _ in land(table, time_column, folder, batch_rows, align_us):
        run(landed_stream(table.sparkSession, folder, table.schema))
