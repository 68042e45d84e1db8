"""Running values over all rows in order, with one shuffle and no hot key.

Rows are sorted over range partitions.  Each partition runs through its own
rows once, starting from nothing, and adds what it has so far to every row.
A summary of each partition, combined over those before it, gives what the
partition should have started from; it has one row per partition (and key),
however many rows there are.  The rows are written once, so the summary and the
result read the same partitions.

Order columns should tell rows apart, so that a popular time or key can be split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from flowlens.executor_code import ship_by_value
from flowlens.session import stored

RANGE, SO_FAR = "__range", "__so_far"
Scan = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.Array]]


def scanned(df: DataFrame, order: Sequence[str], scan: Scan, label: str) -> DataFrame:
    """Write ``df`` sorted by ``order``, with its partition number and the long that ``scan`` gives each row."""
    ship_by_value()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given: list[pa.RecordBatch] = []

        def taken() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    given.append(batch)
                    yield batch

        for values in scan(taken()):
            batch = given.pop()
            yield pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, SO_FAR])

    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(RANGE, F.spark_partition_id())
    schema = StructType([*ranged.schema.fields]).add(SO_FAR, LongType())
    return stored(ranged.mapInArrow(run, schema), label)


def running_count(df: DataFrame, key: str, order: Sequence[str], out: str) -> DataFrame:
    """Add ``out``: how many rows of the same ``key`` there are up to this one, in ``order``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Array]:
        seen: dict[object, int] = {}
        for batch in batches:
            coded = batch[key].dictionary_encode(null_encoding="encode")
            codes = coded.indices.to_numpy()
            keys = coded.dictionary.to_pylist()
            by_key = np.argsort(codes, kind="stable")
            counts = np.bincount(codes, minlength=len(keys))
            nth = np.empty(len(codes), np.int64)
            nth[by_key] = np.arange(1, len(codes) + 1) - np.repeat(np.cumsum(counts) - counts, counts)
            yield pa.array(nth + np.array([seen.get(k, 0) for k in keys], np.int64)[codes])
            for k, n in zip(keys, counts.tolist()):
                seen[k] = seen.get(k, 0) + n

    rows = scanned(df, order, count, "running-count")
    earlier = Window.partitionBy("__key").orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(F.col(key).alias("__key"), RANGE).agg(F.max(SO_FAR).alias("__n"))
    before = totals.select("__key", F.col(RANGE).alias("__in"), F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    joined = rows.join(stored(before, "counts-before"), (F.col(RANGE) == F.col("__in")) & F.col(key).eqNullSafe(F.col("__key")))
    return joined.select(*df.columns, (F.col(SO_FAR) + F.col("__before")).alias(out))


def latest_before(df: DataFrame, at: str, value: str, out: str, start: int | None = None) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows whose ``at`` is strictly smaller, or null.

    Both columns are longs; rows without ``at`` are left out.  ``start`` stands
    for the values of rows that came before all of ``df``.
    """
    nothing = np.iinfo(np.int64).min

    def latest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Array]:
        before_current = so_far = nothing
        current = None
        for batch in batches:
            times = batch[at].to_numpy()
            values = batch[value].fill_null(nothing).to_numpy()
            begins = np.append(0, np.flatnonzero(np.diff(times)) + 1)
            through = np.maximum.accumulate(np.append(so_far, np.maximum.reduceat(values, begins)))
            before = through[:-1].copy()
            if times[0] == current:
                before[0] = before_current
            before_current, so_far, current = before[-1], through[-1], times[-1]
            found = np.repeat(before, np.diff(np.append(begins, len(times))))
            yield pa.array(found, mask=found == nothing)

    rows = scanned(df.where(F.col(at).isNotNull()), [at, value], latest, "latest-before")
    summary = rows.groupBy(RANGE).agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.max(value).alias("latest"), F.max(SO_FAR).alias("older"))
    carried = [(-1, 0, None, None)]  # partition, its first time, the latest value before that time, and before the partition
    most = before_last = start
    last = None
    for part in sorted(summary.collect()):  # one row per partition
        carried.append((part[RANGE], part["first"], before_last if part["first"] == last else most, most))
        if part["last"] != last:
            before_last, last = _greatest(most, part["older"]), part["last"]
        most = _greatest(most, part["latest"])
    carry = df.sparkSession.createDataFrame(carried, "__in int, __first long, __strict long, __all long")
    joined = rows.join(F.broadcast(carry), F.col(RANGE) == F.col("__in"))
    known = F.when(F.col(at) == F.col("__first"), F.col("__strict")).otherwise(F.col("__all"))
    return joined.select(*df.columns, F.greatest(SO_FAR, known).alias(out))


def _greatest(*values: int | None) -> int | None:
    return max((v for v in values if v is not None), default=None)
