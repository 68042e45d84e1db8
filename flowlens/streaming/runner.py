"""Running restartable streaming queries.

A job's state lives in its checkpoint folder: source offsets, and the
aggregation or deduplication state.  Restarting a query on the same
checkpoint resumes from the last committed micro-batch; together with a sink
that is idempotent per batch id (file sink, :class:`KeyedTable`), output is
exactly-once across stops and restarts.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from flowlens.session import fresh_folder


@dataclass(frozen=True)
class JobFolders:
    """Where a streaming job keeps its checkpoint and its output tables."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "JobFolders":
        return cls(fresh_folder(spark, label))


def run_until_drained(query: StreamingQuery, timeout_s: float = 600.0) -> None:
    """Wait for an ``availableNow`` query to finish; stop it if no micro-batch ends for ``timeout_s``, and re-raise failures."""
    ended = None
    while not query.awaitTermination(timeout_s):
        before, progress = ended, query.lastProgress
        ended = progress.batchId if progress else None
        if ended == before:
            query.stop()
            raise TimeoutError(f"no micro-batch of streaming query {query.name or query.id} ended within {timeout_s} s")
    if query.exception() is not None:
        raise query.exception()


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None):
    """Start a stateful query with ``partitions`` state partitions.

    A stateful query fixes its number of state partitions (the shuffle
    partitions at its first start) in its checkpoint; later restarts keep
    it whatever the session says.  ``None`` leaves the session setting.
    """
    if partitions is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, previous)
