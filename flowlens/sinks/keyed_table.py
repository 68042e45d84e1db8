"""A keyed table for streaming upserts, kept as Parquet batches.

Every micro-batch writes its rows into its own ``batch_id=<n>`` folder with
overwrite, so a replayed batch (after a failure between the write and the
checkpoint commit) replaces its earlier attempt instead of duplicating it:
upserts are idempotent and the table is exactly-once with any restart.
Reading keeps, per key, the newest row: the greatest ``order_cols`` when
given (so an older event never replaces a newer one, whatever order the
batches came in), else the latest batch.  The read is one ``max_by``
aggregation, combined per task before the shuffle.  :meth:`compact` folds
the batches into one base version when the folder grows.

For a relational target the same upsert is
:func:`flowlens.sources.jdbc.upsert_jdbc`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str],
                 order_cols: Sequence[str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order_cols = list(order_cols or [])

    def _batch_path(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_COLUMN}={batch_id}"

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch of new row versions (idempotent per ``batch_id``)."""
        df.write.mode("overwrite").parquet(self._batch_path(batch_id))

    def next_batch(self) -> int:
        """A batch number above all written so far, for runs that aren't streams."""
        try:
            last = self.versions().agg(F.max(BATCH_COLUMN)).first()[0]
        except AnalysisException:  # nothing written yet
            return 0
        return 0 if last is None else int(last) + 1

    def initialize(self, df: DataFrame) -> None:
        """Load the starting content as batch ``-1`` (before any stream batch)."""
        self.upsert(df, -1)

    def versions(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def read(self) -> DataFrame:
        """Current table: the newest row per key."""
        try:
            df = self.versions()
        except AnalysisException:
            raise FileNotFoundError(f"keyed table {self.path} has no batches yet") from None
        values = [c for c in df.columns if c not in self.keys and c != BATCH_COLUMN]
        order = F.struct(*[F.col(c) for c in self.order_cols], F.col(BATCH_COLUMN))
        latest = df.groupBy(*self.keys).agg(F.max_by(F.struct(*values), order).alias("__row"))
        return latest.select(*self.keys, *[F.col("__row")[c].alias(c) for c in values])

    def compact(self, base_batch_id: int) -> None:
        """Write the current table as a base that stands for all batches up to ``base_batch_id``.

        ``base_batch_id`` must be at least the last batch written; those
        batches' folders are superseded and may then be removed by the owner.
        The base ranks half a step after its last batch, in a folder of its
        own, so neither that batch when replayed nor the next one overwrites it.
        """
        current = self.read().checkpoint(eager=True)
        current.write.mode("overwrite").parquet(f"{self.path}/{BATCH_COLUMN}={base_batch_id + 0.5}")
