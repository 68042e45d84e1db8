"""Keyed deduplication: first sighting, and first sighting with expiry.

``first_per_key`` keeps the earliest row of each key with ``min_by`` — an
aggregate, so rows are combined on the map side before the shuffle and a hot
key costs one row per task, not one task.

``accept_with_ttl`` implements "remember an accepted key for ``ttl``; a row
is accepted when it is the key's first or comes at least ``ttl`` after the
key's last accepted row, and repeats in between do not extend the time".
Each accepted row fixes which rows are suppressed until the next one, so the
answer is a chain per key.  Instead of collecting a key's history into one
task, the chain is found in rounds: each round accepts, per key, the
earliest remaining row (a partial aggregation) and keeps only the rows at
least ``ttl`` later (a join the planner can split when a key is skewed).
Accepted rows of one key are ``ttl`` apart, so the number of rounds is at
most ``time span / ttl + 1`` (six for a week of data at 36 hours),
independent of data volume.  Each round's accepted rows are written to a
table below the checkpoint folder and the undecided rows are checkpointed,
so neither the lineage nor the final plan grows with the number of rounds.
"""

from __future__ import annotations

from collections.abc import Sequence
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.session import fresh_folder


def first_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """One row per key: the earliest by ``order_cols`` (make them unique)."""
    keys = list(keys)
    cols = df.columns
    payload = F.struct(*[F.col(c) for c in cols])
    order = F.struct(*[F.col(c) for c in order_cols])
    first = df.groupBy(*keys).agg(F.min_by(payload, order).alias("__first"))
    return first.select(*[F.col("__first")[c].alias(c) for c in cols])


def accept_with_ttl(
    df: DataFrame,
    key: str,
    time_value: str,
    order_cols: Sequence[str],
    ttl: int,
) -> DataFrame:
    """The rows accepted by the expiring first-seen rule.

    ``time_value`` is an integral time column (e.g. epoch µs) and ``ttl`` is
    in the same unit; ``order_cols`` order rows within a key and break ties
    (they should start with ``time_value``).  Returns the accepted rows with
    ``df``'s columns.  Rounds go on until no key has rows left.
    """
    spark = df.sparkSession
    out = fresh_folder(spark, "ttl-accepted")  # one sub-folder of accepted rows per round
    cols = df.columns
    # The input (often a JSON decode) is read by the first round twice; keep it
    # for the duration of the call.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    remaining = source
    rounds = 0
    try:
        while True:
            part = f"{out}/round={rounds}"
            rounds += 1
            first_per_key(remaining, [key], order_cols).write.parquet(part)
            chosen = spark.read.parquet(part)
            until = chosen.select(F.col(key).alias("__k"), (F.col(time_value) + F.lit(ttl)).alias("__until"))
            remaining = (remaining.join(until, remaining[key] == until["__k"])
                                  .filter(F.col(time_value) >= F.col("__until"))
                                  .drop("__k", "__until")
                                  .checkpoint(eager=True))
            if remaining.isEmpty():
                break
    finally:
        source.unpersist()
    return spark.read.parquet(out).select(*cols)
