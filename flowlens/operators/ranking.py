"""Top-n per group without ranking a whole group in one task.

A window partitioned by the group would sort every member of a group in one
task.  Instead members are first ranked within ``salts`` hash-spread
sub-groups and only the top ``n`` of each survive; the final ranking per
group then sees at most ``n * salts`` rows.  The order must be total (add
a tie-breaking column) for the result to be deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int,
                    salt_of: str, salts: int = 64, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group by ``order``; ``salt_of`` spreads a group."""
    groups = list(groups)
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(F.col(salt_of)), F.lit(salts)))
    local = Window.partitionBy(*groups, "__salt").orderBy(*order)
    survivors = salted.withColumn("__r", F.row_number().over(local)).filter(F.col("__r") <= n)
    final = Window.partitionBy(*groups).orderBy(*order)
    ranked = survivors.withColumn(rank_col, F.row_number().over(final)).filter(F.col(rank_col) <= n)
    return ranked.drop("__salt", "__r")
