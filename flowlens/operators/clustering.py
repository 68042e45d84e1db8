"""Grouping hosts by resource-usage profile (k-means on per-host features).

A host's profile is one aggregation over its metric values: for each metric
kind, the mean and the standard deviation of ``used_percent``, plus the
host's share of messages.  Features are standardised and clustered with
Spark ML's distributed k-means, so the number of hosts is not limited by the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE_KINDS = ("cpu", "mem", "disk")


def host_profiles(values: DataFrame, kinds: Sequence[str] = PROFILE_KINDS,
                  measure: str = "used_percent") -> DataFrame:
    """One row per host: mean/stddev of ``measure`` per metric kind, message count."""
    rows = values.filter(F.col("field") == measure)
    aggs = []
    for kind in kinds:
        v = F.when(F.col("name") == kind, F.col("value"))
        aggs += [F.avg(v).alias(f"{kind}_mean"), F.stddev_pop(v).alias(f"{kind}_sd")]
    aggs.append(F.count(F.lit(1)).alias("samples"))
    return rows.groupBy("host_ip").agg(*aggs)


def cluster_hosts(profiles: DataFrame, k: int = 3, seed: int = 42) -> DataFrame:
    """Add ``cluster`` (0..k-1) to each host profile; missing features count as 0."""
    features = [c for c in profiles.columns if c not in ("host_ip", "samples")]
    filled = profiles.fillna(0.0, subset=features)
    hosts = filled.count()
    if hosts == 0:
        return filled.withColumn("cluster", F.lit(None).cast("int"))
    k = max(1, min(k, hosts))
    assembled = VectorAssembler(inputCols=features, outputCol="__raw").transform(filled)
    scaled = StandardScaler(inputCol="__raw", outputCol="__features").fit(assembled).transform(assembled)
    if k == 1:
        return scaled.drop("__raw", "__features").withColumn("cluster", F.lit(0))
    # k-means passes over its input once per iteration: materialise the
    # profiles once instead of recomputing them from the raw messages.
    scaled = scaled.checkpoint(eager=True)
    model = KMeans(k=k, seed=seed, featuresCol="__features", predictionCol="cluster").fit(scaled)
    return model.transform(scaled).drop("__raw", "__features")
