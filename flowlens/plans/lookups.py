"""Lookup-request jobs: throttled external lookups and collapsing re-sent numbers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.lookup import async_lookup, modulo_key_service
from flowlens.sources.tables import read_table

TABLE = "lookup_requests"


def sequence_lookup_job(spark: SparkSession, folder: str, ordered: bool = True, capacity: int = 20,
                        timeout_s: float = 10.0, service=None) -> DataFrame:
    """Every requested number looked up in the (test) service, 20 in flight per task."""
    requests = read_table(spark, folder, TABLE).select("n").filter(F.col("n").isNotNull())
    svc = service or partial(modulo_key_service, delay_s=0.0)
    return async_lookup(requests, "n", svc, "result", capacity=capacity, timeout_s=timeout_s, ordered=ordered)


SEQUENCE_LOOKUP_JOB_SQL = """
SELECT n, 'key-' || CAST(CASE WHEN n < 0 THEN -(abs(n) % 10) ELSE n % 10 END AS VARCHAR) AS result
FROM lookup_requests WHERE n IS NOT NULL
"""


def lookup_requests_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """One row per requested number: first request time and copy count."""
    requests = read_table(spark, folder, TABLE).filter(F.col("n").isNotNull())
    return requests.groupBy("n").agg(F.min("requested_at").alias("first_requested_at"),
                                     F.count(F.lit(1)).alias("copies"))


LOOKUP_REQUESTS_DISTINCT_SQL = """
SELECT n, min(requested_at) AS first_requested_at, count(*) AS copies
FROM lookup_requests WHERE n IS NOT NULL GROUP BY n
"""
