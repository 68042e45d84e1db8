"""Bounded-recurrence jobs over seed pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.recurrence import DEFAULT_BOUND, DEFAULT_MAX_STEPS, iterate_until, widening_step
from flowlens.session import stored
from flowlens.sinks.written import written
from flowlens.sources.tables import read_table

TABLE = "seed_pairs"


def recurrence_results(seeds: DataFrame, bound: int = DEFAULT_BOUND, max_steps: int = DEFAULT_MAX_STEPS) -> DataFrame:
    """Final pair and step count of the recurrence for every seed row."""
    r = iterate_until(F.col("a"), F.col("b"), bound, max_steps)
    return seeds.select("a", "b", r.alias("__r")).select(
        "a", "b", F.col("__r.finished").alias("finished"), F.col("__r.x").alias("x"),
        F.col("__r.y").alias("y"), F.col("__r.steps").alias("steps"),
    )


def seed_recurrence_job(spark: SparkSession, folder: str, bound: int = DEFAULT_BOUND,
                        max_steps: int = DEFAULT_MAX_STEPS, out_folder: str | None = None) -> DataFrame:
    """Results for every seed row; those of seeds that reached the bound are also written as a table.

    The table goes to ``out_folder`` or a fresh folder.  The recurrence runs once.
    """
    results = stored(recurrence_results(read_table(spark, folder, TABLE), bound, max_steps), "seed-results")
    written(results.filter("finished"), "finished-seeds", out_folder)
    return results


SEED_RECURRENCE_JOB_SQL = """
WITH RECURSIVE s AS (SELECT row_number() OVER () AS rid, a, b FROM seed_pairs),
it(rid, x, y, steps) AS (
  SELECT rid, a::BIGINT, b::BIGINT, 0 FROM s WHERE a IS NOT NULL AND b IS NOT NULL
  UNION ALL
  SELECT rid, y, x + y, steps + 1 FROM it
  WHERE steps < 50 AND (steps = 0 OR (x < 100 AND y < 100)) AND NOT (x < 0 AND y < 0)
),
fin AS (SELECT rid, arg_max(x, steps) AS x, arg_max(y, steps) AS y, max(steps) AS steps FROM it
        WHERE steps > 0 AND (x >= 100 OR y >= 100) GROUP BY rid)
SELECT s.a, s.b, CASE WHEN s.a IS NULL OR s.b IS NULL THEN NULL ELSE fin.rid IS NOT NULL END AS finished,
       fin.x, fin.y, CAST(fin.steps AS INTEGER) AS steps
FROM s LEFT JOIN fin USING (rid)
"""


def recurrence_step_as_written(spark: SparkSession, folder: str, bound: int = DEFAULT_BOUND) -> DataFrame:
    """One widening step ``(a, b) -> (b, a + b, a + 1)`` per seed, with its routing tag, no loop."""
    seeds = read_table(spark, folder, TABLE).filter(F.col("a").isNotNull() & F.col("b").isNotNull())
    s = widening_step(F.col("a"), F.col("b"), bound)
    return seeds.select("a", "b", s.alias("__s")).select(
        "a", "b", "__s.x", "__s.y", "__s.steps", "__s.tag"
    )


RECURRENCE_STEP_AS_WRITTEN_SQL = """
SELECT a, b, b::BIGINT AS x, a::BIGINT + b AS y, a::BIGINT + 1 AS steps,
       CASE WHEN b < 100 AND a::BIGINT + b < 100 THEN 'iterate' ELSE 'output' END AS tag
FROM seed_pairs WHERE a IS NOT NULL AND b IS NOT NULL
"""


def recurrence_step_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Seed rows per number of steps to finish; unfinished rows under a null step count."""
    seeds = read_table(spark, folder, TABLE).filter(F.col("a").isNotNull() & F.col("b").isNotNull())
    return recurrence_results(seeds).groupBy("steps").agg(F.count(F.lit(1)).alias("seeds"))
