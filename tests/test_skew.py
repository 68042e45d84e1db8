"""A key holding a third of the rows is spread over many tasks, and results stay exact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from flowlens.operators.lateness import flag_late_rows
from flowlens.operators.ordered import running_count, with_bucket


def _hot_rows(spark, n=30_000):
    # One key in three is "hot"; times spread over an hour in microseconds.
    return spark.range(0, n, 1, 8).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 50).cast("string")).alias("k"),
        ((F.col("id") * 7919) % (3600 * 1_000_000)).alias("t"),
        F.col("id").alias("i"),
    )


def test_running_count_spreads_a_hot_key(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keep the 8 shuffle partitions as planned
    try:
        df = with_bucket(_hot_rows(spark), "t", 60 * 1_000_000)
        counted = running_count(df, ["k"], ["t", "i"], out="n").withColumn("task", F.spark_partition_id())
        hot = counted.filter(F.col("k") == "hot")
        assert hot.select("task").distinct().count() >= 4
        assert sorted(r.n for r in hot.select("n").collect()) == list(range(1, 10_001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_lateness_with_a_bulk_arrival_instant(spark):
    bulk = dt.datetime(2026, 3, 4, tzinfo=dt.timezone.utc)
    later = bulk + dt.timedelta(seconds=1)
    rows = spark.range(0, 9000).select(
        F.lit("s").alias("id"), (F.col("id") * 10).alias("timestamp"), F.lit(50.0).alias("temperature"),
        F.when(F.col("id") % 3 == 0, F.lit(bulk)).otherwise(F.lit(later)).alias("arrived_at"),
    )
    flagged = flag_late_rows(rows)
    # Rows of the bulk instant see nothing earlier; later rows see the bulk's newest time (89970).
    assert flagged.filter((F.col("arrived_at") == F.lit(bulk)) & F.col("late")).count() == 0
    late_later = flagged.filter((F.col("arrived_at") == F.lit(later)) & F.col("late")).count()
    expected = rows.filter((F.col("arrived_at") == F.lit(later))
                           & ((F.col("timestamp") - F.pmod("timestamp", F.lit(1000)) + 1000) <= 89970 - 5000)).count()
    assert late_later == expected > 0


def test_top_n_per_group_matches_a_full_sort(spark):
    from flowlens.operators.ranking import top_n_per_group

    df = spark.range(0, 5000).select(
        F.when(F.col("id") < 4000, F.lit("big")).otherwise(F.lit("small")).alias("g"),
        F.col("id").alias("member"), (F.col("id") % 37).alias("score"),
    )
    order = [F.col("score").desc(), F.col("member").asc()]
    got = {(r.g, r.rank): r.member for r in top_n_per_group(df, ["g"], order, 10, salt_of="member", salts=16).collect()}
    rows = df.collect()
    for g in ("big", "small"):
        members = sorted((r for r in rows if r.g == g), key=lambda r: (-r.score, r.member))[:10]
        assert [got[(g, i + 1)] for i in range(10)] == [r.member for r in members]
