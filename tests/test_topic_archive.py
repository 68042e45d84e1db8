"""The topic archive: bounded micro-batches, each message once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from flowlens.plans import jobs
from flowlens.streaming.replay import land_offsets

AT = dt.datetime(2026, 3, 4, tzinfo=dt.timezone.utc)


def _topic(spark, rows):
    return spark.createDataFrame(rows, "partition int, offset bigint, timestamp timestamp, value binary")


def test_slices_keep_to_their_limit_and_to_the_order(spark, workdir):
    # made-up messages; partition 1 starts late, and partition 0 has lost a million offsets
    rows = [(0, o, AT, None) for o in [*range(40), *range(1_000_000, 1_000_030)]] + [(1, o, AT, b"") for o in range(500, 520)]
    topic = _topic(spark, rows)
    slices = list(land_offsets(topic, f"{workdir}/a", 10))
    landed = spark.read.parquet(f"{workdir}/a")
    assert landed.groupBy("slice").count().agg(F.max("count")).first()[0] <= 10
    assert len(slices) < 20 and landed.count() == len(rows)
    last = -1
    for r in landed.where("partition = 0").orderBy("slice").groupBy("slice").agg(F.min("offset").alias("a"), F.max("offset").alias("b")).orderBy("slice").collect():
        assert r.a > last
        last = r.b
    more = _topic(spark, [*rows, (1, 520, AT, b"new"), (2, 7, AT, b"new partition")])
    assert len(list(land_offsets(more, f"{workdir}/a", 10))) == 2  # the last slice again, and one with the new messages
    assert spark.read.parquet(f"{workdir}/a").count() == len(rows) + 2


def test_running_again_adds_nothing(spark, sf001, workdir):
    first = jobs.topic_archive_job(spark, sf001, f"{workdir}/job", 5000)
    n = first.count()
    again = jobs.topic_archive_job(spark, sf001, f"{workdir}/job", 3000)
    assert again.count() == n == again.select("topic", "partition", "offset").distinct().count()


def test_a_topic_is_landed_in_one_pass_with_a_file_for_each_slice(spark, workdir):
    topic = _topic(spark, [(p, o, AT, b"x") for p in range(2) for o in range(100)])  # made-up messages
    slices = list(land_offsets(topic, f"{workdir}/a", 10))
    landed = spark.read.parquet(f"{workdir}/a")
    assert landed.select("pass").distinct().count() == 1
    assert landed.select("slice").distinct().count() == len(slices) == len(landed.inputFiles()) == 20
