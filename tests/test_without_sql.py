"""Jobs without reference SQL, checked by round trips, brute force or known structure."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from flowlens.operators.clustering import cluster_hosts, host_profiles
from flowlens.plans import seeds, visits


def test_topic_write_reads_back_the_encoded_visits(spark, sf001):
    published = Counter(r.value for r in visits.visit_topic_write(spark, sf001).collect())
    encoded = Counter(r.json for r in visits.visit_encode_json(spark, sf001).collect())
    assert published == encoded


def test_step_counts_match_a_python_loop(spark, sf001):
    table = pq.read_table(f"{sf001}/seed_pairs.parquet").to_pandas()
    expected: Counter = Counter()
    for a, b in zip(table["a"], table["b"]):
        if a != a or b != b or a is None or b is None:  # NaN marks a null in pandas
            continue
        x, y, steps, done = int(a), int(b), 0, False
        while steps < 50:
            if x < 0 and y < 0:
                break
            x, y, steps = y, x + y, steps + 1
            if x >= 100 or y >= 100:
                done = True
                break
        expected[steps if done else None] += 1
    got = {r.steps: r.seeds for r in seeds.recurrence_step_counts(spark, sf001).collect()}
    assert got == dict(expected)


def test_host_clusters_separate_distinct_profiles(spark):
    # Made-up host metrics: three quiet hosts and three busy ones.
    rows = []
    for h in range(6):
        level = 10.0 if h < 3 else 90.0
        for i in range(40):
            for name in ("cpu", "mem", "disk"):
                rows.append((f"10.0.0.{h}", name, "used_percent", level + (i % 5)))
    values = spark.createDataFrame(rows, "host_ip string, name string, field string, value double")
    clustered = {r.host_ip: r.cluster for r in cluster_hosts(host_profiles(values), k=2).collect()}
    quiet = {clustered[f"10.0.0.{h}"] for h in range(3)}
    busy = {clustered[f"10.0.0.{h}"] for h in range(3, 6)}
    assert len(quiet) == 1 and len(busy) == 1 and quiet != busy


def test_recurrence_rows_keep_every_seed(spark, sf001):
    out = seeds.seed_recurrence_job(spark, sf001)
    assert out.count() == spark.read.parquet(f"{sf001}/seed_pairs.parquet").count()
    assert out.filter(F.col("finished") & ((F.col("x") < 100) & (F.col("y") < 100))).count() == 0
