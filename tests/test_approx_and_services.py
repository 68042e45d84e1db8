"""Approximate jobs stay within their error bounds; lookups, rules and JDBC helpers behave."""

from __future__ import annotations

import math
import time

import pytest
from pyspark.sql import functions as F

from flowlens.functions.temperature import to_celsius
from flowlens.functions.timecols import utc_day
from flowlens.operators.heavy_hitters import heavy_hitters
from flowlens.operators.lookup import LookupTimeout, async_lookup, modulo_key_service
from flowlens.operators.rules import RefreshingSnapshot, minute_snapshots, rule_versions
from flowlens.plans import metrics, page_views, poems, sensors, visits
from flowlens.sources import jdbc
from flowlens.sources.topics import kafka_options


def _rank_ok(values, q, got, slack=0.01):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    tol = max(1, math.floor(slack * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= tol for r in ranks)


def test_heavy_hitters_bounds(spark, sf001):
    views = page_views.views(spark, sf001)
    exact = {r.app_id: r.pv for r in page_views.count_per_app(views).collect()}
    n = sum(exact.values())
    got = {r.app_id: r.pv_estimate for r in page_views.page_view_heavy_hitters_approx(spark, sf001).collect()}
    for app, c in exact.items():
        if c >= 0.01 * n:
            assert app in got
        if c < 0.009 * n:
            assert app not in got
    for app, est in got.items():
        assert abs(est - exact[app]) <= 0.001 * n


def test_heavy_hitters_with_tiny_summaries(spark):
    # Many distinct items and a small summary: estimates still within 1% of the rows.
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 997).cast("string")).alias("x")
    ).repartition(4)
    got = {r.x: r.estimate for r in heavy_hitters(df, "x", share=0.01, tracked=350).collect()}
    assert "hot" in got and abs(got["hot"] - 6667) <= 20000 / 100


def test_sensor_quantiles_within_rank_error(spark, sf001):
    got = sensors.sensor_hourly_quantiles_approx(spark, sf001).collect()
    df = sensors.readings(spark, sf001).filter(F.col("temperature").isNotNull()).select(
        "id", (F.col("timestamp") - F.pmod("timestamp", F.lit(3_600_000))).alias("h"), to_celsius("temperature").alias("c")
    ).toPandas()
    groups = {(k[0], k[1]): g["c"].tolist() for k, g in df.groupby(["id", "h"])}
    for r in got:
        vals = groups[(r.id, int(r.hour_start.timestamp() * 1000))]
        assert r.readings == len(vals)
        assert _rank_ok(vals, 0.5, r.p50) and _rank_ok(vals, 0.95, r.p95)


def test_metric_p95_within_rank_error(spark, sf001):
    vals = metrics.host_values(spark, sf001).filter(F.col("field") == "used_percent").select(
        "host_ip", (F.col("event_ms") - F.pmod("event_ms", F.lit(3_600_000))).alias("h"), "value").toPandas()
    groups = {(k[0], k[1]): g["value"].tolist() for k, g in vals.groupby(["host_ip", "h"])}
    for r in metrics.metric_hourly_p95_approx(spark, sf001).collect():
        v = groups[(r.host_ip, int(r.hour_start.timestamp() * 1000))]
        assert r.values == len(v) and _rank_ok(v, 0.95, r.p95)


def test_distinct_estimates_within_five_percent(spark, sf001):
    row = poems.poem_distinct_tokens_approx(spark, sf001).collect()[0]
    exact = poems.word_counts(spark, sf001)
    assert row.tokens == exact.agg(F.sum("count")).collect()[0][0]
    assert abs(row.distinct_estimate - exact.count()) <= 0.05 * exact.count()
    v = visits.valid_visits(spark, sf001)
    exact_users = {r.day: r.n for r in v.groupBy(utc_day("timestamp").alias("day"))
                   .agg(F.countDistinct("userId").alias("n")).collect()}
    for r in visits.visit_daily_users_approx(spark, sf001).collect():
        e = exact_users[r.day]
        assert abs(r.users - e) <= (2 if e < 40 else 0.05 * e)


def test_encoded_json_decodes_to_the_same_fields(spark, sf001):
    from flowlens.functions.json_records import decode_metric, decode_visit

    enc = visits.visit_encode_json(spark, sf001)
    back = enc.select("partition", "offset", decode_visit(F.col("json")).alias("v"))
    orig = visits.valid_visits(spark, sf001)
    joined = back.join(orig, ["partition", "offset"])
    assert joined.filter(~F.col("v.valid") | ~F.col("v.id").eqNullSafe(F.col("id"))
                         | ~F.col("v.pageId").eqNullSafe(F.col("pageId"))
                         | ~F.col("v.userId").eqNullSafe(F.col("userId"))).count() == 0
    menc = metrics.metric_encode_json(spark, sf001)
    mback = menc.select("partition", "offset", decode_metric(F.col("json")).alias("m"))
    morig = metrics.valid_metrics(spark, sf001)
    mj = mback.join(morig, ["partition", "offset"])

    def drop_nulls(c):
        return F.map_filter(c, lambda k, v: v.isNotNull())

    bad = mj.filter(~F.col("m.name").eqNullSafe(F.col("name"))
                    | ~F.col("m.timestamp").eqNullSafe(F.col("event_ms"))
                    | ~F.to_json(drop_nulls(F.col("m.field"))).eqNullSafe(F.to_json(drop_nulls(F.col("field"))))
                    | ~F.to_json(drop_nulls(F.col("m.tags"))).eqNullSafe(F.to_json(drop_nulls(F.col("tags")))))
    assert bad.count() == 0 and mj.count() == morig.count()


def test_lookup_answers_in_both_modes(spark):
    df = spark.range(0, 25).select(F.col("id").cast("int").alias("n")).repartition(3)
    for ordered in (True, False):
        out = async_lookup(df, "n", lambda n: modulo_key_service(n, 0.002), ordered=ordered).collect()
        counts = {}
        for r in out:
            counts[r.result] = counts.get(r.result, 0) + 1
        assert counts == {**{f"key-{i}": 3 for i in range(5)}, **{f"key-{i}": 2 for i in range(5, 10)}}
    assert modulo_key_service(-13) == "key--3"


def test_lookup_keeps_partition_order(spark):
    df = spark.range(0, 200).select(F.col("id").cast("int").alias("n")).coalesce(1)
    out = [r.n for r in async_lookup(df, "n", lambda n: modulo_key_service(n, 0.001 * (n % 3))).collect()]
    assert out == list(range(200))


def test_lookup_failures_fail_the_job(spark):
    df = spark.range(0, 5).select(F.col("id").cast("int").alias("n"))

    def broken(n):
        if n == 3:
            raise RuntimeError("service error")
        return "ok"

    with pytest.raises(Exception, match="service error"):
        async_lookup(df, "n", broken).collect()

    def slow(n):
        time.sleep(0.5)
        return "late"

    with pytest.raises(Exception, match="LookupTimeout|exceeded"):
        async_lookup(df, "n", slow, timeout_s=0.05).collect()
    assert issubclass(LookupTimeout, TimeoutError)


def test_rule_snapshot_keeps_last_good_load(spark):
    clock = [0.0]
    calls = {"n": 0}

    def loader():
        calls["n"] += 1
        if calls["n"] == 2:
            raise ConnectionError("database unreachable")
        return spark.createDataFrame([(str(calls["n"]),)], "v string")

    snap = RefreshingSnapshot(loader, period_s=60, clock=lambda: clock[0])
    assert snap.current().collect()[0].v == "1"
    clock[0] = 30
    assert snap.current().collect()[0].v == "1" and calls["n"] == 1
    clock[0] = 61
    assert snap.current().collect()[0].v == "1" and snap.failures == 1
    clock[0] = 62
    assert snap.current().collect()[0].v == "3"


def test_minute_snapshots_follow_versions(spark):
    import datetime as dt

    utc = dt.timezone.utc
    t0 = dt.datetime(2026, 3, 2, tzinfo=utc)
    hist = spark.createDataFrame(
        [("r", t0 + dt.timedelta(seconds=30), False, "80"), ("r", t0 + dt.timedelta(minutes=2), True, None),
         ("r", t0 + dt.timedelta(minutes=3), False, "90"), ("r", t0 + dt.timedelta(minutes=3), False, "90")],
        "id string, changed_at timestamp, deleted boolean, threshold string")
    for c in ["name", "type", "measurement", "expression", "level", "target_type", "target_id", "webhook"]:
        hist = hist.withColumn(c, F.lit(None).cast("string"))
    start = int(t0.timestamp()) * 1_000_000
    snaps = minute_snapshots(rule_versions(hist), start, start + 4 * 60_000_000).collect()
    got = sorted((int(r.poll_time.timestamp() - t0.timestamp()) // 60, r.threshold) for r in snaps)
    assert got == [(1, "80"), (3, "90"), (4, "90")]


def test_jdbc_and_kafka_options():
    opts = jdbc.partitioned_read_options("jdbc:mysql://db/school", "student", "id", 1, 1000, 8)
    assert opts["partitionColumn"] == "id" and opts["numPartitions"] == "8"
    assert "INSERT INTO student" in jdbc.upsert_statement("mysql", "student", "student_stage", ["id"], ["name", "age"])
    assert "MERGE INTO student" in jdbc.upsert_statement("ansi", "student", "student_stage", ["id"], ["name", "age"])
    k = kafka_options("broker:9092", "visits", consumer_properties={"group.id": "g", "auto.offset.reset": "latest",
                                                                    "max.poll.records": "500"})
    assert k["kafka.max.poll.records"] == "500" and "kafka.group.id" not in k and "kafka.auto.offset.reset" not in k


def test_strict_visit_decoding_fails_on_malformed_messages(spark, sf001):
    with pytest.raises(Exception, match="malformed visit message"):
        visits.visit_decode(spark, sf001, mode="FAILFAST").write.format("noop").mode("overwrite").save()
    clean = visits.visit_decode(spark, sf001, mode="FAILFAST")
    assert clean.columns == visits.visit_decode(spark, sf001).columns


def test_keyed_table_compaction_keeps_the_current_rows(spark, workdir):
    from flowlens.sinks.keyed_table import KeyedTable

    table = KeyedTable(spark, f"{workdir}/kt", ["k"])
    table.upsert(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int"), 0)
    table.upsert(spark.createDataFrame([("a", 2)], "k string, v int"), 1)
    table.compact(2)
    current = spark.read.parquet(f"{workdir}/kt/batch_id=2.5")
    assert sorted(map(tuple, current.collect())) == [("a", 2), ("b", 1)]
    assert sorted(map(tuple, table.read().collect())) == [("a", 2), ("b", 1)]
