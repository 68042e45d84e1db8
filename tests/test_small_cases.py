"""Small exact cases for the operators, with inputs built here (odd rows included)."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from flowlens.functions.json_records import decode_metric, decode_student, decode_visit, encode_metric
from flowlens.functions.recurrence import iterate_until, widening_step
from flowlens.functions.temperature import to_celsius, to_fahrenheit
from flowlens.functions.text import WORD_RUNS, explode_tokens
from flowlens.operators.dedup import accept_with_ttl, first_per_key
from flowlens.operators.lateness import flag_late_rows
from flowlens.operators.ordered import previous_in_order, running_count, running_max, with_bucket
from flowlens.operators.sessions import assign_sessions
from flowlens.operators.windows import sliding_mean, tumbling_mean
from flowlens.plans.poems import token_pairs
from flowlens.plans.students import record_line

UTC = dt.timezone.utc
HOUR_US = 3_600_000_000


def _ts(seconds: float) -> dt.datetime:
    return dt.datetime(2026, 3, 4, tzinfo=UTC) + dt.timedelta(seconds=seconds)


# ------------------------------------------------------------------ windows

def test_window_means_edges(spark):
    rows = [("s", 1000, 32.0), ("s", 1999, 212.0), ("s", 2000, 50.0), ("s", 10000, 68.0)]
    df = spark.createDataFrame(rows, "id string, timestamp long, temperature double")
    got = tumbling_mean(df, "id", "timestamp", to_celsius("temperature"), 1000).orderBy("timestamp").collect()
    assert [(r.timestamp, round(r.temperature, 9), r.readings) for r in got] == [
        (2000, 50.0, 2), (3000, 10.0, 1), (11000, 20.0, 1)]


def test_window_means_null_only_window_and_pre_epoch(spark):
    rows = [("s", 500, None), ("s", -1, 32.0), ("S ", 500, 41.0)]
    df = spark.createDataFrame(rows, "id string, timestamp long, temperature double")
    got = {(r.id, r.timestamp): (r.temperature, r.readings)
           for r in tumbling_mean(df, "id", "timestamp", to_celsius("temperature"), 1000).collect()}
    assert got[("s", 1000)] == (None, 1)
    assert got[("s", 0)] == (0.0, 1)       # -1 ms falls in [-1000, 0)
    assert got[("S ", 1000)] == (5.0, 1)   # ids are exact text


def test_celsius_round_trip(spark):
    df = spark.createDataFrame([(999.9,), (-459.67,), (0.0,), (None,)], "t double")
    back = df.select(to_fahrenheit(to_celsius("t")).alias("b"), "t").collect()
    for r in back:
        assert (r.b is None and r.t is None) or math.isclose(r.b, r.t, abs_tol=1e-9)


def test_sliding_windows_cover_ten_each(spark):
    df = spark.createDataFrame([("s", 12_345, 50.0), ("s", 12_999, None)], "id string, timestamp long, temperature double")
    out = sliding_mean(df, "id", "timestamp", to_celsius("temperature"), 10_000, 1000).collect()
    assert sorted(r.window_end for r in out) == list(range(13_000, 22_000 + 1, 1000))
    assert all(r.readings == 2 and math.isclose(r.temperature, 10.0) for r in out)


# ------------------------------------------------------------------ lateness

def test_late_rows_follow_arrival_order(spark):
    # Four readings arrive together, then two stragglers, then a sentinel on another sensor.
    rows = [
        ("s", 1000, 32.0, _ts(0)), ("s", 1999, 212.0, _ts(0)), ("s", 2000, 50.0, _ts(0)), ("s", 10000, 68.0, _ts(0)),
        ("s", 1500, 32.0, _ts(1)), ("s", 6000, 32.0, _ts(2)), ("t", 99000, 50.0, _ts(3)), ("s", 94000, 32.0, _ts(4)),
        ("s", 93999, 32.0, _ts(4)),
    ]
    df = spark.createDataFrame(rows, "id string, timestamp long, temperature double, arrived_at timestamp")
    flagged = {(r.id, r.timestamp): (r.late, r.watermark) for r in flag_late_rows(df).collect()}
    assert flagged[("s", 1000)] == (False, None)          # nothing arrived earlier
    assert flagged[("s", 1500)] == (True, 5000)           # window end 2000 <= 10000 - 5000
    assert flagged[("s", 6000)] == (False, 5000)          # window end 7000 > 5000
    assert flagged[("s", 94000)] == (False, 94000)        # window end 95000 > 99000 - 5000
    assert flagged[("s", 93999)] == (True, 94000)         # window end 94000 <= 94000: late


def test_late_rows_window_end_equal_to_watermark_is_late(spark):
    rows = [("s", 10000, 1.0, _ts(0)), ("s", 4999, 1.0, _ts(1)), ("s", 5000, 1.0, _ts(1))]
    df = spark.createDataFrame(rows, "id string, timestamp long, temperature double, arrived_at timestamp")
    late = {r.timestamp: r.late for r in flag_late_rows(df).collect()}
    assert late == {10000: False, 4999: True, 5000: False}


# ------------------------------------------------------------------ ordered helpers

def test_running_count_crosses_buckets(spark):
    rows = [("a", t) for t in [5, 1, 3, 2_000_000, 7_000_001, 3]] + [("b", 4), (None, 1), (None, 9)]
    df = with_bucket(spark.createDataFrame(rows, "k string, t long"), "t", 1_000_000)
    out = running_count(df, ["k"], ["t"], out="n", null_safe=True).collect()
    by_key = {}
    for r in out:
        by_key.setdefault(r.k, []).append((r.t, r.n))
    assert sorted(by_key["a"], key=lambda x: x[1])[-1][1] == 6
    assert sorted(n for _, n in by_key["a"]) == [1, 2, 3, 4, 5, 6]
    assert sorted(n for _, n in by_key[None]) == [1, 2]
    assert by_key["b"] == [(4, 1)]


def test_previous_and_running_max_match_a_plain_scan(spark):
    import random

    rnd = random.Random(7)
    rows = [("hot" if rnd.random() < 0.5 else f"k{rnd.randrange(5)}", rnd.randrange(0, 50_000), rnd.random())
            for _ in range(400)]
    df = spark.createDataFrame(rows, "k string, t long, v double").withColumn("i", F.monotonically_increasing_id())
    df = with_bucket(df, "t", 997)
    prev = previous_in_order(df, ["k"], ["t", "i"], ["t", "v"], out="p").collect()
    rm = running_max(df, ["k"], "t", "v", strict=True, out="m").collect()
    got_prev = {r.i: (r.p.v if r.p else None) for r in prev}
    got_max = {r.i: r.m for r in rm}
    base = df.collect()
    for r in base:
        same = sorted((x.t, x.i, x.v) for x in base if x.k == r.k)
        earlier = [x for x in same if (x[0], x[1]) < (r.t, r.i)]
        assert got_prev[r.i] == (earlier[-1][2] if earlier else None)
        strictly = [x[2] for x in same if x[0] < r.t]
        assert got_max[r.i] == (max(strictly) if strictly else None)


def test_sessions_split_on_gap_and_never_on_ties(spark):
    times = [0, 10, 10, 39, 69, 69, 200]
    df = spark.createDataFrame([("s", t) for t in times], "id string, t long")
    out = sorted((r.t, r.session_start) for r in assign_sessions(df, ["id"], "t", 30, bucket_width=50).collect())
    assert out == [(0, 0), (10, 0), (10, 0), (39, 0), (69, 69), (69, 69), (200, 200)]


# ------------------------------------------------------------------ deduplication

def test_ttl_dedup_keeps_1_37_73(spark):
    hours = [1, 20, 36, 37, 72, 73]
    rows = [("v", h * HOUR_US, i) for i, h in enumerate(hours)] + [("w", 5 * HOUR_US, 9)]
    df = spark.createDataFrame(rows, "id string, t long, o long")
    kept = accept_with_ttl(df, "id", "t", ["t", "o"], 36 * HOUR_US)
    assert sorted((r.id, r.t // HOUR_US) for r in kept.collect()) == [("v", 1), ("v", 37), ("v", 73), ("w", 5)]
    first = first_per_key(df, ["id"], ["t", "o"]).collect()
    assert sorted((r.id, r.t // HOUR_US) for r in first) == [("v", 1), ("w", 5)]


def test_ttl_dedup_is_idempotent_and_tie_breaks_by_order(spark):
    rows = [("v", 0, 2), ("v", 0, 1), ("v", 10, 0)]
    df = spark.createDataFrame(rows, "id string, t long, o long")
    kept = accept_with_ttl(df, "id", "t", ["t", "o"], 10)
    assert sorted((r.t, r.o) for r in kept.collect()) == [(0, 1), (10, 0)]
    again = accept_with_ttl(kept, "id", "t", ["t", "o"], 10)
    assert sorted((r.t, r.o) for r in again.collect()) == [(0, 1), (10, 0)]


# ------------------------------------------------------------------ tokens

def test_tokens_both_patterns(spark):
    lines = spark.createDataFrame([("Red fox, red hen!",), ("",), (None,)], "line string")
    words = [r.token for r in token_pairs(lines.filter(F.col("line").isNotNull()), suffix="_x").collect()]
    assert words == ["red_x", "fox_x", "red_x", "hen_x"]
    seps = [r.token for r in token_pairs(lines.filter(F.col("line").isNotNull()), WORD_RUNS, "_x").collect()]
    assert seps == [" _x", ", _x", " _x", "!_x"]
    assert lines.select(explode_tokens("line")).count() == 4


def test_tokens_split_non_ascii(spark):
    lines = spark.createDataFrame([("Café İzmir naïve",)], "line string")
    assert [r[0] for r in lines.select(explode_tokens("line")).collect()] == ["caf", "i", "zmir", "na", "ve"]


# ------------------------------------------------------------------ recurrence

def test_recurrence_examples(spark):
    seeds = [(1, 1), (1, 49), (10, 20), (49, 49), (5, 150), (0, 0), (-5, -7), (None, 3)]
    df = spark.createDataFrame(seeds, "a int, b int")
    got = {(r.a, r.b): (r.r.finished, r.r.x, r.r.y, r.r.steps)
           for r in df.select("a", "b", iterate_until(F.col("a"), F.col("b")).alias("r")).collect()}
    assert got[(1, 1)] == (True, 89, 144, 10)
    assert got[(1, 49)] == (True, 99, 149, 3)
    assert got[(10, 20)] == (True, 80, 130, 4)
    assert got[(49, 49)] == (True, 98, 147, 2)
    assert got[(5, 150)] == (True, 150, 155, 1)
    assert got[(0, 0)] == (False, None, None, None)
    assert got[(-5, -7)] == (False, None, None, None)
    assert got[(None, 3)] == (None, None, None, None)


def test_recurrence_law_over_all_small_seeds(spark):
    grid = spark.range(1, 50).select(F.col("id").cast("int").alias("a")).crossJoin(
        spark.range(1, 50).select(F.col("id").cast("int").alias("b")))
    r = grid.select(iterate_until(F.col("a"), F.col("b")).alias("r"), widening_step(F.col("a"), F.col("b")).alias("s"))
    agg = r.agg(F.sum("r.steps").alias("steps"), F.count_if(F.col("s.tag") == "output").alias("out"),
                F.count_if(~F.col("r.finished")).alias("unfinished")).collect()[0]
    assert (agg.steps, agg.out, agg.unfinished) == (7855, 0, 0)


def test_widening_step(spark):
    row = spark.createDataFrame([(10, 20)], "a int, b int").select(
        widening_step(F.col("a"), F.col("b")).alias("s")).collect()[0].s
    assert (row.x, row.y, row.steps, row.tag) == (20, 30, 11, "iterate")


# ------------------------------------------------------------------ JSON

def test_visit_decoding_rules(spark):
    # Made-up messages for the test, some deliberately corrupted.
    texts = ['{"id":"a","pageId":79,"userId":"7","date":"20260301","url":"url/79","x":1}',
             '{"id":"b","pageId":"79","userId":7}', '{bad', '', None, '[1]', '{"id":5}', '{}',
             '{ "id" : "C\\u003d" , "pageId" : 79.5 }']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [tuple(r.v) for r in df.select(decode_visit(F.col("t")).alias("v")).collect()]
    assert got[0] == (True, "a", "20260301", 79, "7", "url/79")
    assert got[1] == (True, "b", None, None, None, None)
    assert [g[0] for g in got[2:8]] == [False] * 6
    assert got[8] == (True, "C=", None, None, None, None)


def test_metric_decoding_and_encoding(spark):
    # Made-up metric messages for the test, one with a quoted (invalid) timestamp.
    texts = ['{"name":"mem","timestamp":1772535384015,"field":{"a":90.0,"b":"x","c":1,"d":null},'
             '"tags":{"host_ip":"10.0.0.1","cluster":"edge\\u003d0","n":2}}',
             '{"name":"mem","timestamp":"1772535384015"}', '{"name":"cpu","timestamp":1,"field":5}']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(decode_metric(F.col("t")).alias("m")).collect()
    m = rows[0].m
    assert m.valid and m.field == {"a": 90.0, "b": None, "c": 1.0, "d": None}
    assert m.tags == {"host_ip": "10.0.0.1", "cluster": "edge=0", "n": None}
    assert not rows[1].m.valid
    assert rows[2].m.valid and rows[2].m.field is None
    enc = spark.createDataFrame([("<a=b>", None)], "name string, ts long").select(
        encode_metric(F.col("name"), F.col("ts"), F.create_map(F.lit("k"), F.lit(1.5)),
                      F.create_map(F.lit("h"), F.lit(None).cast("string"))).alias("j")).collect()[0].j
    assert enc == '{"name":"<a=b>","field":{"k":1.5},"tags":{}}'


def test_student_decoding_rules(spark):
    # Made-up student records for the test (the passwords are not real).
    texts = ['{"id":3,"name":null,"password":"p","age":"20"}', '{"id":"3"}', '{"id":0}',
             '{"id":4,"name":"' + "x" * 26 + '"}', '{"id":5,"name":5}', '{"id":6,"email":"e"}']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [tuple(r.s) for r in df.select(decode_student(F.col("t")).alias("s")).collect()]
    assert got[0] == (True, 3, None, "p", None)
    assert [g[0] for g in got] == [True, False, False, False, False, True]


def test_record_line_writes_nulls(spark):
    # A made-up student row; "pw" is not a real password.
    df = spark.createDataFrame([(1, None, "pw", None)], "id long, name string, password string, age int")
    assert df.select(record_line().alias("l")).collect()[0].l == "Student(1,null,pw,null)"


def test_ttl_dedup_matches_a_fold_per_key(spark):
    import random

    rnd = random.Random(3)
    rows = [(f"k{rnd.randrange(6)}", rnd.randrange(0, 2_000), i) for i in range(600)]
    df = spark.createDataFrame(rows, "id string, t long, o long")
    got = sorted((r.id, r.t, r.o) for r in accept_with_ttl(df, "id", "t", ["t", "o"], 25).collect())
    expected = []
    for k in sorted({r[0] for r in rows}):
        last = None
        for _, t, o in sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2])):
            if last is None or t >= last + 25:
                expected.append((k, t, o))
                last = t
    assert got == sorted(expected)
