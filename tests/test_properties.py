"""Property tests: JSON round trips, dedup idempotence, partition-independent counts."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowlens.functions.json_records import decode_visit, encode_visit
from flowlens.operators.dedup import accept_with_ttl
from flowlens.plans.page_views import count_per_app

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

texts = st.one_of(st.none(), st.text(max_size=12))
visit_records = st.lists(
    st.tuples(st.text(max_size=10), texts, st.one_of(st.none(), st.integers(-2**31, 2**31 - 1)), texts, texts),
    min_size=1, max_size=40,
)


@SETTINGS
@given(visit_records)
def test_visit_json_round_trip(spark, records):
    df = spark.createDataFrame(records, "id string, date string, pageId int, userId string, url string")
    enc = df.select("*", encode_visit(F.col("id"), F.col("date"), F.col("pageId"), F.col("userId"),
                                      F.col("url")).alias("json"))
    back = enc.select("*", decode_visit(F.col("json")).alias("v")).collect()
    for r in back:
        assert r.v.valid
        assert (r.v.id, r.v.date, r.v.pageId, r.v.userId, r.v.url) == (r.id, r.date, r.pageId, r.userId, r.url)


events = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 200)), min_size=1, max_size=60)


@SETTINGS
@given(events, st.integers(1, 60))
def test_ttl_dedup_matches_a_scan_and_is_idempotent(spark, rows, ttl):
    data = [(k, t, i) for i, (k, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "id string, t long, o long")
    once = accept_with_ttl(df, "id", "t", ["t", "o"], ttl)
    got = sorted((r.id, r.t, r.o) for r in once.collect())
    expected = []
    for k in sorted({r[0] for r in data}):
        last = None
        for _, t, o in sorted((r for r in data if r[0] == k), key=lambda r: (r[1], r[2])):
            if last is None or t >= last + ttl:
                expected.append((k, t, o))
                last = t
    assert got == sorted(expected)
    twice = accept_with_ttl(once, "id", "t", ["t", "o"], ttl)
    assert sorted((r.id, r.t, r.o) for r in twice.collect()) == got


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.sampled_from(["1", " 1", "", "app-x", "0"])), min_size=1, max_size=80),
       st.integers(1, 7))
def test_counts_do_not_depend_on_partitioning(spark, apps, parts):
    df = spark.createDataFrame([(a,) for a in apps], "app_id string").filter(F.col("app_id").isNotNull())
    a = sorted(map(tuple, count_per_app(df).collect()))
    b = sorted(map(tuple, count_per_app(df.repartition(parts)).collect()))
    assert a == b and sum(n for _, n in a) == sum(1 for x in apps if x is not None)
