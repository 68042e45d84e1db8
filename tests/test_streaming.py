"""Streaming jobs: restarts on a checkpoint, replays, watermarks and custom writers.

Inputs are small message folders written by the tests; each file becomes a
micro-batch (``maxFilesPerTrigger=1``).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from flowlens.plans.text_feed import tagged_lines
from flowlens.sinks import text_lines
from flowlens.sinks.keyed_table import KeyedTable
from flowlens.streaming import metrics as metric_stream
from flowlens.streaming import page_views as pv_stream
from flowlens.streaming import students as student_stream
from flowlens.streaming.lines import start_tagged_lines_stream
from flowlens.streaming.runner import JobFolders, run_until_drained
from flowlens.streaming.sensors import SENSOR_SCHEMA, rows_dropped_by_watermark, windowed_means
from flowlens.streaming.visits import read_accepted, start_visit_dedup_stream

UTC = dt.timezone.utc
MESSAGE_SCHEMA = "partition int, offset bigint, timestamp timestamp, value binary"


def _t(seconds: float) -> dt.datetime:
    return dt.datetime(2026, 3, 4, tzinfo=UTC) + dt.timedelta(seconds=seconds)


def _write_messages(spark, folder, name, rows):
    """Append one Parquet file of topic messages (a micro-batch when streamed)."""
    df = spark.createDataFrame(
        [(p, o, ts, None if v is None else bytearray(v.encode())) for p, o, ts, v in rows], MESSAGE_SCHEMA
    )
    df.coalesce(1).write.mode("append").parquet(os.path.join(folder, name))


def _message_stream(spark, folder):
    return (spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_page_view_counts_survive_a_restart(spark, workdir):
    src, ckpt = f"{workdir}/src", f"{workdir}/ckpt"
    table = KeyedTable(spark, f"{workdir}/totals", ["app_id"])
    _write_messages(spark, src, "b0", [(0, 0, _t(0), "a"), (0, 1, _t(1), "a"), (1, 0, _t(2), "b"), (1, 1, _t(3), None)])
    q = pv_stream.start_page_view_stream(spark, _message_stream(spark, src), table, ckpt)
    run_until_drained(q, 300)
    assert sorted(map(tuple, table.read().collect())) == [("a", 2), ("b", 1)]

    _write_messages(spark, src, "b1", [(0, 2, _t(4), "a")])
    q = pv_stream.start_page_view_stream(spark, _message_stream(spark, src), table, ckpt)
    run_until_drained(q, 300)
    assert sorted(map(tuple, table.read().collect())) == [("a", 3), ("b", 1)]
    # The second run emitted only the changed total.
    last_batch = table.versions().agg(F.max("batch_id")).collect()[0][0]
    assert [tuple(r) for r in table.versions().filter(F.col("batch_id") == last_batch)
            .select("app_id", "pv").collect()] == [("a", 3)]


def test_keyed_table_replay_and_order_guard(spark, workdir):
    table = KeyedTable(spark, f"{workdir}/kt", ["k"], order_cols=["o"])
    table.upsert(spark.createDataFrame([("x", 5, "new")], "k string, o int, v string"), 1)
    table.upsert(spark.createDataFrame([("x", 3, "old")], "k string, o int, v string"), 2)
    table.upsert(spark.createDataFrame([("x", 3, "old")], "k string, o int, v string"), 2)  # replayed batch
    assert [tuple(r) for r in table.read().collect()] == [("x", 5, "new")]
    assert table.versions().count() == 2


def test_metric_ingest_writes_each_message_once(spark, workdir):
    src, ckpt = f"{workdir}/src", f"{workdir}/ckpt"
    # Made-up metric messages for the test; "{bad" is deliberately corrupted.
    good = '{"name":"mem","timestamp":1000,"field":{"used_percent":90},"tags":{"host_ip":"h"}}'
    _write_messages(spark, src, "b0", [(0, 0, _t(0), good), (0, 1, _t(1), "{bad")])
    events, quarantine = f"{workdir}/events", f"{workdir}/quarantine"
    run_until_drained(metric_stream.start_metric_ingest_stream(spark, _message_stream(spark, src), events, quarantine, ckpt), 300)
    _write_messages(spark, src, "b1", [(0, 2, _t(2), good), (0, 3, _t(3), None)])
    run_until_drained(metric_stream.start_metric_ingest_stream(spark, _message_stream(spark, src), events, quarantine, ckpt), 300)
    got = sorted((r.offset, r.field["used_percent"]) for r in metric_stream.read_events(spark, events).collect())
    assert got == [(0, 90.0), (2, 90.0)]
    assert sorted(r.offset for r in spark.read.parquet(quarantine).collect()) == [1, 3]


def test_student_sink_upserts_in_message_order_and_ignores_replays(spark, workdir):
    src, ckpt = f"{workdir}/src", f"{workdir}/ckpt"
    table = student_stream.student_table(spark, f"{workdir}/students")
    base = spark.createDataFrame([(1, "Ann", "p", 20), (2, "Bob", None, 30)], "id long, name string, password string, age int")
    table.initialize(student_stream.initial_rows(base))
    # Made-up student records for the test.
    _write_messages(spark, src, "b0", [(0, 0, _t(10), '{"id":1,"name":"Ann B","age":21}'),
                                       (0, 1, _t(5), '{"id":3,"name":"Cy","password":"q","age":18}'),
                                       (0, 2, _t(11), '{"id":"2"}')])
    run_until_drained(student_stream.start_student_sink_stream(
        spark, _message_stream(spark, src), table, f"{workdir}/rejected", ckpt), 300)
    # A replay of an older message for id 1 arrives in a later batch.
    _write_messages(spark, src, "b1", [(0, 3, _t(1), '{"id":1,"name":"stale","age":1}')])
    run_until_drained(student_stream.start_student_sink_stream(
        spark, _message_stream(spark, src), table, f"{workdir}/rejected", ckpt), 300)
    got = sorted(tuple(r) for r in student_stream.current_students(table).collect())
    assert got == [(1, "Ann B", None, 21), (2, "Bob", None, 30), (3, "Cy", "q", 18)]
    assert spark.read.parquet(f"{workdir}/rejected").count() == 1


def test_sensor_stream_drops_rows_behind_the_watermark(spark, workdir):
    src = f"{workdir}/readings"

    def batch(name, rows):
        spark.createDataFrame([(i, t, c, _t(0)) for i, t, c in rows], SENSOR_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(f"{src}/{name}")

    batch("b0", [("s", 1000, 32.0), ("s", 1999, 212.0), ("s", 2000, 50.0), ("s", 10000, 68.0)])
    stream = (spark.readStream.schema(SENSOR_SCHEMA).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(src))
    q = (windowed_means(stream).writeStream.outputMode("append").format("memory").queryName("sensor_means_test")
         .option("checkpointLocation", f"{workdir}/ckpt").start())
    try:
        q.processAllAvailable()
        batch("b1", [("s", 1500, 32.0)])
        q.processAllAvailable()
        batch("b2", [("s", 1600, 32.0)])
        q.processAllAvailable()
        batch("b3", [("t", 99000, 50.0)])
        q.processAllAvailable()
        batch("b4", [("t", 99001, 50.0)])
        q.processAllAvailable()
        rows = {(r.id, r.timestamp): r.temperature for r in spark.table("sensor_means_test").collect()}
        dropped = rows_dropped_by_watermark(q)
    finally:
        q.stop()
    assert dropped >= 1  # at least the straggler at 1600 ms
    # Window [1000, 2000): 0 and 100 degrees, plus at most the first straggler (0 degrees).
    assert rows[("s", 2000)] in (50.0, 100.0 / 3)
    assert rows[("s", 3000)] == 10.0
    assert abs(rows[("s", 11000)] - 20.0) < 1e-9
    assert ("t", 100000) not in rows  # still open: the watermark is 94001


def test_visit_stream_dedup_matches_batch_rule(spark, workdir):
    hour = 3600.0
    src = f"{workdir}/visits"
    rows = [(0, i, _t(h * hour), "v") for i, h in enumerate([1, 20, 36, 37, 72, 73])] + [(1, 0, _t(5 * hour), "w")]
    schema = "partition int, offset bigint, timestamp timestamp, id string"
    dirs = JobFolders(f"{workdir}/job")
    for name, part in [("b0", rows[:3]), ("b1", rows[3:])]:
        spark.createDataFrame(part, schema).select(
            "partition", "offset", "timestamp", "id", F.lit(None).cast("string").alias("date"),
            F.lit(None).cast("int").alias("pageId"), F.lit(None).cast("string").alias("userId"),
            F.lit(None).cast("string").alias("url"), F.lit(True).alias("valid"), F.lit("{}").alias("text"),
        ).coalesce(1).write.parquet(f"{src}/{name}")
        stream = (spark.readStream.schema(spark.read.parquet(f"{src}/b0").schema)
                  .option("recursiveFileLookup", "true").parquet(src))
        run_until_drained(start_visit_dedup_stream(spark, stream, dirs), 300)
    got = sorted((r.id, r.offset) for r in read_accepted(spark, dirs).collect())
    assert got == [("v", 0), ("v", 3), ("v", 5), ("w", 0)]


def test_custom_writers_write_every_line_once(spark, workdir):
    feed = f"{workdir}/feed"
    # Made-up feed lines for the test, including an empty line and a carriage return.
    spark.createDataFrame([(_t(0), "hello"), (_t(1), ""), (_t(2), "a\r"), (_t(3), "hello")],
                          "received_at timestamp, value string").coalesce(1).write.parquet(f"{feed}/f0")
    stream = (spark.readStream.schema("received_at timestamp, value string")
              .option("recursiveFileLookup", "true").parquet(feed))
    out = f"{workdir}/lines"
    run_until_drained(start_tagged_lines_stream(spark, stream, "5", out, f"{workdir}/ckpt", writers=5), 300)
    run_until_drained(start_tagged_lines_stream(spark, stream, "5", out, f"{workdir}/ckpt", writers=5), 300)
    got = sorted(r.line for r in text_lines.read_lines(spark, out).collect())
    assert got == sorted(["hello 5", " 5", "a\r 5", "hello 5"])
    files = [f for f in os.listdir(out) if f.endswith(".txt")]
    assert len(files) == 5


def test_tagged_lines_keep_the_argument(spark):
    df = spark.createDataFrame([("hello",)], "value string")
    assert tagged_lines(df, "6").collect()[0].line == "hello 6"


def test_alert_stream_sees_a_rule_edit_between_batches(spark, workdir):
    from flowlens.streaming.alerts import start_alert_stream

    rules_dir = f"{workdir}/rules"
    cols = ("id string, changed_at timestamp, deleted boolean, name string, type string, measurement string, "
            "expression string, threshold string, level string, target_type string, target_id string, webhook string")

    def set_rules(threshold):
        spark.createDataFrame([("r1", _t(-3600), False, "cpu_alert", "cpu", "used_percent", None, threshold,
                                "ERROR", "machine", "h1", None)], cols).write.mode("overwrite").parquet(rules_dir)

    def metric(offset, value):
        return (0, offset, _t(offset), '{"name":"cpu","timestamp":1000,"field":{"used_percent":%s},'
                                       '"tags":{"host_ip":"h1"}}' % value)

    src, out, ckpt = f"{workdir}/src", f"{workdir}/alerts", f"{workdir}/ckpt"
    set_rules("80")
    _write_messages(spark, src, "b0", [metric(0, 85), metric(1, 75)])
    run_until_drained(start_alert_stream(spark, _message_stream(spark, src),
                                         lambda: spark.read.parquet(rules_dir), out, ckpt, refresh_s=0), 300)
    set_rules(" 70")
    _write_messages(spark, src, "b1", [metric(2, 85), metric(3, 75)])
    run_until_drained(start_alert_stream(spark, _message_stream(spark, src),
                                         lambda: spark.read.parquet(rules_dir), out, ckpt, refresh_s=0), 300)
    got = sorted((r.offset, r.threshold) for r in spark.read.parquet(out).collect())
    assert got == [(0, 80.0), (2, 70.0), (3, 70.0)]


def test_sequence_stream_resumes_after_a_restart(spark, workdir):
    from flowlens.sources.sequence import sequence_batch, sequence_stream

    out, ckpt = f"{workdir}/seq", f"{workdir}/ckpt"

    def run():
        q = (sequence_stream(spark, rows_per_batch=7, limit=30).writeStream.format("parquet")
             .option("path", out).option("checkpointLocation", ckpt).trigger(availableNow=True).start())
        run_until_drained(q, 300)

    run()
    first = spark.read.parquet(out).count()
    run()
    got = sorted(r.n for r in spark.read.parquet(out).collect())
    assert first > 0 and got == list(range(len(got))) and len(got) <= 30
    assert [r.n for r in sequence_batch(spark, 5).collect()] == [0, 1, 2, 3, 4]


def test_key_by_puts_each_key_in_one_task(spark):
    from flowlens.operators.keying import key_by, placement

    df = spark.range(0, 1000).select((F.col("id") % 7).alias("k"), "id").repartition(8)
    assert placement(df, ["k"]).filter("tasks > 1").count() > 0
    keyed = placement(key_by(df, ["k"], 5), ["k"]).collect()
    assert all(r.tasks == 1 for r in keyed) and sum(r.rows for r in keyed) == 1000


def test_page_view_totals_are_exact_after_a_failure_past_the_sink(spark, workdir):
    src, ckpt = f"{workdir}/src", f"{workdir}/ckpt"

    class FailOnceAfterWrite(KeyedTable):
        """Writes the batch, then fails once, as a crash right after the sink would."""

        failed = False

        def upsert(self, df, batch_id):
            super().upsert(df, batch_id)
            if batch_id == 1 and not FailOnceAfterWrite.failed:
                FailOnceAfterWrite.failed = True
                raise RuntimeError("crash after the sink wrote")

    table = FailOnceAfterWrite(spark, f"{workdir}/totals", ["app_id"])
    _write_messages(spark, src, "b0", [(0, 0, _t(0), "a"), (0, 1, _t(1), "b")])
    _write_messages(spark, src, "b1", [(0, 2, _t(2), "a"), (0, 3, _t(3), "a")])
    q = pv_stream.start_page_view_stream(spark, _message_stream(spark, src), table, ckpt)
    try:
        run_until_drained(q, 300)
    except Exception:
        pass
    assert FailOnceAfterWrite.failed
    q = pv_stream.start_page_view_stream(spark, _message_stream(spark, src), table, ckpt)
    run_until_drained(q, 300)
    assert sorted(map(tuple, table.read().collect())) == [("a", 3), ("b", 1)]


def test_sensor_stream_resumes_without_double_counting(spark, workdir):
    from flowlens.streaming.sensors import start_sensor_window_stream

    src, out, ckpt = f"{workdir}/readings", f"{workdir}/windows", f"{workdir}/ckpt"

    def batch(name, rows):
        spark.createDataFrame([(i, t, c, _t(0)) for i, t, c in rows], SENSOR_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(f"{src}/{name}")

    def stream():
        return (spark.readStream.schema(SENSOR_SCHEMA).option("maxFilesPerTrigger", 1)
                .option("recursiveFileLookup", "true").parquet(src))

    batch("b0", [("s", 1000, 32.0), ("s", 1500, 212.0), ("s", 3000, 50.0)])
    batch("b1", [("s", 20000, 68.0)])
    run_until_drained(start_sensor_window_stream(spark, stream(), out, ckpt), 300)
    first = sorted((r.timestamp, r.temperature) for r in spark.read.parquet(out).collect())
    batch("b2", [("s", 40000, 68.0)])
    run_until_drained(start_sensor_window_stream(spark, stream(), out, ckpt), 300)
    second = sorted((r.timestamp, r.temperature) for r in spark.read.parquet(out).collect())
    assert set(first) <= set(second)
    ends = [t for t, _ in second]
    assert len(ends) == len(set(ends))            # each window written once
    assert (2000, 50.0) in second and (4000, 10.0) in second and (21000, 20.0) in second
    assert all(t <= 40000 - 5000 for t in ends)    # windows inside the delay stay open


def test_line_folder_stream_keeps_lines_exactly(spark, workdir):
    from flowlens.sources.tables import stream_lines

    folder = f"{workdir}/lines"
    os.makedirs(folder)
    # Made-up feed lines for the test: a carriage return and an empty line are kept.
    with open(f"{folder}/part-0.txt", "w", encoding="utf-8", newline="") as fh:
        fh.write("hello\na\r\n\ncafé\n")
    q = (stream_lines(spark, folder).writeStream.format("memory").queryName("line_stream_test")
         .option("checkpointLocation", f"{workdir}/ckpt").trigger(availableNow=True).start())
    run_until_drained(q, 300)
    assert sorted(r.value for r in spark.table("line_stream_test").collect()) == sorted(["hello", "a\r", "", "café"])
