"""Streaming jobs run end to end over a table folder.

Each function starts the job's stream on a fresh folder below the session's
checkpoint root, drains everything available, and returns what the job's
sink holds afterwards.  Rerunning a job on the same folders (see the
``start_*`` functions in :mod:`flowlens.streaming`) resumes from its
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.rules import RefreshingSnapshot
from flowlens.session import stored
from flowlens.sinks import text_lines
from flowlens.sinks.keyed_table import KeyedTable
from flowlens.sources.tables import read_table, stream_table
from flowlens.sources.topics import message_text, read_topic_dump, stream_topic_dump
from flowlens.streaming import lines as lines_stream
from flowlens.streaming import metrics as metric_stream
from flowlens.streaming import page_views as pv_stream
from flowlens.streaming import students as student_stream
from flowlens.streaming.replay import LANES, land_offsets, landed_stream, replay
from flowlens.streaming.runner import JobFolders, run_until_drained


TOPICS = ["visit_log", "page_view_log", "metric_log", "student_log", "mobile_visit_log", "fleet_metric_log"]


def _cluster_cores(spark: SparkSession) -> int:
    """State partitions for a new stateful stream: one per core of the cluster."""
    return spark.sparkContext.defaultParallelism


def page_view_running_job(spark: SparkSession, folder: str, timeout_s: float = 900) -> DataFrame:
    """Running page-view totals per app, kept in a keyed table by a restartable stream."""
    dirs = JobFolders.fresh(spark, "page-view-running")
    table = KeyedTable(spark, dirs.table("totals"), ["app_id"])
    q = pv_stream.start_page_view_stream(spark, stream_topic_dump(spark, folder, "page_view_log"), table,
                                         dirs.checkpoint, state_partitions=_cluster_cores(spark))
    run_until_drained(q, timeout_s)
    return table.read()


def metric_ingest_job(spark: SparkSession, folder: str, timeout_s: float = 900) -> DataFrame:
    """Decoded metric events written by the checkpointed ingest stream, read back."""
    dirs = JobFolders.fresh(spark, "metric-ingest")
    q = metric_stream.start_metric_ingest_stream(
        spark, stream_topic_dump(spark, folder, "metric_log"), dirs.table("events"),
        dirs.table("quarantine"), dirs.checkpoint)
    run_until_drained(q, timeout_s)
    return metric_stream.read_events(spark, dirs.table("events"))


def student_sql_sink_job_stream(spark: SparkSession, folder: str, timeout_s: float = 900) -> DataFrame:
    """The student table after the sink stream applied every usable message."""
    dirs = JobFolders.fresh(spark, "student-sink")
    table = student_stream.student_table(spark, dirs.table("students"))
    table.initialize(student_stream.initial_rows(read_table(spark, folder, "students")))
    q = student_stream.start_student_sink_stream(
        spark, stream_topic_dump(spark, folder, "student_log"), table, dirs.table("rejected"), dirs.checkpoint)
    run_until_drained(q, timeout_s)
    return student_stream.current_students(table)


def lines_to_custom_sink_job(spark: SparkSession, folder: str, tag: str = "5", writers: int = 5,
                             timeout_s: float = 900) -> DataFrame:
    """Feed lines written as ``line + ' ' + tag`` by parallel custom writers, read back."""
    dirs = JobFolders.fresh(spark, "tagged-lines")
    out = dirs.table("lines")
    feed = stream_table(spark, folder, "text_feed", schema="received_at timestamp, value string")
    q = lines_stream.start_tagged_lines_stream(spark, feed, tag, out, dirs.checkpoint, writers)
    run_until_drained(q, timeout_s)
    return text_lines.read_lines(spark, out)


def topic_tail_text(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Tail the metric topic into a text folder: one line per message value.

    Returns the lines written with their message position; reading the
    folder back gives the same multiset of lines.  The topic is read once.
    """
    msgs = stored(read_topic_dump(spark, folder, "metric_log").select(
        "partition", "offset", message_text("value").alias("line")
    ).filter(F.col("line").isNotNull()), "tailed-messages")
    target = out_folder or JobFolders.fresh(spark, "topic-tail").table("lines")
    text_lines.write_lines(msgs, target)
    return msgs


TOPIC_TAIL_TEXT_SQL = """
SELECT partition, "offset", decode(value) AS line FROM metric_log WHERE value IS NOT NULL
"""


PAGE_VIEW_RUNNING_JOB_SQL = """
SELECT decode(value) AS app_id, count(*) AS pv FROM page_view_log WHERE value IS NOT NULL GROUP BY 1
"""

LINES_TO_CUSTOM_SINK_JOB_SQL = """
SELECT value || ' 5' AS line FROM text_feed
"""


def _window_sums(spark: SparkSession, folder: str, interval_us: int | None, out_folder: str | None,
                 batch_rows: int | None, timeout_s: float) -> DataFrame:
    from flowlens.streaming.window_sums import read_sums, start_window_sums_stream

    dirs = JobFolders(out_folder) if out_folder else JobFolders.fresh(spark, "sensor-windows")

    def run(readings: DataFrame) -> None:
        run_until_drained(start_window_sums_stream(spark, readings, dirs, interval_us), timeout_s)

    table = read_table(spark, folder, "sensor_readings").select("id", "timestamp", "temperature", "arrived_at")
    replay(table, "arrived_at", dirs.table("readings"), run, batch_rows, interval_us or 1)
    return read_sums(spark, dirs)


def sensor_average_stream_job(spark: SparkSession, folder: str, out_folder: str | None = None,
                              batch_rows: int | None = None, timeout_s: float = 900) -> DataFrame:
    """Per sensor, mean Celsius per 1 s window, without readings that missed the watermark.

    Readings are replayed in order of arrival.  A reading is late when its
    window ended at least 5 s before the latest event time that arrived earlier.
    Called again with the same ``out_folder``, the job goes on where it stopped.
    """
    from flowlens.streaming.window_sums import window_means

    return window_means(_window_sums(spark, folder, None, out_folder, batch_rows, timeout_s))


def sensor_interval_average_stream_job(spark: SparkSession, folder: str, interval_s: int = 3600,
                                       out_folder: str | None = None, batch_rows: int | None = None,
                                       timeout_s: float = 900) -> DataFrame:
    """As :func:`sensor_average_stream_job`, with a watermark that moves once per ``interval_s`` of arrival.

    This is how a micro-batch engine with that trigger interval would judge
    lateness: by what had arrived two intervals ago.
    """
    from flowlens.streaming.window_sums import window_means

    return window_means(_window_sums(spark, folder, interval_s * 1_000_000, out_folder, batch_rows, timeout_s))


def sensor_window_stream_job(spark: SparkSession, folder: str, timeout_s: float = 900) -> DataFrame:
    """Sensor window means appended by the watermarked stream (Spark's micro-batch watermark).

    Returns the windows the stream has emitted once everything available is
    read; windows within the watermark delay of the newest reading are still
    open and absent.
    """
    from flowlens.streaming import sensors as sensor_stream

    dirs = JobFolders.fresh(spark, "sensor-windows")
    readings = stream_table(spark, folder, "sensor_readings", schema=sensor_stream.SENSOR_SCHEMA)
    q = sensor_stream.start_sensor_window_stream(spark, readings, dirs.table("windows"), dirs.checkpoint,
                                                 state_partitions=_cluster_cores(spark))
    run_until_drained(q, timeout_s)
    return spark.read.parquet(dirs.table("windows"))


def _deduplicated_visits(spark: SparkSession, folder: str, topic: str, time_column: str, out_folder: str | None,
                         batch_rows: int | None, timeout_s: float) -> DataFrame:
    from flowlens.plans.visits import decode_messages
    from flowlens.streaming import visits as visit_stream

    dirs = JobFolders(out_folder) if out_folder else JobFolders.fresh(spark, topic)

    def run(messages: DataFrame) -> None:
        run_until_drained(
            visit_stream.start_visit_dedup_stream(spark, decode_messages(messages), dirs, time_column), timeout_s)

    replay(read_table(spark, folder, topic), time_column, dirs.table("topic"), run, batch_rows)
    return visit_stream.read_accepted(spark, dirs, time_column).drop("batch_id", "piece")


def visit_dedup_stream_job(spark: SparkSession, folder: str, out_folder: str | None = None,
                           batch_rows: int | None = None, timeout_s: float = 900) -> DataFrame:
    """First sightings of visit ids, each forgotten 36 hours after it was accepted.

    The topic is replayed in order of its message times; malformed messages
    are set aside in a table of their own.  Called again
    with the same ``out_folder``, the job goes on where it stopped.
    """
    return _deduplicated_visits(spark, folder, "visit_log", "timestamp", out_folder, batch_rows, timeout_s)


def late_visit_dedup_stream_job(spark: SparkSession, folder: str, out_folder: str | None = None,
                                batch_rows: int | None = None, timeout_s: float = 900) -> DataFrame:
    """First sightings of visit ids sent by phones, by arrival: a visit made days ago is not too late.

    An id is forgotten 36 hours after its accepted message arrived.
    """
    return _deduplicated_visits(spark, folder, "mobile_visit_log", "arrived_at", out_folder, batch_rows, timeout_s)


def text_feed_word_count_stream_job(spark: SparkSession, folder: str, timeout_s: float = 900) -> DataFrame:
    """Hourly word counts kept up to date by the streaming word count, read from its keyed table."""
    from flowlens.streaming import words as word_stream

    dirs = JobFolders.fresh(spark, "hourly-words")
    table = KeyedTable(spark, dirs.table("counts"), ["window_start", "token"])
    feed = stream_table(spark, folder, "text_feed", schema="received_at timestamp, value string")
    q = word_stream.start_word_count_stream(spark, feed, table, dirs.checkpoint,
                                            state_partitions=_cluster_cores(spark))
    run_until_drained(q, timeout_s)
    return table.read().select("window_start", "window_end", "token", "count")


def metric_alert_stream_job(spark: SparkSession, folder: str, timeout_s: float = 900) -> DataFrame:
    """Threshold alerts from the metric stream matched against the reloaded rule table."""
    from flowlens.streaming import alerts as alert_stream

    dirs = JobFolders.fresh(spark, "metric-alerts")
    q = alert_stream.start_alert_stream(
        spark, stream_topic_dump(spark, folder, "metric_log"),
        lambda: read_table(spark, folder, "rule_history"), dirs.table("alerts"), dirs.checkpoint)
    run_until_drained(q, timeout_s)
    return spark.read.parquet(dirs.table("alerts")).select(
        "partition", "offset", "rule_id", "level", "host_ip", "field", "value", "threshold")


def metric_alert_notify_job(spark: SparkSession, folder: str, out_folder: str | None = None,
                            batch_rows: int | None = None, timeout_s: float = 900) -> DataFrame:
    """Notifications for the hosts of a fleet: when one exceeds a rule's threshold, and when it is back.

    The fleet's metrics are replayed in order of their message times.  Called
    again with the same ``out_folder``, the job goes on where it stopped.
    """
    from flowlens.streaming.alerts import read_notifications, start_notification_stream

    dirs = JobFolders(out_folder) if out_folder else JobFolders.fresh(spark, "metric-notifications")
    rules = RefreshingSnapshot(lambda: read_table(spark, folder, "rule_history"))

    def run(messages: DataFrame) -> None:
        run_until_drained(start_notification_stream(
            spark, messages, rules.current, dirs.table("notifications"), dirs.checkpoint, snapshot=rules), timeout_s)

    replay(read_table(spark, folder, "fleet_metric_log"), "timestamp", dirs.table("topic"), run, batch_rows)
    return read_notifications(spark, dirs.table("notifications")).drop("timestamp", "batch_id")


def topic_archive_job(spark: SparkSession, folder: str, out_folder: str | None = None, batch_rows: int = 100_000,
                      timeout_s: float = 900) -> DataFrame:
    """All messages of every topic in one table by topic and day, taken at most ``batch_rows`` at a time.

    Several streams work side by side, as a micro-batch is too small for a whole cluster.
    Called again with the same ``out_folder``, the job adds only what is new.
    """
    from flowlens.streaming.archive import read_archive, start_archive_stream

    dirs = JobFolders(out_folder) if out_folder else JobFolders.fresh(spark, "topic-archive")
    streams = []
    try:
        for topic in TOPICS:
            messages, landed = read_table(spark, folder, topic), dirs.table(f"landed/{topic}")
            slices = max(land_offsets(messages, landed, batch_rows), default=-1) + 1
            for lane in range(min(slices, LANES)):
                stream = landed_stream(spark, f"{landed}/pass=*/lane={lane}", messages.schema, files_per_batch=1)
                streams.append(start_archive_stream(
                    spark, stream, topic, dirs.table("archive"), f"{dirs.checkpoint}/{topic}/{lane}", lane=lane, lanes=LANES))
        for stream in streams:
            run_until_drained(stream, timeout_s)
    finally:
        for stream in streams:
            stream.stop()
    return read_archive(spark, dirs.table("archive"))


TOPIC_ARCHIVE_JOB_SQL = " UNION ALL ".join(
    f"""SELECT '{topic}' AS topic, CAST("timestamp" AS DATE) AS day, partition, "offset", "timestamp", value,
               {'arrived_at' if topic == 'mobile_visit_log' else 'CAST(NULL AS TIMESTAMPTZ)'} AS arrived_at FROM {topic}"""
    for topic in TOPICS
)
