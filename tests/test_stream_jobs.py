"""Streaming jobs over whole tables agree with their batch forms."""

from __future__ import annotations

from pyspark.sql import functions as F

from flowlens.plans import jobs, metrics, page_views, students, text_feed, visits
from tests.frames import assert_same_rows


def test_page_view_stream_equals_batch_totals(spark, sf001):
    assert_same_rows(jobs.page_view_running_job(spark, sf001).toPandas(),
                     page_views.page_view_totals(spark, sf001).toPandas())


def test_student_stream_equals_batch_table(spark, sf001):
    assert_same_rows(jobs.student_sql_sink_job_stream(spark, sf001).toPandas(),
                     students.student_sql_sink_job(spark, sf001).toPandas())


def test_metric_ingest_holds_every_valid_message_once(spark, sf001):
    got = jobs.metric_ingest_job(spark, sf001)
    want = metrics.valid_metrics(spark, sf001)
    assert got.count() == want.count() == got.select("partition", "offset").distinct().count()


def test_word_count_stream_equals_batch(spark, sf001):
    assert_same_rows(jobs.text_feed_word_count_stream_job(spark, sf001).toPandas(),
                     text_feed.text_feed_hourly_word_counts(spark, sf001).select(
                         "window_start", "window_end", "token", "count").toPandas())


def test_visit_dedup_stream_equals_batch_rule(spark, sf001):
    got = jobs.visit_dedup_stream_job(spark, sf001).select("partition", "offset")
    want = visits.visit_dedup_ttl_job(spark, sf001).select("partition", "offset")
    assert_same_rows(got.toPandas(), want.toPandas())


def test_sensor_stream_emits_closed_windows(spark, sf001):
    got = jobs.sensor_window_stream_job(spark, sf001)
    newest = spark.read.parquet(f"{sf001}/sensor_readings.parquet").agg(F.max("timestamp")).collect()[0][0]
    assert got.count() > 0
    assert got.filter(F.col("timestamp") > newest - 5000).count() == 0


def test_alert_stream_equals_batch_alerts(spark, sf001):
    from flowlens.plans import rules

    assert_same_rows(jobs.metric_alert_stream_job(spark, sf001).toPandas(),
                     rules.metric_threshold_alerts(spark, sf001).toPandas())
