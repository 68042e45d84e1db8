"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import pytest

from flowlens.operators.sessions import assign_sessions
from flowlens.plans import metrics, page_views, poems, sensors, students, visits


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_counts_aggregate_before_the_shuffle(spark, sf001):
    text = plan_text(page_views.page_view_totals(spark, sf001))
    assert "partial_count" in text
    assert text.index("Exchange") < text.rindex("partial_count")  # partial count sits below the exchange


def test_window_means_read_only_needed_columns(spark, sf001):
    df = sensors.sensor_window_means(spark, sf001)
    df.explain()  # plan is printable
    scans = [line for line in plan_text(df).splitlines() if "FileScan" in line or "Scan parquet" in line]
    assert scans and all("arrived_at" not in s for s in scans)


def test_row_windows_are_partitioned_by_time_bucket(spark, sf001):
    # Windows over rows are partitioned by (key, bucket); the only window
    # partitioned by the key alone runs over one summary row per block.
    import re

    text = plan_text(metrics.metric_silent_hosts(spark, sf001))
    specs = re.findall(r"Window \[.*?\], \[(.*?)\], \[(.*?)\]", text)
    assert specs
    for partition_by, order_by in specs:
        assert "_bucket" in partition_by or "__block" in partition_by or "__block" in order_by


def test_running_totals_shuffle_no_row_again(spark, sf001):
    # the rows come sorted from a stored table; only the counts before each partition are joined
    text = plan_text(page_views.page_view_running_history(spark, sf001))
    assert "Window" not in text and "BroadcastHashJoin" in text


@pytest.mark.parametrize("job", [visits.visit_decode, metrics.metric_fields, students.student_decode])
def test_json_is_parsed_once(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert text.count("parseJson") == 1


@pytest.mark.parametrize("job", [
    sensors.sensor_window_averages, sensors.sensor_sessions, visits.visit_first_seen,
    page_views.page_view_running_history, poems.poem_word_counts, metrics.metric_latest_per_host,
])
def test_no_python_on_rows(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_filters_reach_the_scan(spark, sf001):
    text = plan_text(page_views.page_view_totals(spark, sf001))
    assert "PushedFilters: [IsNotNull(value)]" in text


def test_sliding_windows_are_not_shuffled(spark, sf001):
    text = plan_text(sensors.sensor_sliding_means(spark, sf001))
    assert text.index("Generate") < text.index("Exchange")  # steps are fanned out above the last exchange


def test_sessions_summarise_spans_much_longer_than_their_gap(spark, sf001, monkeypatch):
    widths = []

    def noted(df, keys, order_value, gap, bucket_width):
        widths.append(bucket_width / gap)
        return assign_sessions(df, keys, order_value, gap, bucket_width)

    monkeypatch.setattr(sensors, "assign_sessions", noted)
    sensors.sensor_sessions(spark, sf001)
    assert widths and min(widths) >= 100  # else there are nearly as many summaries as readings
