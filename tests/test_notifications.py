"""Threshold notifications of a fleet: events alternate per rule and host, across batches and stops."""

from __future__ import annotations

import itertools

import pytest

from flowlens.plans import jobs
from flowlens.plans.rules import METRIC_ALERT_NOTIFY_JOB_SQL
from flowlens.streaming import replay as replay_module
from flowlens.streaming.replay import land
from tests.frames import compare_with_sql


def test_batches_and_stops_lose_and_repeat_no_notification(spark, sf001, workdir, monkeypatch):
    def stops_in_third(*args, **kwargs):
        for i in land(*args, **kwargs):
            if i == 2:
                raise InterruptedError("stopped after landing a slice that no job has read")
            yield i

    monkeypatch.setattr(replay_module, "land", stops_in_third)
    with pytest.raises(InterruptedError):
        jobs.metric_alert_notify_job(spark, sf001, f"{workdir}/job", 400)
    monkeypatch.undo()
    found = jobs.metric_alert_notify_job(spark, sf001, f"{workdir}/job", 900)
    compare_with_sql(found, sf001, METRIC_ALERT_NOTIFY_JOB_SQL)
    written = spark.read.parquet(f"{workdir}/job/notifications").orderBy("rule_id", "host_ip", "timestamp", "partition", "offset")
    for _, events in itertools.groupby(written.collect(), lambda r: (r.rule_id, r.host_ip)):
        kinds = [r.event for r in events]
        assert kinds == [("firing", "resolved")[i % 2] for i in range(len(kinds))]
