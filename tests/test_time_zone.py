"""Calendar results do not depend on the session time zone."""

from __future__ import annotations

from flowlens.plans import sensors, visits
from tests.frames import assert_same_rows


def test_days_are_utc_in_any_session_zone(spark, sf001):
    jobs = [sensors.sensor_quality_daily, visits.visit_dedup_daily_stats, visits.visit_reshape]
    before = [job(spark, sf001).toPandas() for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = [job(spark, sf001).toPandas() for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for b, a in zip(before, after):
        assert_same_rows(a, b)
