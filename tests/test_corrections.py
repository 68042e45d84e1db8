"""Corrections of published averages, and rules polled by the minute, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from flowlens.operators.rules import rule_versions, threshold_alerts
from flowlens.plans import sensors
from flowlens.sinks.keyed_table import KeyedTable
from tests.frames import assert_same_rows


def _at(seconds: float) -> dt.datetime:
    return dt.datetime(2026, 3, 4, 12, 0, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)


def test_late_readings_correct_their_window(spark, workdir):
    rows = [
        ("a", 500, 32.0, _at(1)),    # 0 degrees, in time
        ("a", 9000, 50.0, _at(2)),   # moves the watermark to 4000
        ("a", 700, 50.0, _at(3)),    # 10 degrees, late for the window that ends at 1000
        ("b", 2500, None, _at(4)),   # late, and the only reading of its window
    ]
    spark.createDataFrame(rows, "id string, timestamp long, temperature double, arrived_at timestamp").write.parquet(
        f"{workdir}/sensor_readings.parquet"
    )
    got = sensors.sensor_backfill_job(spark, workdir, f"{workdir}/averages").orderBy("id").collect()
    assert [tuple(r) for r in got] == [("a", 1000, 1, 1, 0.0, 5.0), ("b", 3000, 0, 1, None, None)]
    table = KeyedTable(spark, f"{workdir}/averages", ["id", "timestamp"])
    assert sorted(map(tuple, table.read().collect())) == [("a", 1000, 5.0), ("a", 10000, 10.0), ("b", 3000, None)]


def test_corrected_averages_equal_the_means_of_all_readings(spark, sf001, workdir):
    sensors.sensor_backfill_job(spark, sf001, f"{workdir}/averages")
    repaired = KeyedTable(spark, f"{workdir}/averages", ["id", "timestamp"]).read()
    assert_same_rows(repaired.toPandas(), sensors.sensor_window_means(spark, sf001).drop("readings").toPandas())


def test_a_rule_change_counts_from_the_next_whole_minute(spark):
    rule = "id string, changed_at timestamp, deleted boolean, type string, measurement string, threshold string, " \
           "level string, target_type string, target_id string"
    versions = rule_versions(spark.createDataFrame([
        ("r", _at(0), False, "cpu", "used", " 50 ", "warn", "machine", "h"),
        ("r", _at(90), False, "cpu", "used", "10", "warn", "machine", "h"),
    ], rule))
    fields = spark.createDataFrame(
        [(0, n, _at(s), "cpu", "used", 20.0, "h", None) for n, s in enumerate([30, 89, 100, 119, 120, 200])],
        "partition int, offset long, timestamp timestamp, name string, field string, value double, host_ip string, cluster string",
    )
    assert sorted(r.offset for r in threshold_alerts(fields, versions).collect()) == [4, 5]
