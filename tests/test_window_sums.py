"""Sensor averages as a restartable stream: both watermark rules, any batch size, stops in between."""

from __future__ import annotations

import collections
import random

import pytest
from pyspark.sql import functions as F

from flowlens.operators.lateness import Clock, flag_late_rows, flag_late_windows
from flowlens.plans import jobs
from flowlens.streaming import replay as replay_module
from flowlens.streaming.replay import land
from flowlens.streaming.runner import JobFolders
from flowlens.streaming.window_sums import late_corrections, read_sums

START_S = 1_772_582_400


def readings() -> list[tuple]:
    """Made-up readings: (id, event time in ms, Fahrenheit, arrival in µs), a good part of them late or from 1970."""
    rng = random.Random(5)
    rows, at = [], START_S * 1_000_000
    for i in range(700):
        at += rng.choice([0, 1, 400_000, 900_000, 3_000_000, 30_000_000 if i % 90 == 0 else 7])
        event = at // 1000 - rng.choice([0, 0, 0, 100, 4000, 7000, 20_000])
        rows.append((rng.choice("ab "), 1500 if i % 150 == 9 else event, rng.choice([None, 50.0, 68.0, 32.0]), at))
    return rows + rows[100:110]


def averages(rows: list[tuple], interval_us: int | None) -> dict[tuple, float | None]:
    rows = sorted(rows, key=lambda r: r[3])
    group = (lambda r: r[3] // interval_us) if interval_us else (lambda r: r[3])
    groups = sorted({group(r) for r in rows})
    newest = {g: max(r[1] for r in rows if group(r) == g) for g in groups}
    marks, lag = {}, 2 if interval_us else 1
    for i, g in enumerate(groups):
        seen = [newest[x] for x in groups[: max(0, i + 1 - lag)]]
        marks[g] = max(0, max(seen) - 5000) if seen and interval_us else max(seen) - 5000 if seen else 0 if interval_us else None
    windows = collections.defaultdict(list)
    for r in rows:
        end = r[1] // 1000 * 1000 + 1000
        if marks[group(r)] is None or end > marks[group(r)]:
            windows[r[0], end].append(r[2])
    celsius = {k: [(t - 32) * 5 / 9 for t in v if t is not None] for k, v in windows.items()}
    return {k: sum(v) / len(v) if v else None for k, v in celsius.items()}


def found(df) -> dict[tuple, float | None]:
    rows = df.collect()
    assert len({(r.id, r.timestamp) for r in rows}) == len(rows)
    return {(r.id, r.timestamp): r.temperature for r in rows}


@pytest.fixture()
def folder(spark, workdir):
    rows = spark.createDataFrame(readings(), "id string, timestamp bigint, temperature double, a bigint")
    rows.select("id", "timestamp", "temperature", F.timestamp_micros("a").alias("arrived_at")).write.parquet(
        f"{workdir}/tables/sensor_readings.parquet")
    return f"{workdir}/tables"


@pytest.mark.parametrize("batch_rows", [None, 90, 10_000])
def test_averages_after_each_arrival(spark, folder, batch_rows):
    got = found(jobs.sensor_average_stream_job(spark, folder, batch_rows=batch_rows))
    assert got == pytest.approx(averages(readings(), None))


@pytest.mark.parametrize("interval_s, batch_rows", [(1, 200), (1, 10_000), (60, 100), (3600, None)])
def test_averages_by_interval(spark, folder, interval_s, batch_rows):
    got = found(jobs.sensor_interval_average_stream_job(spark, folder, interval_s, batch_rows=batch_rows))
    assert got == pytest.approx(averages(readings(), interval_s * 1_000_000))


def test_a_stop_changes_nothing(spark, folder, workdir, monkeypatch):
    def stops_in_second(*args, **kwargs):
        for i in land(*args, **kwargs):
            if i == 1:
                raise InterruptedError("stopped after landing a slice that no job has read")
            yield i

    monkeypatch.setattr(replay_module, "land", stops_in_second)
    with pytest.raises(InterruptedError):
        jobs.sensor_interval_average_stream_job(spark, folder, 1, f"{workdir}/job", 250)
    monkeypatch.undo()
    got = found(jobs.sensor_interval_average_stream_job(spark, folder, 1, f"{workdir}/job", 300))
    assert got == pytest.approx(averages(readings(), 1_000_000))


def test_corrections_come_from_the_sums(spark, folder, workdir):
    published = found(jobs.sensor_average_stream_job(spark, folder, f"{workdir}/job", 200))
    every = collections.defaultdict(list)
    for r in readings():
        every[r[0], r[1] // 1000 * 1000 + 1000].append(r)
    rows = late_corrections(read_sums(spark, JobFolders(f"{workdir}/job"))).collect()
    assert rows
    for r in rows:
        of_window = every[r.id, r.timestamp]
        known = [(x[2] - 32) * 5 / 9 for x in of_window if x[2] is not None]
        assert r.kept + r.late == len(of_window) and r.late > 0
        assert r.corrected == pytest.approx(sum(known) / len(known) if known else None)
        assert r.published == pytest.approx(published.get((r.id, r.timestamp)))


@pytest.mark.parametrize("size_ms, delay_ms", [(1000, 5000), (1000, 700), (4000, 0)])
@pytest.mark.parametrize("latest", [None, START_S * 1000 + 60_000])
def test_closing_times_judge_as_the_watermark_does(spark, folder, size_ms, delay_ms, latest):
    rows = spark.read.parquet(f"{folder}/sensor_readings.parquet")
    by_row, by_window = (flag(rows, size_ms=size_ms, delay_ms=delay_ms, clock=Clock(latest)).select(*rows.columns, "window_end", "late")
                         for flag in (flag_late_rows, flag_late_windows))
    assert by_row.where("late").count() > 0
    assert by_row.exceptAll(by_window).count() == by_window.exceptAll(by_row).count() == 0
