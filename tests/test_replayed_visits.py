"""Visit deduplication over replayed topics: batch sizes, stops and late deliveries change nothing."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from flowlens.plans import jobs
from flowlens.streaming import replay as replay_module
from flowlens.streaming.replay import land
from flowlens.streaming.runner import JobFolders
from flowlens.streaming.visits import read_malformed

HOUR_US = 3600 * 1_000_000
START_US = 1_772_409_600 * 1_000_000


def messages(seed: int = 1) -> list[tuple]:
    """Made-up phone messages: (partition, offset, arrival, message time, value), a few malformed or empty."""
    rng = random.Random(seed)
    rows = []
    for offset in range(400):
        arrived = START_US + int(offset / 400 * 180 * HOUR_US)
        if offset % 50 == 49:
            arrived = rows[-1][2]  # two messages at the same time
        made = arrived - rng.choice([0, 10, 40 * HOUR_US, 150 * HOUR_US])
        value = rng.choice(["", None, '{"id": "cut off', '{"id":"x"},0] junk']) if rng.random() < 0.05 else (
            f'{{"id":"{rng.choice("aAbcdefgh")}","date":"20260302","pageId":{offset},"userId":"7","url":"u"}}')
        rows.append((offset % 3, offset, arrived, made, value))
    first = rows[0][2]
    rows += [(0, 900, first + 36 * HOUR_US, first, '{"id":"edge"}'), (0, 899, first, first, '{"id":"edge"}'), (0, 901, first + 1, first, '{"id":"edge"}')]
    return rows


def accepted(rows: list[tuple]) -> list[int]:
    last, kept = {}, []
    for partition, offset, arrived, _, value in sorted(rows, key=lambda r: (r[2], r[0], r[1])):
        if not value or not value.endswith("}"):
            continue
        visit = value.split('"')[3]
        if visit not in last or arrived >= last[visit] + 36 * HOUR_US:
            last[visit] = arrived
            kept.append(offset)
    return sorted(kept)


@pytest.fixture()
def folder(spark, workdir):
    rows = spark.createDataFrame(messages(), "partition int, offset bigint, a bigint, t bigint, v string").select(
        "partition", "offset", F.timestamp_micros("t").alias("timestamp"), F.timestamp_micros("a").alias("arrived_at"),
        F.col("v").cast("binary").alias("value"))
    rows.coalesce(1).write.parquet(f"{workdir}/tables/mobile_visit_log.parquet")
    return f"{workdir}/tables"


@pytest.mark.parametrize("batch_rows", [None, 25, 10_000])
def test_batch_size_changes_nothing(spark, folder, workdir, batch_rows):
    out = f"{workdir}/job"
    found = jobs.late_visit_dedup_stream_job(spark, folder, out, batch_rows)
    assert sorted(r.offset for r in found.collect()) == accepted(messages())
    malformed = {r.offset: r.value for r in read_malformed(spark, JobFolders(out)).collect()}
    assert malformed == {o: v for _, o, _, _, v in messages() if not v or not v.endswith("}")}


def test_a_stop_loses_and_repeats_nothing(spark, folder, workdir, monkeypatch):
    out = f"{workdir}/job"

    def stops_in_third(*args, **kwargs):
        for i in land(*args, **kwargs):
            if i == 2:
                raise InterruptedError("stopped after landing a slice that no job has read")
            yield i

    monkeypatch.setattr(replay_module, "land", stops_in_third)
    with pytest.raises(InterruptedError):
        jobs.late_visit_dedup_stream_job(spark, folder, out, 60)
    monkeypatch.undo()
    found = jobs.late_visit_dedup_stream_job(spark, folder, out, 80)
    assert sorted(r.offset for r in found.collect()) == accepted(messages())
    again = jobs.late_visit_dedup_stream_job(spark, folder, out, 80)
    assert again.count() == len(accepted(messages()))


def test_a_batch_done_twice_counts_once(spark, folder, workdir):
    out = f"{workdir}/job"
    jobs.late_visit_dedup_stream_job(spark, folder, out, 60)
    commits = spark._jvm.org.apache.hadoop.fs.Path(f"{out}/checkpoint/commits")
    files = commits.getFileSystem(spark._jsc.hadoopConfiguration())
    last = max(int(f.getPath().getName()) for f in files.listStatus(commits) if f.getPath().getName().isdigit())
    # as if the job had stopped after writing its last batch and before noting that it is done
    files.delete(spark._jvm.org.apache.hadoop.fs.Path(commits, str(last)), False)
    found = jobs.late_visit_dedup_stream_job(spark, folder, out, 60)
    assert sorted(r.offset for r in found.collect()) == accepted(messages())
