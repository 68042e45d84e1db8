"""Cases in which rows could get lost, malformed text pass or a job hang."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from flowlens.functions.json_records import parse
from flowlens.operators.lookup import async_lookup
from flowlens.plans.metrics import metric_latest_per_host
from flowlens.sinks.keyed_table import KeyedTable
from flowlens.sources.tables import stream_table


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_a_folder_table_streams_all_its_rows(spark, workdir, scheme):
    spark.range(50).repartition(3).write.parquet(f"{workdir}/numbers.parquet")
    stream = stream_table(spark, scheme + workdir, "numbers")
    query = stream.writeStream.format("parquet").option("checkpointLocation", f"{workdir}/state").trigger(availableNow=True)
    query.start(f"{workdir}/out").awaitTermination()
    assert spark.read.parquet(f"{workdir}/out").count() == 50


def test_a_missing_table_is_an_error(spark, workdir):
    with pytest.raises(FileNotFoundError):
        stream_table(spark, workdir, "nothing", "id long")


def test_batches_after_compaction_lose_no_key(spark, workdir):
    table = KeyedTable(spark, f"{workdir}/table", ["k"])

    def rows(*pairs):
        return spark.createDataFrame(pairs, "k long, v long")

    table.upsert(rows((1, 1), (2, 1)), 0)
    table.upsert(rows((2, 2)), 1)
    table.compact(1)
    table.upsert(rows((2, 2)), 1)  # the last batch again, after a restart
    table.upsert(rows((3, 3)), 2)
    assert sorted((r.k, r.v) for r in table.read().collect()) == [(1, 1), (2, 2), (3, 3)]


def test_only_whole_json_texts_parse(spark):
    # made-up malformed messages
    texts = ['{"id":"a"}', ' {"id":"a"} ', '{"id":"a"} trailing', '{"id":"a"}{"id":"b"}', '{"id":"a"},{"id":"b"}', '1],[2',
             '{"id":"a"},0] junk', '{"id":"a"},0', "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse(F.col("t")).isNotNull().alias("ok"))
    assert [r.ok for r in rows.collect()] == [True, True] + [False] * 8


def test_the_status_board_keeps_newer_values_and_other_hosts(spark, workdir):
    def run(*messages):
        # made-up metric messages: (offset, host, event time in ms, value)
        rows = [(0, o, f'{{"name":"mem","timestamp":{t},"field":{{"used":{v}}},"tags":{{"host_ip":"{h}"}}}}') for o, h, t, v in messages]
        topic = spark.createDataFrame(rows, "partition int, offset bigint, v string")
        topic = topic.select("partition", "offset", F.timestamp_seconds("offset").alias("timestamp"), F.col("v").cast("binary").alias("value"))
        topic.write.mode("overwrite").parquet(f"{workdir}/tables/metric_log.parquet")
        board = metric_latest_per_host(spark, f"{workdir}/tables", f"{workdir}/board")
        return sorted((r.host_ip, r.value) for r in board.collect())

    assert run((1, "a", 5000, 1.0), (2, "b", 5000, 2.0)) == [("a", 1.0), ("b", 2.0)]
    assert run((3, "a", 4000, 3.0)) == [("a", 1.0), ("b", 2.0)]
    assert run((4, "a", 5000, 4.0), (5, "c", 1, 5.0)) == [("a", 4.0), ("b", 2.0), ("c", 5.0)]


def test_a_hung_lookup_fails_soon(spark):
    started = time.monotonic()
    with pytest.raises(Exception, match="lookup exceeded"):
        async_lookup(spark.range(1), "id", lambda n: time.sleep(25), timeout_s=0.5).collect()
    assert time.monotonic() - started < 15
