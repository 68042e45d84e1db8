"""Jobs that write their results: what is in the folder afterwards."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from flowlens.plans import poems, seeds, visits
from flowlens.sinks.text_lines import LineFileWriter, read_lines


def _visit_log(spark, folder: str) -> None:
    """Three made-up messages, the second of which isn't JSON."""
    at = dt.datetime(2026, 3, 4, tzinfo=dt.timezone.utc)
    values = [b'{"id":"a","url":"u"}', b"not json", b'{"id":"b"}']
    rows = [(0, n, at, bytearray(v)) for n, v in enumerate(values)]
    spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, value binary").write.parquet(
        f"{folder}/visit_log.parquet"
    )


def test_malformed_visits_go_to_the_quarantine_table(spark, workdir):
    _visit_log(spark, workdir)
    visits.visit_quarantine(spark, workdir, f"{workdir}/quarantine")
    assert [(r.offset, r.value) for r in spark.read.parquet(f"{workdir}/quarantine").collect()] == [(1, "not json")]


@pytest.mark.parametrize("columns", [["offset"], ["id"], ["offset", "url"]])
def test_strict_decoding_fails_whichever_columns_are_used(spark, workdir, columns):
    _visit_log(spark, workdir)
    with pytest.raises(Exception, match="malformed visit message at partition 0 offset 1"):
        visits.visit_decode(spark, workdir, mode="FAILFAST").select(*columns).collect()


def test_token_pairs_are_written_as_lines(spark, workdir):
    spark.createDataFrame([(1, "t", ["Red fox, red hen!", None])], "poem_id int, title string, lines array<string>").write.parquet(
        f"{workdir}/poems.parquet"
    )
    poems.poem_tokenizer_job(spark, workdir, "_x", f"{workdir}/pairs")
    lines = [r.line for r in read_lines(spark, f"{workdir}/pairs").collect()]
    assert sorted(lines) == ["(fox_x,1)", "(hen_x,1)", "(red_x,1)", "(red_x,1)"]


def test_only_finished_seeds_are_written(spark, workdir):
    spark.createDataFrame([(1, 1), (0, 0), (None, 3)], "a int, b int").write.parquet(f"{workdir}/seed_pairs.parquet")
    assert seeds.seed_recurrence_job(spark, workdir, out_folder=f"{workdir}/finished").count() == 3
    assert [tuple(r) for r in spark.read.parquet(f"{workdir}/finished").collect()] == [(1, 1, True, 89, 144, 10)]


def test_a_repeated_key_takes_its_last_value(spark, workdir):
    at = dt.datetime(2026, 3, 4, tzinfo=dt.timezone.utc)
    rows = [(0, 0, at, bytearray(b'{"id":"a","id":"b"}'))]  # made up for this test
    spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, value binary").write.parquet(
        f"{workdir}/visit_log.parquet"
    )
    assert [(r.id, r.corrupt) for r in visits.visit_decode(spark, workdir).collect()] == [("b", None)]


def test_custom_writers_take_a_uri_and_leave_no_partial_files(workdir):
    writer = LineFileWriter(f"file://{workdir}/lines")
    writer.open(3, 1)
    writer.process({"line": "é"})
    writer.close(None)
    writer.open(4, 1)
    writer.process({"line": "lost"})
    writer.close(RuntimeError("task failed"))
    assert [p.name for p in Path(workdir, "lines").iterdir()] == ["part-00000001-00003.txt"]
    assert Path(workdir, "lines", "part-00000001-00003.txt").read_text(encoding="utf-8") == "é\n"
