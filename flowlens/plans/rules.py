"""Alert-rule jobs: per-minute rule snapshots and threshold alerts on host metrics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.timecols import utc_day
from flowlens.operators.rules import (
    RefreshingSnapshot, days_in_force, minute_snapshots, rule_matches, rule_versions, threshold_alerts,
)
from flowlens.plans.metrics import field_rows, valid_metrics
from flowlens.sources.tables import read_table

TABLE = "rule_history"
# Poll window of the rule job: every whole minute of 2 to 8 March 2026 (UTC).
FIRST_POLL = dt.datetime(2026, 3, 2, 0, 0, tzinfo=dt.timezone.utc)
LAST_POLL = dt.datetime(2026, 3, 8, 23, 59, tzinfo=dt.timezone.utc)


def _epoch_us(t: dt.datetime) -> int:
    return int(t.timestamp()) * 1_000_000


def rule_refresh(spark: SparkSession, folder: str, first_poll: dt.datetime = FIRST_POLL,
                 last_poll: dt.datetime = LAST_POLL) -> DataFrame:
    """The rule snapshot each minute's poll sees, fields mapped by name.

    The rule table comes through the snapshot that streams reload every minute.
    """
    versions = rule_versions(RefreshingSnapshot(lambda: read_table(spark, folder, TABLE)).current())
    return minute_snapshots(versions, _epoch_us(first_poll), _epoch_us(last_poll))


RULE_REFRESH_SQL = """
WITH v AS (SELECT DISTINCT * FROM rule_history),
p AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-02 00:00:00+00', TIMESTAMPTZ '2026-03-08 23:59:00+00',
                                    INTERVAL 1 MINUTE)) AS poll_time),
s AS (SELECT p.poll_time, v.* FROM p JOIN v ON v.changed_at <= p.poll_time
      QUALIFY row_number() OVER (PARTITION BY p.poll_time, v.id ORDER BY v.changed_at DESC) = 1)
SELECT poll_time, id, name, type, measurement, expression, threshold, level, target_type, target_id, webhook
FROM s WHERE NOT deleted
"""


def metric_threshold_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for metric values above the threshold of a rule in force at the last whole-minute poll."""
    fields = field_rows(valid_metrics(spark, folder))
    versions = rule_versions(read_table(spark, folder, TABLE))
    return threshold_alerts(fields, versions)


METRIC_THRESHOLD_ALERTS_SQL = """
WITH m AS (SELECT partition, "offset", "timestamp", decode(value) AS txt FROM metric_log),
j AS (SELECT *, CASE WHEN json_valid(txt) THEN txt::JSON END AS j FROM m),
d AS (SELECT partition, "offset", "timestamp", j, j->>'$.name' AS name,
             CASE WHEN json_type(j, '$.tags') = 'OBJECT' AND json_type(j, '$.tags.host_ip') = 'VARCHAR'
                  THEN j->>'$.tags.host_ip' END AS host_ip,
             CASE WHEN json_type(j, '$.tags') = 'OBJECT' AND json_type(j, '$.tags.cluster') = 'VARCHAR'
                  THEN j->>'$.tags.cluster' END AS cluster
      FROM j WHERE json_type(j, '$.name') = 'VARCHAR' AND json_type(j, '$.timestamp') IN ('UBIGINT', 'BIGINT')),
fr AS (SELECT d.*, e.key AS field,
              CASE WHEN e.type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(e.value AS DOUBLE) END AS value
       FROM d, json_each(d.j, '$.field') AS e WHERE json_type(d.j, '$.field') = 'OBJECT'),
v AS (SELECT DISTINCT * FROM rule_history),
iv AS (SELECT *, lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at) AS valid_to FROM v)
SELECT fr.partition, fr."offset", iv.id AS rule_id, iv.level, fr.host_ip, fr.field, fr.value,
       TRY_CAST(trim(iv.threshold) AS DOUBLE) AS threshold
FROM fr JOIN iv ON iv.type = fr.name AND iv.measurement = fr.field
  AND ((iv.target_type = 'machine' AND iv.target_id = fr.host_ip)
       OR (iv.target_type = 'cluster' AND iv.target_id = fr.cluster))
  AND iv.changed_at <= date_trunc('minute', fr."timestamp")
  AND (iv.valid_to IS NULL OR date_trunc('minute', fr."timestamp") < iv.valid_to)
WHERE NOT iv.deleted AND fr.value > TRY_CAST(trim(iv.threshold) AS DOUBLE)
"""


METRIC_ALERT_NOTIFY_JOB_SQL = """
WITH m AS (SELECT partition, "offset", "timestamp", decode(value) AS txt FROM fleet_metric_log),
j AS (SELECT *, CASE WHEN json_valid(txt) THEN txt::JSON END AS j FROM m),
d AS (SELECT partition, "offset", "timestamp", j, j->>'$.name' AS name,
             CASE WHEN json_type(j, '$.tags') = 'OBJECT' AND json_type(j, '$.tags.host_ip') = 'VARCHAR'
                  THEN j->>'$.tags.host_ip' END AS host_ip,
             CASE WHEN json_type(j, '$.tags') = 'OBJECT' AND json_type(j, '$.tags.cluster') = 'VARCHAR'
                  THEN j->>'$.tags.cluster' END AS cluster
      FROM j WHERE json_type(j, '$.name') = 'VARCHAR' AND json_type(j, '$.timestamp') IN ('UBIGINT', 'BIGINT')),
fr AS (SELECT d.*, e.key AS field,
              CASE WHEN e.type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(e.value AS DOUBLE) END AS value
       FROM d, json_each(d.j, '$.field') AS e WHERE json_type(d.j, '$.field') = 'OBJECT'),
v AS (SELECT DISTINCT * FROM rule_history),
iv AS (SELECT *, lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at) AS valid_to FROM v),
m2 AS (SELECT fr.partition, fr."offset", fr."timestamp", iv.id AS rule_id, fr.host_ip, fr.value,
              TRY_CAST(trim(iv.threshold) AS DOUBLE) AS threshold, iv.level, iv.webhook
       FROM fr JOIN iv ON iv.type = fr.name AND iv.measurement = fr.field
         AND ((iv.target_type = 'machine' AND iv.target_id = fr.host_ip)
              OR (iv.target_type = 'cluster' AND iv.target_id = fr.cluster))
         AND iv.changed_at <= date_trunc('minute', fr."timestamp")
         AND (iv.valid_to IS NULL OR date_trunc('minute', fr."timestamp") < iv.valid_to)
       WHERE NOT iv.deleted AND fr.host_ip IS NOT NULL AND fr.value IS NOT NULL
         AND TRY_CAST(trim(iv.threshold) AS DOUBLE) IS NOT NULL)
SELECT partition, "offset", rule_id, host_ip, CASE WHEN value > threshold THEN 'firing' ELSE 'resolved' END AS event,
       value, threshold, level, webhook
FROM m2 QUALIFY (value > threshold) <> coalesce(lag(value > threshold) OVER (
    PARTITION BY rule_id, host_ip ORDER BY "timestamp", partition, "offset"), false)
"""


def metric_rule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per alert rule and UTC day in force: metric values it applied to and alerts it fired.

    Rules that apply to nothing show zero matches, which exposes rules whose
    type, measurement or target never occur in the metrics (a misspelt
    measurement, a retired host).  Days run from the rule's first version to
    the last message day when the rule is still live.
    """
    fields = field_rows(valid_metrics(spark, folder))
    history = read_table(spark, folder, TABLE)
    last_msg = fields.agg(F.max("timestamp").alias("__m"))
    versions = rule_versions(history).crossJoin(F.broadcast(last_msg)).withColumn(
        "valid_to", F.coalesce("valid_to", F.unix_micros("__m") + F.lit(1))
    ).drop("__m")
    matched = rule_matches(fields, versions).groupBy("rule_id", utc_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("matched"),
        F.count_if(F.col("value") > F.col("threshold")).alias("fired"),
    )
    days = days_in_force(versions.filter(F.col("valid_from") < F.col("valid_to")))
    joined = days.join(matched, ["rule_id", "day"], "full")
    return joined.select(
        "rule_id", "day",
        F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"),
        F.coalesce("fired", F.lit(0)).cast("bigint").alias("fired"),
    )


METRIC_RULE_COVERAGE_SQL = """
WITH m AS (SELECT partition, "offset", "timestamp", decode(value) AS txt FROM metric_log),
j AS (SELECT *, CASE WHEN json_valid(txt) THEN txt::JSON END AS j FROM m),
d AS (SELECT partition, "offset", "timestamp", j, j->>'$.name' AS name,
             CASE WHEN json_type(j, '$.tags') = 'OBJECT' AND json_type(j, '$.tags.host_ip') = 'VARCHAR'
                  THEN j->>'$.tags.host_ip' END AS host_ip,
             CASE WHEN json_type(j, '$.tags') = 'OBJECT' AND json_type(j, '$.tags.cluster') = 'VARCHAR'
                  THEN j->>'$.tags.cluster' END AS cluster
      FROM j WHERE json_type(j, '$.name') = 'VARCHAR' AND json_type(j, '$.timestamp') IN ('UBIGINT', 'BIGINT')),
fr AS (SELECT d.*, e.key AS field,
              CASE WHEN e.type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(e.value AS DOUBLE) END AS value
       FROM d, json_each(d.j, '$.field') AS e WHERE json_type(d.j, '$.field') = 'OBJECT'),
lastm AS (SELECT max("timestamp") AS mx FROM fr),
v AS (SELECT DISTINCT * FROM rule_history),
iv AS (SELECT *, coalesce(lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at),
                          (SELECT mx FROM lastm) + INTERVAL 1 MICROSECOND) AS valid_to FROM v),
hits AS (SELECT iv.id AS rule_id, CAST(fr."timestamp" AS DATE) AS day, count(*) AS matched,
                count(*) FILTER (WHERE fr.value > TRY_CAST(trim(iv.threshold) AS DOUBLE)) AS fired
         FROM fr JOIN iv ON iv.type = fr.name AND iv.measurement = fr.field
           AND ((iv.target_type = 'machine' AND iv.target_id = fr.host_ip)
                OR (iv.target_type = 'cluster' AND iv.target_id = fr.cluster))
           AND iv.changed_at <= date_trunc('minute', fr."timestamp") AND date_trunc('minute', fr."timestamp") < iv.valid_to
         WHERE NOT iv.deleted AND fr.value IS NOT NULL GROUP BY 1, 2),
days AS (SELECT DISTINCT id AS rule_id,
                CAST(unnest(generate_series(CAST(changed_at AS DATE), CAST(valid_to - INTERVAL 1 MICROSECOND AS DATE),
                                            INTERVAL 1 DAY)) AS DATE) AS day
         FROM iv WHERE NOT deleted AND changed_at < valid_to)
SELECT coalesce(days.rule_id, hits.rule_id) AS rule_id, coalesce(days.day, hits.day) AS day,
       coalesce(matched, 0) AS matched, coalesce(fired, 0) AS fired
FROM days FULL JOIN hits ON days.rule_id = hits.rule_id AND days.day = hits.day
"""
