"""Host-metric jobs: decode, flatten, encode, quarantine, windows, status board, gaps.

Input: ``metric_log(partition, offset, timestamp, value binary)`` holding
``{"name", "timestamp" (epoch ms), "field": {name: number}, "tags":
{"cluster", "host_ip", ...}}``.  "Event time" is the JSON ``timestamp``;
"message time" is the topic's ``timestamp`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.json_records import decode_once, encode_metric, metric_from_variant
from flowlens.operators.clustering import cluster_hosts, host_profiles
from flowlens.functions.timecols import MS_PER_HOUR, MS_PER_MINUTE, US_PER_SECOND, window_start
from flowlens.operators.ordered import previous_in_order, with_bucket
from flowlens.session import fresh_folder, materialize
from flowlens.sinks.keyed_table import KeyedTable
from flowlens.sinks.written import written
from flowlens.sources.topics import message_text, read_topic_dump, spread

TOPIC = "metric_log"
SILENCE_US = 10 * 60 * US_PER_SECOND  # a host silent this long is reported


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """The topic, spread over the cluster for decoding."""
    return spread(read_topic_dump(spark, folder, TOPIC))


def _metric_record(v):
    """The decoded metric with its event time renamed ``event_ms`` (``timestamp``
    is the message time)."""
    m = metric_from_variant(v)
    return F.struct(m["valid"].alias("valid"), m["name"].alias("name"), m["timestamp"].alias("event_ms"),
                    m["field"].alias("field"), m["tags"].alias("tags"))


def decode_messages(df: DataFrame) -> DataFrame:
    """Add ``text``, ``valid`` and the decoded ``name, event_ms, field, tags``."""
    with_text = df.withColumn("text", message_text("value"))
    return decode_once(with_text, "text", _metric_record, [*df.columns, "text"])


def valid_metrics(spark: SparkSession, folder: str) -> DataFrame:
    d = decode_messages(messages(spark, folder)).filter("valid")
    return d.select("partition", "offset", "timestamp", "name", "event_ms", "field", "tags")


def field_rows(metrics: DataFrame) -> DataFrame:
    """One row per field entry with event time, host and cluster."""
    exploded = metrics.select(
        "partition", "offset", "timestamp", "name", "event_ms",
        F.col("tags")["host_ip"].alias("host_ip"), F.col("tags")["cluster"].alias("cluster"),
        F.explode("field").alias("field", "value"),
    )
    return exploded.withColumn("event_time", F.timestamp_millis("event_ms"))


def metric_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Metric events flattened to one row per field value."""
    rows = field_rows(valid_metrics(spark, folder))
    return rows.select("partition", "offset", "name", "event_time", "host_ip", "cluster", "field", "value")


_METRIC_DECODE_CTE = """
WITH m AS (SELECT partition, "offset", "timestamp", decode(value) AS txt FROM metric_log),
j AS (SELECT *, CASE WHEN json_valid(txt) THEN txt::JSON END AS j FROM m),
d AS (SELECT partition, "offset", "timestamp", txt, j,
             coalesce(json_type(j, '$.name') = 'VARCHAR'
                      AND json_type(j, '$.timestamp') IN ('UBIGINT', 'BIGINT'), false) AS valid,
             j->>'$.name' AS name, TRY_CAST(j->>'$.timestamp' AS BIGINT) AS event_ms,
             CASE WHEN json_type(j, '$.tags') = 'OBJECT' AND json_type(j, '$.tags.host_ip') = 'VARCHAR'
                  THEN j->>'$.tags.host_ip' END AS host_ip,
             CASE WHEN json_type(j, '$.tags') = 'OBJECT' AND json_type(j, '$.tags.cluster') = 'VARCHAR'
                  THEN j->>'$.tags.cluster' END AS cluster
      FROM j),
fr AS (SELECT d.partition, d."offset", d."timestamp", d.name, d.event_ms, d.host_ip, d.cluster,
              e.key AS field,
              CASE WHEN e.type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(e.value AS DOUBLE) END AS value
       FROM d, json_each(d.j, '$.field') AS e
       WHERE d.valid AND json_type(d.j, '$.field') = 'OBJECT')
"""

METRIC_FIELDS_SQL = _METRIC_DECODE_CTE + """
SELECT partition, "offset", name, make_timestamp(event_ms * 1000) AS event_time, host_ip, cluster, field, value
FROM fr
"""


def metric_encode_json(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded metric events re-encoded as JSON with the maps as plain objects."""
    m = valid_metrics(spark, folder)
    json = encode_metric(F.col("name"), F.col("event_ms"), F.col("field"), F.col("tags"))
    return m.select("partition", "offset", json.alias("json"))


def metric_quarantine(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Write messages that cannot be decoded to a quarantine table, with position, time and raw text."""
    d = decode_messages(messages(spark, folder)).filter(~F.col("valid"))
    rows = d.select("partition", "offset", "timestamp", F.col("text").alias("value"))
    return written(rows, "metric-quarantine", out_folder)


METRIC_QUARANTINE_SQL = _METRIC_DECODE_CTE + """
SELECT partition, "offset", "timestamp", txt AS value FROM d WHERE NOT valid
"""


def host_values(spark: SparkSession, folder: str) -> DataFrame:
    """Field entries with a number and a host: the input of the per-host reports."""
    rows = field_rows(valid_metrics(spark, folder))
    return rows.filter(F.col("value").isNotNull() & F.col("host_ip").isNotNull())


def metric_minute_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean per host, metric and field in one-minute event-time windows."""
    rows = host_values(spark, folder)
    start = window_start("event_ms", MS_PER_MINUTE)
    grouped = rows.groupBy("host_ip", "name", "field", start.alias("__start")).agg(
        F.count(F.lit(1)).alias("values"), F.avg("value").alias("mean")
    )
    return grouped.select("host_ip", "name", "field", F.timestamp_millis("__start").alias("window_start"),
                          "values", "mean")


METRIC_MINUTE_MEANS_SQL = _METRIC_DECODE_CTE + """
SELECT host_ip, name, field, make_timestamp(event_ms // 60000 * 60000 * 1000) AS window_start,
       count(*) AS "values", avg(value) AS mean
FROM fr WHERE value IS NOT NULL AND host_ip IS NOT NULL GROUP BY 1, 2, 3, 4
"""


STATUS_ORDER = ["event_time", "timestamp", "partition", "offset"]  # which of two values of a host's field is newer


def latest_per_key(rows: DataFrame) -> DataFrame:
    """Per (host, metric, field) the entry with the greatest event time, with its message time and position.

    Ties go to the later message by (message time, partition, offset).
    ``max_by`` is an aggregate, so a chatty host is combined per task first.
    """
    order = F.struct("event_ms", "timestamp", "partition", "offset")
    latest = rows.groupBy("host_ip", "name", "field").agg(
        F.max_by(F.struct("event_time", "value", *STATUS_ORDER[1:]), order).alias("__l")
    )
    return latest.select("host_ip", "name", "field", "__l.*")


def metric_latest_per_host(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """The latest value of every host metric field, kept in a keyed table (the status board's content).

    Every run adds to the table in ``out_folder``; an older event never
    replaces a newer one, whichever run brings it.
    """
    table = KeyedTable(spark, out_folder or fresh_folder(spark, "host-status"), ["host_ip", "name", "field"], STATUS_ORDER)
    table.upsert(latest_per_key(host_values(spark, folder)), table.next_batch())
    return table.read().select("host_ip", "name", "field", "event_time", "value")


METRIC_LATEST_PER_HOST_SQL = _METRIC_DECODE_CTE + """
SELECT host_ip, name, field, make_timestamp(event_ms * 1000) AS event_time, value
FROM fr WHERE value IS NOT NULL AND host_ip IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY host_ip, name, field
                           ORDER BY event_ms DESC, "timestamp" DESC, partition DESC, "offset" DESC) = 1
"""


def metric_silent_hosts(spark: SparkSession, folder: str, silence_us: int = SILENCE_US) -> DataFrame:
    """Gaps of at least ten minutes between consecutive messages of a host."""
    m = valid_metrics(spark, folder).select(
        F.col("tags")["host_ip"].alias("host_ip"), "timestamp", "partition", "offset"
    ).filter(F.col("host_ip").isNotNull())
    m = materialize(m.withColumn("__t", F.unix_micros("timestamp")))
    m = with_bucket(m, "__t", 3600 * US_PER_SECOND)
    m = previous_in_order(m, ["host_ip"], ["__t", "partition", "offset"], ["__t"], out="__prev")
    gaps = m.filter(F.col("__t") - F.col("__prev.__t") >= F.lit(silence_us))
    return gaps.select(
        "host_ip", F.timestamp_micros("__prev.__t").alias("gap_start"), F.col("timestamp").alias("gap_end")
    )


METRIC_SILENT_HOSTS_SQL = _METRIC_DECODE_CTE + """
, h AS (SELECT host_ip, "timestamp",
               lag("timestamp") OVER (PARTITION BY host_ip ORDER BY "timestamp", partition, "offset") AS prev
        FROM d WHERE valid AND host_ip IS NOT NULL)
SELECT host_ip, prev AS gap_start, "timestamp" AS gap_end FROM h
WHERE "timestamp" - prev >= INTERVAL 10 MINUTE
"""


def metric_hourly_p95_approx(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 95th percentile of ``used_percent`` per host and event-time hour."""
    rows = host_values(spark, folder).filter(F.col("field") == "used_percent")
    hour = window_start("event_ms", MS_PER_HOUR)
    grouped = rows.groupBy("host_ip", hour.alias("__h")).agg(
        F.count(F.lit(1)).alias("values"), F.percentile_approx("value", 0.95, accuracy).alias("p95")
    )
    return grouped.select("host_ip", F.timestamp_millis("__h").alias("hour_start"), "values", "p95")


def metric_host_clusters(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Hosts grouped into ``k`` clusters of similar CPU, memory and disk usage."""
    clustered = cluster_hosts(host_profiles(host_values(spark, folder)), k)
    return clustered.select("host_ip", F.col("cluster").cast("int").alias("cluster"),
                            *[c for c in clustered.columns if c.endswith(("_mean", "_sd"))], "samples")
