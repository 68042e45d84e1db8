"""Sensor jobs: Celsius conversion, window means, lateness, sessions, statistics.

Input: ``sensor_readings(id string, timestamp bigint epoch ms, temperature
double Fahrenheit, arrived_at timestamp)``.  Ids are compared as exact text.
Every job is a declarative plan over that table; the only shuffles are the
aggregations' (partial aggregation first) and the time-bucketed exchanges of
the order-dependent jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.temperature import to_celsius
from flowlens.functions.timecols import MS_PER_HOUR, MS_PER_MINUTE, utc_day_of_ms, window_start
from flowlens.operators.lateness import flag_late_rows, flag_late_windows
from flowlens.operators.ordered import previous_in_order, with_bucket
from flowlens.operators.sessions import assign_sessions
from flowlens.operators.windows import sliding_mean, tumbling_mean, tumbling_stats
from flowlens.session import fresh_folder, stored
from flowlens.sinks.keyed_table import KeyedTable
from flowlens.sources.tables import read_table

TABLE = "sensor_readings"
WINDOW_MS = 1000          # tumbling window of the sensor-average job
WATERMARK_DELAY_MS = 5000  # tolerated disorder before a window closes
SESSION_GAP_MS = 30_000
MINUTES_PER_BUCKET = 7 * 24 * 60  # a sensor's minutes are put in order week by week
TREND_ORIGIN_MS = 1772582400000  # 2026-03-04 00:00 UTC, origin of the trend's hour axis


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def celsius_readings(df: DataFrame) -> DataFrame:
    """Replace the Fahrenheit temperature by Celsius; keep id and both times."""
    return df.select("id", "timestamp", to_celsius("temperature").alias("temperature"), "arrived_at")


def sensor_celsius(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading converted to Celsius."""
    return celsius_readings(readings(spark, folder))


SENSOR_CELSIUS_SQL = """
SELECT id, "timestamp", (temperature - 32) * (5.0::DOUBLE / 9.0::DOUBLE) AS temperature, arrived_at
FROM sensor_readings
"""


def sensor_window_means(spark: SparkSession, folder: str, size_ms: int = WINDOW_MS) -> DataFrame:
    """Mean Celsius and row count per sensor and tumbling window, every row counted."""
    df = readings(spark, folder)
    return tumbling_mean(df, "id", "timestamp", to_celsius("temperature"), size_ms)


SENSOR_WINDOW_MEANS_SQL = """
SELECT id, "timestamp" // 1000 * 1000 + 1000 AS "timestamp",
       avg((temperature - 32) * (5.0::DOUBLE / 9.0::DOUBLE)) AS temperature,
       count(*) AS readings
FROM sensor_readings GROUP BY 1, 2
"""


def _kept_and_late(spark: SparkSession, folder: str) -> DataFrame:
    return flag_late_windows(readings(spark, folder), "timestamp", "arrived_at", WINDOW_MS, WATERMARK_DELAY_MS)


def window_averages_after_lateness(flagged: DataFrame) -> DataFrame:
    kept = flagged.filter(~F.col("late"))
    return kept.groupBy("id", F.col("window_end").alias("timestamp")).agg(
        F.avg(to_celsius("temperature")).alias("temperature")
    )


def sensor_window_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, mean Celsius per 1 s window after dropping watermark-late rows.

    This is the complete result of the streaming sensor-average job
    (:func:`flowlens.streaming.sensors.start_sensor_window_stream`) under a
    watermark that advances after every row: a row is dropped when its window
    ended at least 5 s before the latest event time that arrived earlier.
    """
    return window_averages_after_lateness(_kept_and_late(spark, folder))


_LATENESS_CTE = """
WITH r AS (SELECT *, epoch_us(arrived_at) AS a_us,
                  "timestamp" // 1000 * 1000 + 1000 AS w_end FROM sensor_readings),
m AS (SELECT a_us, max("timestamp") AS mx FROM r GROUP BY a_us),
p AS (SELECT a_us, max(mx) OVER (ORDER BY a_us ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
      FROM m),
f AS (SELECT r.*, p.seen - 5000 AS watermark,
             coalesce(r.w_end <= p.seen - 5000, false) AS late
      FROM r JOIN p USING (a_us))
"""

SENSOR_WINDOW_AVERAGES_SQL = _LATENESS_CTE + """
SELECT id, w_end AS "timestamp", avg((temperature - 32) * (5.0::DOUBLE / 9.0::DOUBLE)) AS temperature
FROM f WHERE NOT late GROUP BY 1, 2
"""


def sensor_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The readings the watermarked 1 s average drops, with the watermark each missed."""
    flagged = flag_late_rows(readings(spark, folder), "timestamp", "arrived_at", WINDOW_MS, WATERMARK_DELAY_MS)
    return flagged.filter("late").select(
        "id", "timestamp", "temperature", "arrived_at", "window_end", "watermark"
    )


SENSOR_LATE_ROWS_SQL = _LATENESS_CTE + """
SELECT id, "timestamp", temperature, arrived_at, w_end AS window_end, watermark FROM f WHERE late
"""


def sensor_backfill_job(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Correct the published 1 s averages in every window that lost late readings; returns the corrections.

    The published table (:func:`sensor_window_averages`) and its corrections
    are kept in a keyed table, in ``out_folder`` or a fresh folder.  A
    correction replaces the published row of its sensor and window or adds a
    missing one, all other rows stay, and applying it again changes nothing.
    """
    celsius = to_celsius("temperature")
    windows = stored(
        _kept_and_late(spark, folder).groupBy("id", F.col("window_end").alias("timestamp")).agg(
            F.count_if(~F.col("late")).alias("kept"),
            F.count_if("late").alias("late"),
            F.avg(F.when(~F.col("late"), celsius)).alias("published"),
            F.avg(celsius).alias("corrected"),
        ),
        "sensor-windows",
    )
    corrections = windows.filter("late > 0")
    table = KeyedTable(spark, out_folder or fresh_folder(spark, "sensor-averages"), ["id", "timestamp"])
    table.initialize(windows.filter("kept > 0").select("id", "timestamp", F.col("published").alias("temperature")))
    table.upsert(corrections.select("id", "timestamp", F.col("corrected").alias("temperature")), 0)
    return corrections


SENSOR_BACKFILL_JOB_SQL = _LATENESS_CTE + """
SELECT id, w_end AS "timestamp", count(*) FILTER (WHERE NOT late) AS kept, count(*) FILTER (WHERE late) AS late,
       avg((temperature - 32) * (5.0::DOUBLE / 9.0::DOUBLE)) FILTER (WHERE NOT late) AS published,
       avg((temperature - 32) * (5.0::DOUBLE / 9.0::DOUBLE)) AS corrected
FROM f GROUP BY 1, 2 HAVING count(*) FILTER (WHERE late) > 0
"""


def sensor_closed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Windows an append-mode stream has emitted once the table is read.

    A window is final once its end is at or before the watermark, here the
    greatest event time in the table minus the delay; later windows are
    still open and give no row.
    """
    averages = sensor_window_averages(spark, folder)
    horizon = readings(spark, folder).agg(
        (F.max("timestamp") - F.lit(WATERMARK_DELAY_MS)).alias("__closed_until")
    )
    # One-row aggregate: a broadcast of a single row is bounded by construction.
    return (averages.crossJoin(F.broadcast(horizon))
                    .filter(F.col("timestamp") <= F.col("__closed_until"))
                    .drop("__closed_until"))


SENSOR_CLOSED_WINDOWS_SQL = _LATENESS_CTE + """
SELECT id, w_end AS "timestamp", avg((temperature - 32) * (5.0::DOUBLE / 9.0::DOUBLE)) AS temperature
FROM f WHERE NOT late AND w_end <= (SELECT max("timestamp") FROM sensor_readings) - 5000
GROUP BY 1, 2
"""


def sensor_reading_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct (id, timestamp, temperature) with earliest arrival and copies.

    Null temperatures group together (SQL grouping treats nulls as equal).
    """
    return readings(spark, folder).groupBy("id", "timestamp", "temperature").agg(
        F.min("arrived_at").alias("arrived_at"), F.count(F.lit(1)).alias("copies")
    )


SENSOR_READING_DEDUP_SQL = """
SELECT id, "timestamp", temperature, min(arrived_at) AS arrived_at, count(*) AS copies
FROM sensor_readings GROUP BY 1, 2, 3
"""


def sensor_sliding_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean Celsius per sensor over 10 s windows sliding every second."""
    return sliding_mean(readings(spark, folder), "id", "timestamp", to_celsius("temperature"), 10_000, 1000)


SENSOR_SLIDING_MEANS_SQL = """
WITH s AS (SELECT id, "timestamp" // 1000 * 1000 AS step,
                  (temperature - 32) * (5.0::DOUBLE / 9.0::DOUBLE) AS c FROM sensor_readings),
w AS (SELECT id, step + k * 1000 AS window_end, c FROM s, range(1, 11) AS t(k))
SELECT id, window_end, avg(c) AS temperature, count(*) AS readings FROM w GROUP BY 1, 2
"""


def sensor_minute_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, min, max and mean Celsius per sensor and 1-minute window."""
    return tumbling_stats(readings(spark, folder), "id", "timestamp", to_celsius("temperature"), MS_PER_MINUTE)


SENSOR_MINUTE_STATS_SQL = """
WITH c AS (SELECT id, "timestamp" // 60000 * 60000 AS s,
                  (temperature - 32) * (5.0::DOUBLE / 9.0::DOUBLE) AS t FROM sensor_readings)
SELECT id, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 60000) * 1000) AS window_end,
       count(*) AS readings, min(t) AS min_c, max(t) AS max_c, avg(t) AS mean_c
FROM c GROUP BY id, s
"""


def sensor_minute_series(spark: SparkSession, folder: str, max_gap: int = 60) -> DataFrame:
    """One mean Celsius temperature a minute and sensor, for charts and forecasts.

    Minutes without a reading get the value on the straight line between the
    means around them, if these start at most ``max_gap`` minutes apart.
    Longer gaps stay empty.
    """
    minute = F.unix_seconds("window_start") / 60
    known = sensor_minute_stats(spark, folder).where("mean_c IS NOT NULL")
    known = stored(known.select("id", minute.cast("long").alias("m"), "mean_c"), "minute-means")
    rows = previous_in_order(with_bucket(known, "m", MINUTES_PER_BUCKET), ["id"], ["m"], ["m", "mean_c"], out="before")
    gap = F.col("m") - F.col("before.m")
    first = F.when(gap <= max_gap, F.col("before.m") + 1).otherwise(F.col("m"))
    on_line = F.col("before.mean_c") + (F.col("mean_c") - F.col("before.mean_c")) * (F.col("at") - F.col("before.m")) / gap
    filled = F.col("at") < F.col("m")
    return rows.withColumn("at", F.explode(F.sequence(first, F.col("m")))).select(
        "id",
        F.timestamp_seconds(F.col("at") * 60).alias("minute"),
        F.when(filled, on_line).otherwise(F.col("mean_c")).alias("temperature_c"),
        filled.alias("filled"),
    )


SENSOR_MINUTE_SERIES_SQL = """
WITH k AS (SELECT id, "timestamp" // 60000 AS m, avg((temperature - 32) * (5.0::DOUBLE / 9.0::DOUBLE)) AS c
           FROM sensor_readings GROUP BY 1, 2 HAVING count(temperature) > 0),
n AS (SELECT *, lead(m) OVER w - m AS gap, lead(c) OVER w AS next_c FROM k WINDOW w AS (PARTITION BY id ORDER BY m)),
s AS (SELECT *, unnest(range(CASE WHEN gap <= 60 THEN gap ELSE 1 END)) AS step FROM n)
SELECT id, make_timestamp((m + step) * 60000000) AS minute,
       CASE WHEN step = 0 THEN c ELSE c + (next_c - c) * step / gap END AS temperature_c, step > 0 AS filled
FROM s
"""


def sensor_quality_daily(spark: SparkSession, folder: str, late_after_ms: int = 5000) -> DataFrame:
    """Daily data-quality counts per sensor: rows, null temperatures, repeats, late.

    Two aggregation levels: first per distinct reading (which spreads a hot
    sensor over many groups and gives the distinct count without a
    ``COUNT(DISTINCT)``), then per sensor and day.
    """
    df = readings(spark, folder)
    day = utc_day_of_ms("timestamp")
    late = (F.unix_micros("arrived_at") - F.col("timestamp") * F.lit(1000)) > F.lit(late_after_ms * 1000)
    per_reading = df.groupBy(F.col("id"), day.alias("day"), "timestamp", "temperature").agg(
        F.count(F.lit(1)).alias("__rows"),
        F.count_if(late).alias("__late"),
    )
    return per_reading.groupBy("id", "day").agg(
        F.sum("__rows").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("temperature").isNull(), F.col("__rows")).otherwise(0)).cast("bigint").alias("null_temperature"),
        (F.sum("__rows") - F.count(F.lit(1))).cast("bigint").alias("repeats"),
        F.sum("__late").cast("bigint").alias("late"),
    )


SENSOR_QUALITY_DAILY_SQL = """
SELECT id, CAST(make_timestamp("timestamp" * 1000) AS DATE) AS day,
       count(*) AS rows,
       count(*) FILTER (WHERE temperature IS NULL) AS null_temperature,
       count(*) - count(DISTINCT ("timestamp", temperature)) AS repeats,
       count(*) FILTER (WHERE epoch_us(arrived_at) - "timestamp" * 1000 > 5000000) AS late
FROM sensor_readings GROUP BY 1, 2
"""


def sensor_sessions(spark: SparkSession, folder: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Activity sessions per sensor split by at least ``gap_ms`` of silence.

    Sessions depend only on the distinct reading times, so rows are first
    reduced to one row per (sensor, time) with their count and Celsius sum
    (partial aggregation); sessions are assigned to those points and the
    per-session figures are summed from them.
    """
    df = readings(spark, folder)
    c = to_celsius("temperature")
    points = df.groupBy("id", "timestamp").agg(
        F.count(F.lit(1)).alias("__rows"), F.sum(c).alias("__sum"), F.count(c).alias("__n"),
    )
    points = assign_sessions(points, ["id"], "timestamp", gap_ms, bucket_width=MS_PER_HOUR)
    return points.groupBy("id", "session_start").agg(
        (F.max("timestamp") + F.lit(gap_ms)).alias("session_end"),
        F.sum("__rows").cast("bigint").alias("readings"),
        (F.sum("__sum") / F.sum("__n")).alias("mean_c"),
    )


SENSOR_SESSIONS_SQL = """
WITH o AS (SELECT *, lag("timestamp") OVER (PARTITION BY id ORDER BY "timestamp") AS prev FROM sensor_readings),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR "timestamp" - prev >= 30000 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY id ORDER BY "timestamp", prev NULLS FIRST ROWS UNBOUNDED PRECEDING) AS sn FROM o)
SELECT id, min("timestamp") AS session_start, max("timestamp") + 30000 AS session_end,
       count(*) AS readings, avg((temperature - 32) * (5.0::DOUBLE / 9.0::DOUBLE)) AS mean_c
FROM s GROUP BY id, sn
"""


def sensor_hourly_quantiles_approx(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of Celsius per sensor and hour.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so
    the aggregation is partial before the shuffle; rank error is at most
    ``readings / accuracy``.
    """
    df = readings(spark, folder).filter(F.col("temperature").isNotNull())
    c = to_celsius("temperature")
    hour = window_start("timestamp", MS_PER_HOUR)
    grouped = df.groupBy("id", hour.alias("__hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx(c, [0.5, 0.95], accuracy).alias("__q"),
    )
    return grouped.select(
        "id", F.timestamp_millis("__hour").alias("hour_start"), "readings",
        F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p95"),
    )


def sensor_temperature_trend(spark: SparkSession, folder: str, origin_ms: int = TREND_ORIGIN_MS) -> DataFrame:
    """Least-squares Celsius trend per sensor, slope in degrees per hour.

    ``regr_slope``/``regr_intercept`` are algebraic aggregates (running
    co-moments), so the fit is one partial aggregation; both are null when
    all the sensor's timestamps are equal.
    """
    df = readings(spark, folder).filter(F.col("temperature").isNotNull())
    h = (F.col("timestamp") - F.lit(origin_ms)) / F.lit(float(MS_PER_HOUR))
    c = to_celsius("temperature")
    return df.groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.regr_slope(c, h).alias("slope_c_per_hour"),
        F.regr_intercept(c, h).alias("intercept_c"),
    )


SENSOR_TEMPERATURE_TREND_SQL = """
WITH d AS (SELECT id, ("timestamp" - 1772582400000) / 3600000.0 AS h,
                  (temperature - 32) * (5.0::DOUBLE / 9.0::DOUBLE) AS c
           FROM sensor_readings WHERE temperature IS NOT NULL)
SELECT id, count(*) AS readings,
       CASE WHEN var_pop(h) > 0 THEN regr_slope(c, h) END AS slope_c_per_hour,
       CASE WHEN var_pop(h) > 0 THEN regr_intercept(c, h) END AS intercept_c
FROM d GROUP BY id
"""


def sensor_anomalies(spark: SparkSession, folder: str, sigmas: float = 3.0) -> DataFrame:
    """Readings more than ``sigmas`` population standard deviations from their sensor's mean.

    Per-sensor statistics are one partial aggregation; joining them back is
    left to the planner, which at run time broadcasts the small statistics
    side or splits a hot sensor's partition (adaptive skew join).
    """
    df = readings(spark, folder).filter(F.col("temperature").isNotNull())
    df = df.withColumn("temperature_c", to_celsius("temperature"))
    stats = df.groupBy("id").agg(
        F.avg("temperature_c").alias("__mean"), F.stddev_pop("temperature_c").alias("__sd")
    )
    joined = df.join(stats, "id")
    flagged = joined.filter(
        (F.col("__sd") > 0) & (F.abs(F.col("temperature_c") - F.col("__mean")) > F.lit(sigmas) * F.col("__sd"))
    )
    return flagged.select(
        "id", "timestamp", "arrived_at", "temperature_c",
        ((F.col("temperature_c") - F.col("__mean")) / F.col("__sd")).alias("z"),
    )


SENSOR_ANOMALIES_SQL = """
WITH d AS (SELECT *, (temperature - 32) * (5.0::DOUBLE / 9.0::DOUBLE) AS c
           FROM sensor_readings WHERE temperature IS NOT NULL),
s AS (SELECT id, avg(c) AS m, stddev_pop(c) AS sd FROM d GROUP BY id)
SELECT d.id, d."timestamp", d.arrived_at, d.c AS temperature_c, (d.c - s.m) / s.sd AS z
FROM d JOIN s USING (id) WHERE s.sd > 0 AND abs(d.c - s.m) > 3 * s.sd
"""


def sensor_arrival_delays(spark: SparkSession, folder: str, late_after_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Per sensor and UTC day of event time: how late readings land.

    ``delay_ms`` is arrival minus event time.  Reports rows, rows later than
    ``late_after_ms`` (what a watermark of that delay would risk dropping),
    and the mean and largest delay: the evidence for choosing the delay.
    One partial aggregation.
    """
    df = readings(spark, folder)
    delay = (F.unix_micros("arrived_at") - F.col("timestamp") * F.lit(1000)) / F.lit(1000.0)
    return df.groupBy("id", utc_day_of_ms("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > F.lit(float(late_after_ms))).alias("late"),
        F.avg(delay).alias("mean_delay_ms"),
        F.max(delay).alias("max_delay_ms"),
    )


SENSOR_ARRIVAL_DELAYS_SQL = """
WITH d AS (SELECT id, CAST(make_timestamp("timestamp" * 1000) AS DATE) AS day,
                  (epoch_us(arrived_at) - "timestamp" * 1000) / 1000.0 AS delay FROM sensor_readings)
SELECT id, day, count(*) AS rows, count(*) FILTER (WHERE delay > 5000) AS late,
       avg(delay) AS mean_delay_ms, max(delay) AS max_delay_ms
FROM d GROUP BY 1, 2
"""
