"""Visit jobs over the visit topic: read, decode, quarantine, deduplicate, report.

Input: ``visit_log(partition, offset, timestamp, value binary)`` holding visit
JSON ``{"id", "date", "pageId", "userId", "url"}``.  Message order is
``(timestamp, partition, offset)``; ids compare as exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.json_records import VISIT_FIELDS, decode_once, encode_visit, visit_from_variant
from flowlens.functions.timecols import US_PER_SECOND, utc_day, utc_yyyymmdd
from flowlens.operators.dedup import accept_with_ttl, first_per_key
from flowlens.operators.ordered import previous_in_order, with_bucket
from flowlens.operators.ranking import top_n_per_group
from flowlens.operators.sessions import assign_sessions
from flowlens.session import fresh_folder, materialize, stored
from flowlens.sinks import topic_folder
from flowlens.sinks.written import written
from flowlens.sources.topics import message_text, read_topic_dump, spread

TOPIC = "visit_log"
MESSAGE_ORDER = ["timestamp", "partition", "offset"]
TTL_US = 36 * 3600 * US_PER_SECOND        # an accepted id is remembered for 36 hours
SESSION_GAP_US = 30 * 60 * US_PER_SECOND  # 30 minutes of inactivity end a session


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """The topic, spread over the cluster for decoding."""
    return spread(read_topic_dump(spark, folder, TOPIC))


def decode_messages(df: DataFrame) -> DataFrame:
    """Add ``text`` (UTF-8 value), ``valid`` and the five decoded visit fields."""
    with_text = df.withColumn("text", message_text("value"))
    return decode_once(with_text, "text", visit_from_variant, [*df.columns, "text"])


def valid_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded valid visits with their message position and time."""
    d = decode_messages(messages(spark, folder)).filter("valid")
    return d.select("partition", "offset", "timestamp", *VISIT_FIELDS)


def visit_topic_read(spark: SparkSession, folder: str) -> DataFrame:
    """The topic from the earliest offset as text messages."""
    return read_topic_dump(spark, folder, TOPIC).select(
        "partition", "offset", "timestamp", message_text("value").alias("value")
    )


VISIT_TOPIC_READ_SQL = """
SELECT partition, "offset", "timestamp", decode(value) AS value FROM visit_log
"""


def visit_decode(spark: SparkSession, folder: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Decode every message; malformed text goes to ``corrupt`` (permissive mode).

    In ``FAILFAST`` mode the first malformed message fails the job instead,
    whichever columns are used.
    """
    d = decode_messages(messages(spark, folder))
    if mode.upper() == "FAILFAST":
        d = d.filter(F.when(F.col("valid"), F.lit(True)).otherwise(F.raise_error(F.concat(
            F.lit("malformed visit message at partition "), F.col("partition").cast("string"),
            F.lit(" offset "), F.col("offset").cast("string"))).cast("boolean")))
    elif mode.upper() != "PERMISSIVE":
        raise ValueError(f"unknown decode mode {mode!r}")
    return d.select(
        "partition", "offset", *VISIT_FIELDS,
        F.when(~F.col("valid"), F.col("text")).alias("corrupt"),
    )


_VISIT_DECODE_CTE = """
WITH m AS (SELECT partition, "offset", "timestamp", decode(value) AS txt FROM visit_log),
j AS (SELECT *, CASE WHEN json_valid(txt) THEN txt::JSON END AS j FROM m),
d AS (SELECT partition, "offset", "timestamp", txt,
             coalesce(json_type(j, '$.id') = 'VARCHAR', false) AS valid,
             CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN j->>'$.id' END AS id,
             CASE WHEN json_type(j, '$.date') = 'VARCHAR' THEN j->>'$.date' END AS date,
             CASE WHEN json_type(j, '$.pageId') IN ('UBIGINT', 'BIGINT')
                  THEN TRY_CAST(j->>'$.pageId' AS INTEGER) END AS pageId,
             CASE WHEN json_type(j, '$.userId') = 'VARCHAR' THEN j->>'$.userId' END AS userId,
             CASE WHEN json_type(j, '$.url') = 'VARCHAR' THEN j->>'$.url' END AS url
      FROM j)
"""

VISIT_DECODE_SQL = _VISIT_DECODE_CTE + """
SELECT partition, "offset",
       CASE WHEN valid THEN id END AS id, CASE WHEN valid THEN date END AS date,
       CASE WHEN valid THEN pageId END AS pageId, CASE WHEN valid THEN userId END AS userId,
       CASE WHEN valid THEN url END AS url, CASE WHEN NOT valid THEN txt END AS corrupt
FROM d
"""


def visit_quarantine(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Write messages that cannot be decoded to a quarantine table, with position, time and raw text."""
    d = decode_messages(messages(spark, folder)).filter(~F.col("valid"))
    rows = d.select("partition", "offset", "timestamp", F.col("text").alias("value"))
    return written(rows, "visit-quarantine", out_folder)


VISIT_QUARANTINE_SQL = _VISIT_DECODE_CTE + """
SELECT partition, "offset", "timestamp", txt AS value FROM d WHERE NOT valid
"""


def visit_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """The first valid message of each visit id, without expiry."""
    return first_per_key(valid_visits(spark, folder), ["id"], MESSAGE_ORDER)


VISIT_FIRST_SEEN_SQL = _VISIT_DECODE_CTE + """
SELECT partition, "offset", "timestamp", id, date, pageId, userId, url FROM d WHERE valid
QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp", partition, "offset") = 1
"""


def visit_reshape(spark: SparkSession, folder: str) -> DataFrame:
    """Visit records shaped from the message time: yyyyMMdd date and url/<pageId>."""
    v = valid_visits(spark, folder)
    return v.select(
        "partition", "offset", "id",
        utc_yyyymmdd("timestamp").alias("date"),
        "pageId", "userId",
        F.concat(F.lit("url/"), F.col("pageId").cast("string")).alias("url"),
    )


VISIT_RESHAPE_SQL = _VISIT_DECODE_CTE + """
SELECT partition, "offset", id, strftime("timestamp", '%Y%m%d') AS date, pageId, userId,
       'url/' || CAST(pageId AS VARCHAR) AS url
FROM d WHERE valid
"""


def visit_encode_json(spark: SparkSession, folder: str) -> DataFrame:
    """Valid visits re-encoded as compact JSON text and UTF-8 bytes."""
    v = valid_visits(spark, folder)
    json = encode_visit(F.col("id"), F.col("date"), F.col("pageId"), F.col("userId"), F.col("url"))
    return v.select("partition", "offset", json.alias("json")).withColumn(
        "bytes", F.encode("json", "UTF-8")
    )


def visit_topic_write(spark: SparkSession, folder: str, topic_folder_path: str | None = None) -> DataFrame:
    """Publish valid visits as compact JSON with null keys, then read the topic back.

    Publishes to a folder-backed topic (a fresh folder below the checkpoint
    root unless one is given); :func:`flowlens.sources.topics.write_kafka`
    is the broker form of the same step.
    """
    v = valid_visits(spark, folder)
    rows = v.select(
        F.lit(None).cast("binary").alias("key"),
        encode_visit(F.col("id"), F.col("date"), F.col("pageId"), F.col("userId"), F.col("url")).alias("value"),
    )
    target = topic_folder_path or fresh_folder(spark, "visit-topic")
    topic_folder.publish(rows, target)
    return topic_folder.read(spark, target).select(message_text("value").alias("value"))


def _first_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Each id's first message without its url, which no report needs and which can be kilobytes long."""
    return first_per_key(valid_visits(spark, folder).drop("url"), ["id"], MESSAGE_ORDER)


def daily_page_visits(first: DataFrame) -> DataFrame:
    return (first.filter(F.col("date").isNotNull() & F.col("pageId").isNotNull())
                 .groupBy("date", "pageId")
                 .agg(F.count(F.lit(1)).alias("visits"), F.countDistinct("userId").alias("users")))


def visit_daily_page_users(spark: SparkSession, folder: str) -> DataFrame:
    """Per visit date and page: distinct visits and users, each visit id kept once."""
    return daily_page_visits(_first_visits(spark, folder))


VISIT_DAILY_PAGE_USERS_SQL = _VISIT_DECODE_CTE + """
, f AS (SELECT * FROM d WHERE valid
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp", partition, "offset") = 1)
SELECT date, pageId, count(DISTINCT id) AS visits, count(DISTINCT userId) AS users
FROM f WHERE date IS NOT NULL AND pageId IS NOT NULL GROUP BY 1, 2
"""


def visit_top_pages_daily(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """Top ``top`` pages per visit date by distinct visits (ties: smaller page first).

    Ranking runs over the per-(date, page) counts in two phases (see
    :mod:`flowlens.operators.ranking`), so a date with very many pages is
    still ranked by many tasks.
    """
    counts = daily_page_visits(_first_visits(spark, folder))
    ranked = top_n_per_group(counts, ["date"], [F.col("visits").desc(), F.col("pageId").asc()], top,
                             salt_of="pageId")
    return ranked.select("date", F.col("rank").cast("int").alias("rank"), "pageId", "visits")


VISIT_TOP_PAGES_DAILY_SQL = _VISIT_DECODE_CTE + """
, f AS (SELECT * FROM d WHERE valid
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp", partition, "offset") = 1),
c AS (SELECT date, pageId, count(*) AS visits FROM f
      WHERE date IS NOT NULL AND pageId IS NOT NULL GROUP BY 1, 2)
SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY visits DESC, pageId) AS INTEGER) AS rank,
       pageId, visits
FROM c QUALIFY rank <= 10
"""


def visit_daily_users_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per UTC day of the message time (HyperLogLog++)."""
    v = valid_visits(spark, folder)
    return v.groupBy(utc_day("timestamp").alias("day")).agg(
        F.approx_count_distinct("userId", rsd).alias("users")
    )


def visit_user_sessions(spark: SparkSession, folder: str, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """Each user's visits grouped into sessions split by 30 minutes of inactivity."""
    first = _first_visits(spark, folder).filter(F.col("userId").isNotNull())
    first = materialize(first.select("userId", "pageId", F.unix_micros("timestamp").alias("__t")))
    rows = assign_sessions(first, ["userId"], "__t", gap_us, bucket_width=3600 * US_PER_SECOND)
    grouped = rows.groupBy("userId", "session_start").agg(
        F.max("__t").alias("__last"),
        F.count(F.lit(1)).alias("visits"),
        F.countDistinct("pageId").alias("pages"),
    )
    return grouped.select(
        "userId",
        F.timestamp_micros("session_start").alias("session_start"),
        F.timestamp_micros(F.col("__last") + F.lit(gap_us)).alias("session_end"),
        "visits", "pages",
    )


VISIT_USER_SESSIONS_SQL = _VISIT_DECODE_CTE + """
, f AS (SELECT * FROM d WHERE valid
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp", partition, "offset") = 1),
o AS (SELECT *, lag("timestamp") OVER (PARTITION BY userId ORDER BY "timestamp") AS prev
      FROM f WHERE userId IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR "timestamp" - prev >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                 OVER (PARTITION BY userId ORDER BY "timestamp", prev NULLS FIRST ROWS UNBOUNDED PRECEDING) AS sn
      FROM o)
SELECT userId, min("timestamp") AS session_start, max("timestamp") + INTERVAL 30 MINUTE AS session_end,
       count(*) AS visits, count(DISTINCT pageId) AS pages
FROM s GROUP BY userId, sn
"""


def visit_page_transitions(spark: SparkSession, folder: str, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """How often each page is followed by each other page within a session.

    Each visit id counts once, by its first message.  Two visits of a user in
    a row make a move when less than 30 minutes lie between them.
    """
    first = _first_visits(spark, folder).filter("userId IS NOT NULL AND pageId IS NOT NULL")
    first = materialize(first.select("userId", "pageId", F.unix_micros("timestamp").alias("__t"), "partition", "offset"))
    placed = with_bucket(first, "__t", 3600 * US_PER_SECOND)
    followed = previous_in_order(placed, ["userId"], ["__t", "partition", "offset"], ["__t", "pageId"], out="__p")
    moves = followed.filter(F.col("__t") - F.col("__p.__t") < gap_us)
    # one row per user and pair first, so a busy pair of pages is combined before its users are counted
    per_user = moves.groupBy(F.col("__p.pageId").alias("from_page"), F.col("pageId").alias("to_page"), "userId").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_user.groupBy("from_page", "to_page").agg(F.sum("n").alias("moves"), F.count(F.lit(1)).alias("users"))


VISIT_PAGE_TRANSITIONS_SQL = _VISIT_DECODE_CTE + """
, f AS (SELECT * FROM d WHERE valid
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp", partition, "offset") = 1),
o AS (SELECT userId, pageId AS to_page, "timestamp" AS t, lag(pageId) OVER w AS from_page, lag("timestamp") OVER w AS prev
      FROM f WHERE userId IS NOT NULL AND pageId IS NOT NULL
      WINDOW w AS (PARTITION BY userId ORDER BY "timestamp", partition, "offset"))
SELECT from_page, to_page, count(*) AS moves, count(DISTINCT userId) AS users
FROM o WHERE t - prev < INTERVAL 30 MINUTE GROUP BY 1, 2
"""


def visit_related_pages(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """For every page, the other pages whose visitors overlap most with its own, to recommend them.

    Pages are compared by the visitors of both among the visitors of either.
    Only pages that share a visitor meet.  Each visitor's pages are stored
    first, so that those of a visitor with very many can be split over tasks.
    """
    first = _first_visits(spark, folder).filter("userId IS NOT NULL AND pageId IS NOT NULL")
    seen = stored(first.select("userId", F.col("pageId").alias("page")).distinct(), "pages-by-visitor")
    visitors = seen.groupBy("page").agg(F.count(F.lit(1)).alias("visitors"))
    other = seen.withColumnRenamed("page", "related_page")
    pairs = seen.join(other, "userId").where("page < related_page").groupBy("page", "related_page").agg(
        F.count(F.lit(1)).alias("common"))
    pairs = pairs.join(visitors, "page").join(visitors.toDF("related_page", "related_visitors"), "related_page")
    similarity = F.col("common") / (F.col("visitors") + F.col("related_visitors") - F.col("common"))
    both_ways = F.array(F.struct("page", "related_page"), F.struct(F.col("related_page").alias("page"), F.col("page").alias("related_page")))
    rows = pairs.select(F.inline(both_ways), "common", similarity.alias("similarity"))
    ranked = top_n_per_group(rows, ["page"], [F.desc("similarity"), F.asc("related_page")], top, salt_of="related_page")
    return ranked.select("page", "rank", "related_page", "common", "similarity")


VISIT_RELATED_PAGES_SQL = _VISIT_DECODE_CTE + """
, f AS (SELECT * FROM d WHERE valid
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp", partition, "offset") = 1),
s AS (SELECT DISTINCT userId, pageId AS page FROM f WHERE userId IS NOT NULL AND pageId IS NOT NULL),
v AS (SELECT page, count(*) AS visitors FROM s GROUP BY 1),
c AS (SELECT a.page, b.page AS related_page, count(*) AS common
      FROM s a JOIN s b ON a.userId = b.userId AND a.page <> b.page GROUP BY 1, 2),
r AS (SELECT c.page, related_page, common, common / (v.visitors + w.visitors - common) AS similarity
      FROM c JOIN v ON v.page = c.page JOIN v w ON w.page = related_page)
SELECT page, row_number() OVER (PARTITION BY page ORDER BY similarity DESC, related_page) AS rank, related_page, common, similarity
FROM r QUALIFY rank <= 10
"""


def visit_user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the users first seen on a day, how many visit again on each later day.

    Each visit id counts once, on the UTC day of its first message.  A user's
    days are one short array, bounded by the days the topic spans.
    """
    first = _first_visits(spark, folder).filter(F.col("userId").isNotNull())
    users = first.groupBy("userId").agg(F.collect_set(utc_day("timestamp")).alias("days"))
    seen = users.select(F.array_min("days").alias("cohort"), F.explode("days").alias("day"))
    counts = seen.groupBy("cohort", F.datediff("day", "cohort").alias("days_later")).agg(F.count(F.lit(1)).alias("users"))
    # every user visits on the cohort's own day; one row per day in each window
    size = F.max(F.when(F.col("days_later") == 0, F.col("users"))).over(Window.partitionBy("cohort"))
    return counts.select("cohort", "days_later", "users", size.alias("cohort_users"))


VISIT_USER_RETENTION_SQL = _VISIT_DECODE_CTE + """
, f AS (SELECT userId, CAST("timestamp" AS DATE) AS day FROM d WHERE valid
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp", partition, "offset") = 1),
c AS (SELECT userId, min(day) AS cohort FROM f WHERE userId IS NOT NULL GROUP BY 1),
n AS (SELECT cohort, count(*) AS cohort_users FROM c GROUP BY 1)
SELECT cohort, CAST(day - cohort AS INTEGER) AS days_later, count(DISTINCT userId) AS users, any_value(cohort_users) AS cohort_users
FROM f JOIN c USING (userId) JOIN n USING (cohort) GROUP BY 1, 2
"""


def accepted_visits(spark: SparkSession, folder: str, ttl_us: int = TTL_US,
                    decoded: DataFrame | None = None) -> DataFrame:
    """Valid visits accepted by the expiring first-seen rule (36 h by default)."""
    d = decoded if decoded is not None else decode_messages(messages(spark, folder))
    v = d.filter("valid").select("partition", "offset", "timestamp", *VISIT_FIELDS)
    v = v.withColumn("__t", F.unix_micros("timestamp"))
    accepted = accept_with_ttl(v, "id", "__t", ["__t", "partition", "offset"], ttl_us)
    return accepted.drop("__t")


def visit_dedup_ttl_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each visit id's accepted sightings: first, or 36 h after the last accepted one.

    The complete output of the streaming dedup job
    (:func:`flowlens.streaming.visits.start_visit_dedup_stream`) once the
    whole topic has been read, computed in batch.
    """
    return accepted_visits(spark, folder).select("partition", "offset", "timestamp", *VISIT_FIELDS)


def visit_dedup_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Daily message counts: all, malformed, valid, accepted (36 h rule), repeats.

    The topic is decoded once (materialized) for both the daily totals and
    the deduplication.
    """
    d = materialize(decode_messages(messages(spark, folder)).select(
        "partition", "offset", "timestamp", "valid", *VISIT_FIELDS))
    totals = d.groupBy(utc_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~F.col("valid")).alias("malformed"),
        F.count_if("valid").alias("valid"),
    )
    accepted = accepted_visits(spark, folder, decoded=d).groupBy(utc_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("accepted")
    )
    joined = totals.join(accepted, "day", "left")
    return joined.select(
        "day", "messages", "malformed", "valid",
        F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted"),
        (F.col("valid") - F.coalesce("accepted", F.lit(0))).cast("bigint").alias("repeats"),
    )


_TTL_ACCEPTED_CTE = _VISIT_DECODE_CTE + """
, v AS (SELECT *, epoch_us("timestamp") AS t FROM d WHERE valid),
acc AS (
  WITH RECURSIVE chain(id, t, partition, "offset", k) AS (
    SELECT id, arg_min(t, (t, partition, "offset")), arg_min(partition, (t, partition, "offset")),
           arg_min("offset", (t, partition, "offset")), 0
    FROM v GROUP BY id
    UNION ALL
    SELECT v.id, arg_min(v.t, (v.t, v.partition, v."offset")), arg_min(v.partition, (v.t, v.partition, v."offset")),
           arg_min(v."offset", (v.t, v.partition, v."offset")), any_value(c.k) + 1
    FROM chain c JOIN v ON v.id = c.id AND v.t >= c.t + 129600000000
    GROUP BY v.id
  )
  SELECT v.* FROM chain JOIN v USING (partition, "offset")
)
"""

VISIT_DEDUP_TTL_JOB_SQL = _TTL_ACCEPTED_CTE + """
SELECT partition, "offset", "timestamp", id, date, pageId, userId, url FROM acc
"""

VISIT_DEDUP_DAILY_STATS_SQL = _TTL_ACCEPTED_CTE + """
, tot AS (SELECT CAST("timestamp" AS DATE) AS day, count(*) AS messages,
                 count(*) FILTER (WHERE NOT valid) AS malformed, count(*) FILTER (WHERE valid) AS valid
          FROM d GROUP BY 1),
a AS (SELECT CAST("timestamp" AS DATE) AS day, count(*) AS accepted FROM acc GROUP BY 1)
SELECT day, messages, malformed, valid, coalesce(accepted, 0) AS accepted,
       valid - coalesce(accepted, 0) AS repeats
FROM tot LEFT JOIN a USING (day)
"""


def visit_repeat_delays(spark: SparkSession, folder: str) -> DataFrame:
    """How long after an id's previous message its repeats arrive, in whole hours.

    Every valid message but an id's first is a repeat; its delay is the time
    since the id's previous message (message order).  One row per delay in
    whole hours: the evidence for choosing the deduplication expiry.  The
    previous message comes from the time-bucketed helper, so an id repeated
    very often is still spread over tasks.
    """
    v = valid_visits(spark, folder).select("id", "partition", "offset", F.unix_micros("timestamp").alias("__t"))
    v = with_bucket(materialize(v), "__t", 6 * 3600 * US_PER_SECOND)
    v = previous_in_order(v, ["id"], ["__t", "partition", "offset"], ["__t"], out="__p")
    repeats = v.filter(F.col("__p").isNotNull())
    hours = F.floor((F.col("__t") - F.col("__p.__t")) / F.lit(3600 * US_PER_SECOND)).cast("int")
    return repeats.groupBy(hours.alias("delay_hours")).agg(F.count(F.lit(1)).alias("repeats"))


VISIT_REPEAT_DELAYS_SQL = _VISIT_DECODE_CTE + """
, p AS (SELECT epoch_us("timestamp") AS t,
               lag(epoch_us("timestamp")) OVER (PARTITION BY id ORDER BY "timestamp", partition, "offset") AS prev
        FROM d WHERE valid)
SELECT CAST(floor((t - prev) / 3600000000) AS INTEGER) AS delay_hours, count(*) AS repeats
FROM p WHERE prev IS NOT NULL GROUP BY 1
"""
