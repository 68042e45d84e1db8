"""Student jobs: decode change messages, dump the table, build histories, upserts.

The relational ``students(id, name, password, age)`` table takes student
JSON messages from ``student_log``.  Message order is ``(timestamp,
partition, offset)``.  The batch forms here read the table as Parquet; the
JDBC forms of the same steps are in :mod:`flowlens.sources.jdbc`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.json_records import (
    STUDENT_TEXT_LIMIT, decode_once, is_integer, is_object, json_type, student_from_variant,
)
from flowlens.functions.timecols import US_PER_SECOND, utc_day
from flowlens.operators.dedup import first_per_key
from flowlens.operators.ordered import previous_in_order, with_bucket
from flowlens.session import fresh_folder, materialize, stored
from flowlens.sinks.text_lines import write_lines
from flowlens.sources.tables import read_table
from flowlens.sources.topics import message_text, read_topic_dump, spread

TABLE = "students"
TOPIC = "student_log"
STUDENT_COLUMNS = ["id", "name", "password", "age"]
_LONG_MAX = 9223372036854775807
_FIRST_BUCKET = -(2 ** 62)


def decoded_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every student message with ``usable`` and the decoded fields."""
    df = spread(read_topic_dump(spark, folder, TOPIC)).withColumn("text", message_text("value"))
    return decode_once(df, "text", student_from_variant, ["partition", "offset", "timestamp"])


def usable_messages(spark: SparkSession, folder: str) -> DataFrame:
    return decoded_messages(spark, folder).filter("usable").drop("usable")


def student_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every message and mark the ones that fit the student table."""
    return decoded_messages(spark, folder).select("partition", "offset", "usable", *STUDENT_COLUMNS)


_STUDENT_DECODE_CTE = """
WITH m AS (SELECT partition, "offset", "timestamp", decode(value) AS txt FROM student_log),
j AS (SELECT *, CASE WHEN json_valid(txt) THEN txt::JSON END AS j FROM m),
t AS (SELECT *, json_type(j, '$.id') AS id_t, json_type(j, '$.name') AS name_t,
             json_type(j, '$.password') AS pw_t, json_type(j, '$.age') AS age_t FROM j),
d AS (SELECT partition, "offset", "timestamp",
             coalesce(id_t IN ('UBIGINT', 'BIGINT') AND TRY_CAST(j->>'$.id' AS BIGINT) >= 1
               AND (name_t IS NULL OR name_t = 'NULL' OR (name_t = 'VARCHAR' AND length(j->>'$.name') <= 25))
               AND (pw_t IS NULL OR pw_t = 'NULL' OR (pw_t = 'VARCHAR' AND length(j->>'$.password') <= 25)),
               false) AS usable,
             TRY_CAST(j->>'$.id' AS BIGINT) AS id,
             CASE WHEN name_t = 'VARCHAR' THEN j->>'$.name' END AS name,
             CASE WHEN pw_t = 'VARCHAR' THEN j->>'$.password' END AS password,
             CASE WHEN age_t IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.age' AS INTEGER) END AS age
      FROM t)
"""

STUDENT_DECODE_SQL = _STUDENT_DECODE_CTE + """
SELECT partition, "offset", usable, CASE WHEN usable THEN id END AS id, CASE WHEN usable THEN name END AS name,
       CASE WHEN usable THEN password END AS password, CASE WHEN usable THEN age END AS age
FROM d
"""


def record_line(id_: str = "id", name: str = "name", password: str = "password", age: str = "age"):
    """``Student(id,name,password,age)`` with nulls written as ``null``."""
    def text(c: str):
        return F.coalesce(F.col(c).cast("string"), F.lit("null"))
    return F.concat(F.lit("Student("), text(id_), F.lit(","), text(name), F.lit(","),
                    text(password), F.lit(","), text(age), F.lit(")"))


def student_table_dump(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Every table row once as a record line, written as text to ``out_folder`` or a fresh folder.

    The table is read once; text and result come from that copy.
    """
    lines = stored(read_table(spark, folder, TABLE).select("id", record_line().alias("line")), "student-records")
    write_lines(lines, out_folder or fresh_folder(spark, "student-lines"))
    return lines


STUDENT_TABLE_DUMP_SQL = """
SELECT id, 'Student(' || id || ',' || coalesce(name, 'null') || ',' || coalesce(password, 'null') || ','
           || coalesce(CAST(age AS VARCHAR), 'null') || ')' AS line
FROM students
"""


def student_insert_new(spark: SparkSession, folder: str) -> DataFrame:
    """Usable students whose id is not in the table yet, first message per id."""
    table_ids = read_table(spark, folder, TABLE).select("id")
    fresh = usable_messages(spark, folder).join(table_ids, "id", "left_anti")
    first = first_per_key(fresh, ["id"], ["timestamp", "partition", "offset"])
    return first.select(*STUDENT_COLUMNS)


STUDENT_INSERT_NEW_SQL = _STUDENT_DECODE_CTE + """
SELECT id, name, password, age FROM d WHERE usable AND id NOT IN (SELECT id FROM students)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp", partition, "offset") = 1
"""


def _table_then_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Table rows (order rank 0) followed by usable messages in message order."""
    table = read_table(spark, folder, TABLE).select(
        *STUDENT_COLUMNS, F.lit(0).alias("__src"), F.lit(None).cast("timestamp").alias("timestamp"),
        F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset"),
    )
    msgs = usable_messages(spark, folder).select(
        *STUDENT_COLUMNS, F.lit(1).alias("__src"), "timestamp", "partition", "offset"
    )
    return table.unionByName(msgs)


def student_sql_sink_job(spark: SparkSession, folder: str) -> DataFrame:
    """The student table after every usable message replaced (or inserted) its id's row.

    Messages apply in order, so each id ends with its last usable message,
    or its table row when none came: one ``max_by`` aggregate.  The streaming
    job (:func:`flowlens.streaming.students.start_student_sink_stream`)
    reaches the same table incrementally.
    """
    rows = _table_then_messages(spark, folder)
    order = F.struct("__src", "timestamp", "partition", "offset")
    last = rows.groupBy("id").agg(F.max_by(F.struct(*STUDENT_COLUMNS[1:]), order).alias("__r"))
    return last.select("id", *[F.col(f"__r.{c}").alias(c) for c in STUDENT_COLUMNS[1:]])


STUDENT_SQL_SINK_JOB_SQL = _STUDENT_DECODE_CTE + """
, u AS (SELECT id, name, password, age, 0 AS src, NULL::TIMESTAMPTZ AS "timestamp", NULL::INTEGER AS partition,
               NULL::BIGINT AS "offset" FROM students
        UNION ALL
        SELECT id, name, password, age, 1, "timestamp", partition, "offset" FROM d WHERE usable)
SELECT id, name, password, age FROM u
QUALIFY row_number() OVER (PARTITION BY id ORDER BY src DESC, "timestamp" DESC, partition DESC, "offset" DESC) = 1
"""


def student_change_history(spark: SparkSession, folder: str, bucket_us: int = 24 * 3600 * US_PER_SECOND) -> DataFrame:
    """Each student's versions with validity intervals.

    The table row is the first version (``valid_from`` null); each usable
    message that changes name, password or age starts the next version.
    Comparing a message with the row before it is enough: a skipped message
    equals the current version, so it passes that version on unchanged.
    Previous and next rows come from the time-bucketed helpers, so a student
    id with a flood of messages is still spread over tasks.
    """
    rows = materialize(_table_then_messages(spark, folder).withColumn("__t", F.unix_micros("timestamp")))
    # Table rows have no time; they sit in a bucket before every message.
    rows = with_bucket(rows, "__t", bucket_us, "__b").fillna({"__b": _FIRST_BUCKET})
    order = ["__src", "__t", "partition", "offset"]
    rows = previous_in_order(rows, ["id"], order, ["name", "password", "age"], bucket="__b", out="__p")
    p = F.col("__p")
    changed = (
        p.isNull()
        | ~F.col("name").eqNullSafe(p["name"])
        | ~F.col("password").eqNullSafe(p["password"])
        | ~F.col("age").eqNullSafe(p["age"])
    )
    versions = rows.filter(changed).drop("__p")
    # The next version's start: the previous row in reversed order.
    rev = versions.withColumn("__rt", F.coalesce(-F.col("__t"), F.lit(_LONG_MAX)))
    rev = rev.withColumn("__rsrc", -F.col("__src"))
    rev = rev.withColumn("__rp", -F.coalesce(F.col("partition"), F.lit(0)))
    rev = rev.withColumn("__ro", -F.coalesce(F.col("offset"), F.lit(0)))
    rev = with_bucket(rev, "__rt", bucket_us, "__rb")
    rev = previous_in_order(rev, ["id"], ["__rsrc", "__rt", "__rp", "__ro"], ["timestamp"], bucket="__rb", out="__n")
    return rev.select(
        "id", F.col("timestamp").alias("valid_from"), F.col("__n.timestamp").alias("valid_to"),
        "name", "password", "age",
    )


STUDENT_CHANGE_HISTORY_SQL = _STUDENT_DECODE_CTE + """
, u AS (SELECT id, name, password, age, 0 AS src, NULL::TIMESTAMPTZ AS "timestamp", NULL::INTEGER AS partition,
               NULL::BIGINT AS "offset" FROM students
        UNION ALL
        SELECT id, name, password, age, 1, "timestamp", partition, "offset" FROM d WHERE usable),
p AS (SELECT *, lag(struct_pack(name := name, password := password, age := age))
                  OVER (PARTITION BY id ORDER BY src, "timestamp", partition, "offset") AS prev FROM u),
k AS (SELECT * FROM p WHERE prev IS NULL OR prev.name IS DISTINCT FROM name
                         OR prev.password IS DISTINCT FROM password OR prev.age IS DISTINCT FROM age)
SELECT id, "timestamp" AS valid_from,
       lead("timestamp") OVER (PARTITION BY id ORDER BY src, "timestamp", partition, "offset") AS valid_to,
       name, password, age
FROM k
"""


def _reject_reason(v):
    """Why a student message cannot go into the table (null when it can)."""
    def text_ok(path):
        t = json_type(v, path)
        return (t.isNull() | t.isin("VOID", "NULL")
                | ((t == F.lit("STRING")) & (F.char_length(F.variant_get(v, path, "string")) <= STUDENT_TEXT_LIMIT)))

    id_ok = is_integer(v, "$.id") & (F.coalesce(F.try_variant_get(v, "$.id", "bigint"), F.lit(0)) >= 1)
    return F.struct(
        F.when(v.isNull() | ~is_object(v), F.lit("not a JSON object"))
         .when(~id_ok, F.lit("id missing or not a positive integer"))
         .when(~text_ok("$.name"), F.lit("name not text of at most 25 characters"))
         .when(~text_ok("$.password"), F.lit("password not text of at most 25 characters"))
         .alias("reason")
    )


def student_reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected student messages per UTC day of message time and reason (first failing check)."""
    df = spread(read_topic_dump(spark, folder, TOPIC)).withColumn("text", message_text("value"))
    decoded = decode_once(df, "text", _reject_reason, ["timestamp"])
    rejected = decoded.filter(F.col("reason").isNotNull())
    return rejected.groupBy(utc_day("timestamp").alias("day"), "reason").agg(
        F.count(F.lit(1)).alias("messages")
    )


STUDENT_REJECT_REASONS_SQL = _STUDENT_DECODE_CTE + """
, r AS (SELECT CAST(m."timestamp" AS DATE) AS day,
               CASE WHEN json_type(j.j) IS DISTINCT FROM 'OBJECT' THEN 'not a JSON object'
                    WHEN NOT coalesce(t.id_t IN ('UBIGINT', 'BIGINT') AND TRY_CAST(t.j->>'$.id' AS BIGINT) >= 1, false)
                      THEN 'id missing or not a positive integer'
                    WHEN NOT (t.name_t IS NULL OR t.name_t = 'NULL' OR (t.name_t = 'VARCHAR' AND length(t.j->>'$.name') <= 25))
                      THEN 'name not text of at most 25 characters'
                    WHEN NOT (t.pw_t IS NULL OR t.pw_t = 'NULL' OR (t.pw_t = 'VARCHAR' AND length(t.j->>'$.password') <= 25))
                      THEN 'password not text of at most 25 characters'
               END AS reason
        FROM m JOIN j USING (partition, "offset") JOIN t USING (partition, "offset"))
SELECT day, reason, count(*) AS messages FROM r WHERE reason IS NOT NULL GROUP BY 1, 2
"""
