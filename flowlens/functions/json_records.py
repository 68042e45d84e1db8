"""JSON record codecs for the message topics.

Decoding parses each message once into a VARIANT (``try_parse_json``) and then
reads typed fields out of it.  Each field is type-checked with
``schema_of_variant`` before it is read, because a plain typed read would
quietly turn ``"79"`` into the integer 79 or the number 5 into the text
``"5"``; the record rules here accept a field only when its JSON type is
right and give null otherwise.  Unparsable text and empty values
parse to NULL and count as malformed.  Everything stays inside the JVM.

Encoding uses ``to_json``, which leaves out null struct fields, writes maps as
plain JSON objects and does not HTML-escape ``< > & = '``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
NULL_TYPES = ("VOID", "NULL")  # schema_of_variant's name for a JSON null
FLOAT_TYPES = ("FLOAT", "DOUBLE")


def parse(text: Column) -> Column:
    """Parse JSON text into a VARIANT; NULL when the text is not exactly one JSON value.

    The parser ignores what follows the first value, so the text is parsed as
    the first element of an array whose second is a hash of the text.  Text that
    holds more than one value, or closes the array itself, can't put its own
    hash there.
    """
    mark = F.xxhash64(text)
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))

    def alone(v: Column) -> Column:
        return F.try_variant_get(v, "$[1]", "bigint") == mark

    # the filter names the parsed value once, so the text is parsed once
    return F.variant_get(F.get(F.filter(F.array(both), alone), F.lit(0)), "$[0]", "variant")


def decode_once(df: DataFrame, text: str, record: Callable[[Column], Column], keep: list[str]) -> DataFrame:
    """Parse ``text`` once and expand ``record(parsed)`` into columns.

    The record is expanded through a one-element ``inline`` generator.  A
    later filter on a decoded column (``valid``, ``usable``) then stays above
    the decode; pushed below it, the filter would parse every message a
    second time, and below a repartition it would do so before the work is
    spread.  Of a repeated key the last value counts, for which the session's
    setting is changed.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = df.select(*keep, parse(F.col(text)).alias("__json"))
    return parsed.select(*keep, F.inline(F.array(record(F.col("__json")))))


def json_type(v: Column, path: str = "$") -> Column:
    """The JSON type name at ``path`` (``STRING``, ``BIGINT``, ``OBJECT<...>``,
    ``VOID`` for a JSON null); SQL NULL when the path is absent."""
    node = v if path == "$" else F.variant_get(v, path, "variant")
    return F.schema_of_variant(node)


def is_string(v: Column, path: str) -> Column:
    return F.coalesce(json_type(v, path) == F.lit("STRING"), F.lit(False))


def is_integer(v: Column, path: str) -> Column:
    return F.coalesce(json_type(v, path).isin(*INTEGER_TYPES), F.lit(False))


def is_number_type(type_name: Column) -> Column:
    return F.coalesce(
        type_name.isin(*INTEGER_TYPES, *FLOAT_TYPES) | type_name.startswith("DECIMAL"),
        F.lit(False),
    )


def is_object(v: Column, path: str = "$") -> Column:
    return F.coalesce(json_type(v, path).startswith("OBJECT"), F.lit(False))


def string_field(v: Column, path: str) -> Column:
    """Text of a JSON string at ``path``; null for any other type or absence."""
    return F.when(is_string(v, path), F.variant_get(v, path, "string"))


def int_field(v: Column, path: str, sql_type: str = "int") -> Column:
    """A JSON integer at ``path`` as ``sql_type``; null for other types or overflow."""
    return F.when(is_integer(v, path), F.try_variant_get(v, path, sql_type))


def double_map(v: Column, path: str) -> Column:
    """A JSON object of numbers as ``map<string,double>``.

    Entries that are not JSON numbers map to null; a missing or non-object
    value gives a null map.
    """
    raw = F.when(is_object(v, path), F.try_variant_get(v, path, "map<string,variant>"))
    return F.transform_values(
        raw, lambda _k, x: F.when(is_number_type(F.schema_of_variant(x)), x.cast("double"))
    )


def string_map(v: Column, path: str) -> Column:
    """A JSON object as ``map<string,string>``; non-string entries map to null."""
    raw = F.when(is_object(v, path), F.try_variant_get(v, path, "map<string,variant>"))
    return F.transform_values(
        raw, lambda _k, x: F.when(F.schema_of_variant(x) == F.lit("STRING"), x.cast("string"))
    )


# ---------------------------------------------------------------- visits

VISIT_FIELDS = ["id", "date", "pageId", "userId", "url"]
VISIT_DDL = "id string, date string, pageId int, userId string, url string"


def decode_visit(text: Column) -> Column:
    """Decode visit JSON text; see :func:`visit_from_variant`.

    For many fields of one message, parse once into a column with
    :func:`parse` and read it with :func:`visit_from_variant`.
    """
    return visit_from_variant(parse(text))


def visit_from_variant(v: Column) -> Column:
    """Visit record ``struct<valid, id, date, pageId, userId, url>`` from parsed JSON.

    Valid when the text is a JSON object whose ``id`` is a JSON string.
    ``date``, ``userId`` and ``url`` keep JSON strings, ``pageId`` keeps a
    JSON integer that fits an int; anything else is null.  Extra keys are
    ignored.
    """
    valid = is_string(v, "$.id")
    return F.struct(
        valid.alias("valid"),
        string_field(v, "$.id").alias("id"),
        string_field(v, "$.date").alias("date"),
        int_field(v, "$.pageId").alias("pageId"),
        string_field(v, "$.userId").alias("userId"),
        string_field(v, "$.url").alias("url"),
    )


def encode_visit(id_: Column, date: Column, page_id: Column, user_id: Column, url: Column) -> Column:
    """Compact visit JSON with keys in record order and null fields left out."""
    return F.to_json(
        F.struct(
            id_.alias("id"), date.alias("date"), page_id.alias("pageId"),
            user_id.alias("userId"), url.alias("url"),
        )
    )


# ---------------------------------------------------------------- metrics

def decode_metric(text: Column) -> Column:
    """Decode host-metric JSON text; see :func:`metric_from_variant`."""
    return metric_from_variant(parse(text))


def metric_from_variant(v: Column) -> Column:
    """Host-metric record ``struct<valid, name, timestamp, field, tags>`` from parsed JSON.

    Valid when a JSON object with a string ``name`` and an integer
    ``timestamp`` (epoch ms).  ``field`` becomes ``map<string,double>`` (JSON
    numbers; other entries null) and ``tags`` ``map<string,string>`` (JSON
    strings; other entries null); an absent or non-object value gives a null
    map.  ``\\u00XX`` escapes decode to the same text.
    """
    valid = is_string(v, "$.name") & is_integer(v, "$.timestamp")
    return F.struct(
        valid.alias("valid"),
        string_field(v, "$.name").alias("name"),
        int_field(v, "$.timestamp", "bigint").alias("timestamp"),
        double_map(v, "$.field").alias("field"),
        string_map(v, "$.tags").alias("tags"),
    )


def drop_null_entries(m: Column) -> Column:
    return F.map_filter(m, lambda _k, x: x.isNotNull())


def encode_metric(name: Column, timestamp: Column, field: Column, tags: Column) -> Column:
    """Metric JSON with the maps as plain objects; nulls and null entries left out."""
    return F.to_json(
        F.struct(
            name.alias("name"),
            timestamp.alias("timestamp"),
            drop_null_entries(field).alias("field"),
            drop_null_entries(tags).alias("tags"),
        )
    )


# ---------------------------------------------------------------- students

STUDENT_TEXT_LIMIT = 25  # the table's varchar(25) columns


def _fits_text(v: Column, path: str, limit: int) -> Column:
    t = json_type(v, path)
    text = F.variant_get(v, path, "string")
    return (
        t.isNull()
        | t.isin(*NULL_TYPES)
        | ((t == F.lit("STRING")) & (F.char_length(text) <= F.lit(limit)))
    )


def decode_student(text: Column, text_limit: int = STUDENT_TEXT_LIMIT) -> Column:
    """Decode student JSON text; see :func:`student_from_variant`."""
    return student_from_variant(parse(text), text_limit)


def student_from_variant(v: Column, text_limit: int = STUDENT_TEXT_LIMIT) -> Column:
    """Student record ``struct<usable, id, name, password, age>`` from parsed JSON.

    Usable when a JSON object with an integer ``id`` >= 1 whose ``name`` and
    ``password`` are absent, null or strings of at most ``text_limit``
    characters.  ``age`` keeps a JSON integer, else null.  Unusable records
    get null fields.
    """
    id_ = int_field(v, "$.id", "bigint")
    usable = F.coalesce(
        (id_ >= 1) & _fits_text(v, "$.name", text_limit) & _fits_text(v, "$.password", text_limit),
        F.lit(False),
    )
    return F.struct(
        usable.alias("usable"),
        F.when(usable, id_).alias("id"),
        F.when(usable, string_field(v, "$.name")).alias("name"),
        F.when(usable, string_field(v, "$.password")).alias("password"),
        F.when(usable, int_field(v, "$.age")).alias("age"),
    )
