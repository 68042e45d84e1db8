"""Verse jobs: lines, tokens, word counts, top words, distinct-word estimate.

Lower-casing is Unicode's full default mapping (Spark's ``lower``), under
which ``İ`` becomes ``i`` plus a combining dot, so ``İzmir`` gives ``i`` and
``zmir``.  The reference SQL below spells that mapping out for DuckDB,
whose ``lower`` maps ``İ`` to a bare ``i``.

Input: ``poems(poem_id, title, lines array<string>)``.  Tokens are the
non-empty pieces of a lower-cased line split at ASCII non-word runs
(``\\W+``); a second variant splits at word runs instead and keeps the separators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.text import WORD_RUNS, WORD_SEPARATORS, explode_tokens
from flowlens.session import fresh_folder
from flowlens.sinks.text_lines import read_lines, write_lines
from flowlens.sources.tables import read_table

TABLE = "poems"


def poem_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per array element with its 1-based position; null elements kept."""
    poems = read_table(spark, folder, TABLE)
    exploded = poems.select("poem_id", F.posexplode("lines").alias("__pos", "line"))
    return exploded.select("poem_id", (F.col("__pos") + 1).cast("int").alias("line_no"), "line")


POEM_LINES_SQL = """
SELECT poem_id, CAST(i AS INTEGER) AS line_no, lines[i] AS line
FROM poems, range(1, len(lines) + 1) AS r(i) WHERE lines IS NOT NULL
"""


def verse_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null lines of all poems (the tokenizer's input)."""
    poems = read_table(spark, folder, TABLE)
    return poems.select(F.explode("lines").alias("line")).filter(F.col("line").isNotNull())


def token_pairs(lines: DataFrame, pattern: str = WORD_SEPARATORS, suffix: str = "") -> DataFrame:
    """``(piece + suffix, 1)`` for every piece of every line; counts are not summed."""
    pieces = lines.select(explode_tokens("line", pattern).alias("__piece"))
    return pieces.select(F.concat("__piece", F.lit(suffix)).alias("token"), F.lit(1).alias("n"))


def poem_tokenizer_job(spark: SparkSession, folder: str, suffix: str = "", out_folder: str | None = None) -> DataFrame:
    """Every word occurrence of the verse, with the job's suffix, paired with 1.

    The pairs are written as text lines ``(token,1)``, to ``out_folder`` or a
    fresh folder, and read back from there.
    """
    pairs = token_pairs(verse_lines(spark, folder), WORD_SEPARATORS, suffix)
    lines = pairs.select(F.format_string("(%s,%d)", "token", "n").alias("line"))
    out = out_folder or fresh_folder(spark, "token-pairs")
    write_lines(lines, out)
    line = F.col("line")
    return read_lines(spark, out).select(
        F.substring(line, F.lit(2), F.length(line) - F.lit(4)).alias("token"), F.lit(1).alias("n"))


POEM_TOKENIZER_JOB_SQL = """
WITH l AS (SELECT unnest(lines) AS line FROM poems),
t AS (SELECT unnest(regexp_split_to_array(lower(replace(line, 'İ', 'i̇')), '[^a-zA-Z0-9_]+')) AS token FROM l WHERE line IS NOT NULL)
SELECT token, 1 AS n FROM t WHERE length(token) > 0
"""


def poem_tokens_as_written(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """The pieces between words: lines split at word runs, keeping spaces and punctuation."""
    return token_pairs(verse_lines(spark, folder), WORD_RUNS, suffix)


POEM_TOKENS_AS_WRITTEN_SQL = """
WITH l AS (SELECT unnest(lines) AS line FROM poems),
t AS (SELECT unnest(regexp_split_to_array(lower(replace(line, 'İ', 'i̇')), '[a-zA-Z0-9_]+')) AS token FROM l WHERE line IS NOT NULL)
SELECT token, 1 AS n FROM t WHERE length(token) > 0
"""


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    pieces = verse_lines(spark, folder).select(explode_tokens("line").alias("token"))
    return pieces.groupBy("token").agg(F.count(F.lit(1)).alias("count"))


def poem_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each lower-cased word across all poems."""
    return word_counts(spark, folder)


POEM_WORD_COUNTS_SQL = """
WITH l AS (SELECT unnest(lines) AS line FROM poems),
t AS (SELECT unnest(regexp_split_to_array(lower(replace(line, 'İ', 'i̇')), '[^a-zA-Z0-9_]+')) AS token FROM l WHERE line IS NOT NULL)
SELECT token, count(*) AS count FROM t WHERE length(token) > 0 GROUP BY 1
"""


def poem_top_words(spark: SparkSession, folder: str, top: int = 100) -> DataFrame:
    """The ``top`` most frequent words; ties by token in code-point order.

    ``orderBy(...).limit(top)`` runs as a per-task top-k followed by one merge
    of ``top`` rows per task; ranks are numbered over those ``top`` rows.
    """
    ranked = word_counts(spark, folder).orderBy(F.col("count").desc(), F.col("token").asc()).limit(top)
    w = Window.orderBy(F.col("count").desc(), F.col("token").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "token", "count")


POEM_TOP_WORDS_SQL = """
WITH l AS (SELECT unnest(lines) AS line FROM poems),
t AS (SELECT unnest(regexp_split_to_array(lower(replace(line, 'İ', 'i̇')), '[^a-zA-Z0-9_]+')) AS token FROM l WHERE line IS NOT NULL),
c AS (SELECT token, count(*) AS count FROM t WHERE length(token) > 0 GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY count DESC, token) AS INTEGER) AS rank, token, count
FROM c QUALIFY rank <= 100
"""


def poem_distinct_tokens_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Exact token total and a HyperLogLog++ estimate of distinct words."""
    pieces = verse_lines(spark, folder).select(explode_tokens("line").alias("token"))
    return pieces.agg(F.count(F.lit(1)).alias("tokens"),
                      F.approx_count_distinct("token", rsd).alias("distinct_estimate"))
