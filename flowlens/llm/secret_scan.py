"""Find credentials in texts, and tell live ones from examples by who owns copies.

Fixed patterns find assignments (``token = ...``), access keys and long
hexadecimal strings; looser candidates are long tokens that mix letters and
digits.  Every value is looked up over the whole corpus: one found with many
owners is a copied example, one that few have looks live, however many copies
of it they hold.  Live-looking candidates are reported beside the fixed
patterns' finds.  A document's owner is its source, unless another column is
named.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.session import stored

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: A whole run of token characters; it is a candidate if it has a letter and a digit anywhere.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "owned")


def _spans(
    text: Column, pattern: str, kind: str, value_group: int = 0, fits: Callable[[Column], Column] = Column.isNotNull
) -> Column:
    """Matches of ``pattern`` in order, as (start, kind, end, value); positions count characters.

    The pieces between matches and the matches themselves alternate, so their
    summed lengths are the positions.  Matches whose value doesn't meet
    ``fits`` are dropped after matching, so they still use up their text.
    """
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)).alias("value"),
    )
    order = KINDS.index(kind)
    span = "struct<start:int,kind:int,end:int,value:string>"
    placed = F.aggregate(
        found,
        F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans")),
        lambda s, x: F.struct(
            (s.at + F.length(x["gap"]) + F.coalesce(F.length(x["match"]), F.lit(0))).alias("at"),
            F.when(
                fits(x["value"]),
                F.concat(
                    s.spans,
                    F.array(
                        F.struct(
                            (s.at + F.length(x["gap"])).alias("start"),
                            F.lit(order).alias("kind"),
                            (s.at + F.length(x["gap"]) + F.length(x["match"])).alias("end"),
                            x["value"].alias("value"),
                        )
                    ),
                ),
            )
            .otherwise(s.spans)
            .alias("spans"),
        ),
        lambda s: s.spans,
    )
    return F.when(text.rlike(pattern), placed).otherwise(F.array().cast(f"array<{span}>"))


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined, by start and then kind."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(
            F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s.kind), s.start.cast("string"), s.end.cast("string"))
        ),
        ",",
    )


def ownership(found: DataFrame) -> DataFrame:
    """Per value ``hash``: the number of distinct owners, ``n_owners``.

    ``found`` has ``hash`` and ``owner``.  Repeats are removed per owner first,
    so a value held by a third of all rows is already combined before its
    final count.
    """
    return found.select("hash", "owner").distinct().groupBy("hash").agg(F.count("*").alias("n_owners"))


def scan_secrets(docs: DataFrame, owner: str = "source", max_owners: int = 1) -> DataFrame:
    """One row per document: ``doc_id``, ``base`` and ``added`` spans, ``n_live`` and ``n_examples``.

    ``base`` holds what the fixed patterns find.  A value that at most
    ``max_owners`` owners have counts as live, any other as an example.
    ``added`` holds the live candidates that no fixed pattern covers.
    Null text counts as empty; a null owner is one of its own.
    Repeated rows are reported each by itself.
    """
    text = F.coalesce("text", F.lit(""))
    base = F.concat(
        _spans(text, ASSIGN, "assign", 1, lambda v: F.length(v) >= 8),
        _spans(text, ACCESS, "access"),
        _spans(text, HEX, "hex"),
    )
    scanned = stored(
        docs.select(
            "doc_id",
            F.col(owner).cast("string").alias("owner"),
            base.alias("base"),
            _spans(text, CANDIDATE, "owned", fits=lambda v: v.rlike("[0-9]") & v.rlike("[A-Za-z]")).alias("candidates"),
        )
        .withColumn(
            "candidates",
            F.filter("candidates", lambda c: ~F.exists("base", lambda b: (b.start < c.end) & (c.start < b.end))),
        )
        .withColumn("row", F.monotonically_increasing_id()),
        "secret-candidates",
    )
    found = scanned.select("row", "owner", F.explode(F.concat("base", "candidates")).alias("c")).withColumn(
        "hash", F.sha2("c.value", 256)
    )
    copied = F.col("n_owners") > max_owners
    verdicts = (
        found.join(ownership(found), "hash")
        .groupBy("row")
        .agg(
            F.collect_list(F.when(~copied & (F.col("c.kind") == KINDS.index("owned")), F.col("c"))).alias("added"),
            F.count_if(~copied).alias("n_live"),
            F.count_if(copied).alias("n_examples"),
        )
    )
    return scanned.join(verdicts, "row", "left").select(
        "doc_id",
        "base",
        F.coalesce("added", F.expr("slice(base, 1, 0)")).alias("added"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"),
        F.coalesce("n_examples", F.lit(0)).alias("n_examples"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts of secrets by kind and all spans, live-looking candidates included."""
    found = scan_secrets(spark.read.parquet(f"{folder}/documents.parquet"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s.kind == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(written(F.col("base")), 256).alias("base_sha256"),
        written(F.concat("base", "added")).alias("spans"),
        "n_live",
        "n_examples",
    )
