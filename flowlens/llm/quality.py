"""Quality rules whose cutoffs are certified on labelled documents.

Each rule rejects documents in which some measured share (symbols, capitals,
repeated lines, repeated words) exceeds a cutoff.  A cutoff is used only if
labelled good documents prove, with an exact binomial bound, that it rejects
at most a given share of good documents of the same stratum (the language).
The error probability is divided by the number of tests made, so all chosen
cutoffs hold together with the stated confidence.  A stratum with too few
labels to prove anything keeps its documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.text_columns import UPPER, WORD_BREAKS, count_chars, words
from flowlens.session import stored

SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Rule name and the share it limits; every share lies between 0 and 1.
RULES = {
    "symbols": lambda m: m.n_symbols / F.greatest(m.word_chars, F.lit(1)),
    "capitals": lambda m: m.n_upper / F.greatest(m.word_chars, F.lit(1)),
    "repeated_lines": lambda m: m.n_dup_lines / F.greatest(m.n_lines, F.lit(1)),
    "repeated_words": lambda m: m.n_repeat_words / F.greatest(m.n_words, F.lit(1)),
}
CUTOFFS = (0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.5)


def _joined(hashes: Column, step: int) -> Column:
    """One hash for each element and the one ``step`` places on."""
    pairs = F.zip_with(hashes, F.slice(hashes, step + 1, F.size(hashes) + 1), lambda a, b: F.xxhash64(a, b))
    return F.slice(pairs, 1, F.greatest(F.size(hashes) - step, F.lit(0)))


def measured(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``docs`` as two structs: ``doc``, its columns (those of ``keep``, or all), and ``m``, its measures.

    Null text counts as empty and has zeros.  ``n_repeat_words`` counts the
    words in 8-word windows found twice or more in the same text, the first
    included: the windows are hashed, equal ones brought together by a sort
    within the row, and every repeated position adds the words up to the next
    one, 8 at most.  Texts without a repeated window skip the sort.
    """
    body = F.coalesce("body", F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.length(F.translate(line, WORD_BREAKS, "")) > 0)
    solid = F.translate(body, WORD_BREAKS, "")
    nothing = F.struct(F.lit(None).cast("bigint").alias("h"), F.lit(None).cast("int").alias("i"))
    kept = ["doc", "n_words", "counts"]
    return (
        docs.select(F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("doc"), F.col("text").alias("body"))
        .select("doc", words(body).alias("words"), lines.alias("lines"), solid.alias("solid"))
        .select(
            "doc",
            F.size("words").cast("long").alias("n_words"),
            F.transform("words", lambda w: F.xxhash64(w)).alias("h1"),
            F.struct(
                F.length("solid").cast("long").alias("word_chars"),
                count_chars(F.col("solid"), SYMBOLS).cast("long").alias("n_symbols"),
                count_chars(F.col("solid"), UPPER).cast("long").alias("n_upper"),
                F.size("lines").cast("long").alias("n_lines"),
                (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            ).alias("counts"),
        )
        .select(*kept, _joined(F.col("h1"), 1).alias("h2"))
        .select(*kept, _joined(F.col("h2"), 2).alias("h4"))
        .select(*kept, _joined(F.col("h4"), 4).alias("h8"))
        .select(
            *kept,
            F.when(
                F.size(F.array_distinct("h8")) < F.size("h8"),
                F.array_sort(F.transform("h8", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
            ).alias("placed"),
        )
        .select(
            *kept,
            F.zip_with("placed", F.slice("placed", 2, F.size("placed")), lambda a, b: a.h == b.h).alias("as_next"),
            F.transform("placed", lambda x: x.i).alias("at"),
        )
        .select(
            *kept,
            F.zip_with(
                F.zip_with("at", "as_next", lambda i, s: F.struct(i.alias("i"), s.alias("s"))),
                F.concat(F.array(F.lit(False)), F.slice("as_next", 1, F.size("as_next") - 1)),
                lambda x, before: F.when(F.coalesce(x.s, F.lit(False)) | before, x.i),
            ).alias("twice"),
        )
        .select(*kept, F.array_sort(F.array_compact("twice")).alias("starts"))
        .select(
            "doc",
            "n_words",
            "counts",
            F.aggregate(
                F.zip_with(
                    "starts",
                    F.slice("starts", 2, F.size("starts")),
                    lambda i, j: F.least(F.lit(8), F.coalesce(j - i, F.lit(8))),
                ),
                F.lit(0).cast("long"),
                lambda total, n: total + n,
            ).alias("repeats"),
        )
        .select(
            "doc",
            # a generator keeps filters on the measures above it; pushed below, they would repeat every step
            F.explode(
                F.array(F.struct("n_words", "counts.*", F.coalesce("repeats", F.lit(0)).alias("n_repeat_words")))
            ).alias("m"),
        )
    )


def base_failed(m: Column) -> Column:
    """Too short to judge, or more than 30% of the words repeat within the text."""
    return (m.n_words < 20) | (100 * m.n_repeat_words > 30 * m.n_words)


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """P(at most ``k`` successes in ``n`` trials of chance ``p``), summed term by term in log space."""
    first = n * F.log(F.lit(1.0 - p))
    odds = F.log(F.lit(p / (1.0 - p)))
    terms = F.aggregate(
        F.sequence(F.lit(1).cast("long"), F.greatest(k, F.lit(1))),
        F.struct(first.alias("log_term"), F.exp(first).alias("total")),
        lambda s, i: F.struct(
            (s.log_term + F.log((n - i + 1) / i) + odds).alias("log_term"),
            (s.total + F.exp(s.log_term + F.log((n - i + 1) / i) + odds)).alias("total"),
        ),
        lambda s: s.total,
    )
    return F.when(k == 0, F.exp(first)).when(k >= n, F.lit(1.0)).otherwise(terms)


def certified_cutoffs(
    labelled: DataFrame, max_false_rejection: float = 0.05, error: float = 0.05
) -> DataFrame:
    """Per stratum, a column for each rule with its cutoff, or null where none is proven useful.

    ``labelled`` has ``stratum``, ``good`` (boolean) and a column of shares for
    each rule.  The allowed false rejection is split evenly over the rules, so
    it holds for all of them together; the cutoffs tried are fixed
    beforehand, so every labelled document is a holdout.  Among certified
    cutoffs the one that rejects most bad documents beyond the good ones it
    costs is taken, the loosest on a tie.
    """
    limit = max_false_rejection / len(RULES)
    shares = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("share")) for r in RULES])
    counts = (
        labelled.select("stratum", "good", F.explode(shares).alias("s"))
        .select("stratum", "good", "s.rule", "s.share", F.explode(F.array(*map(F.lit, CUTOFFS))).alias("cutoff"))
        .groupBy("stratum", "rule", "cutoff")
        .agg(
            F.count_if("good").alias("n_good"),
            F.count_if(F.col("good") & (F.col("share") > F.col("cutoff"))).alias("good_rejected"),
            F.count_if(~F.col("good") & (F.col("share") > F.col("cutoff"))).alias("bad_rejected"),
        )
    )
    tests = counts.agg(F.count("*").alias("n_tests"))
    gain = F.col("bad_rejected") - F.col("good_rejected")
    safe = (F.col("good_rejected") < limit * F.col("n_good")) & (
        binomial_cdf(F.col("good_rejected"), F.col("n_good"), limit) <= error / F.col("n_tests")
    )
    return (
        counts.crossJoin(F.broadcast(tests))
        .where(safe & (gain > 0))
        .groupBy("stratum")
        .pivot("rule", list(RULES))
        .agg(F.max_by("cutoff", F.struct(gain, F.col("cutoff"))))
    )


def _stratum(m_or_doc: Column, column: str) -> Column:
    return F.coalesce(m_or_doc[column].cast("string"), F.lit(""))


def judged(rows: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``failed`` (the fixed rules) and ``kept`` (fixed and certified rules) to measured rows.

    ``labels`` has ``doc_id`` and ``quality`` (1 is good); null ids and labels
    are ignored, and an id labelled twice counts as good only if it always is.
    """
    truth = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("good"))
    )
    m = F.col("m")
    labelled = (
        rows.where(~base_failed(m))
        .select(F.col("doc.doc_id").alias("doc_id"), _stratum(F.col("doc"), stratum).alias("stratum"),
                *[share(m).alias(rule) for rule, share in RULES.items()])
        .join(truth, "doc_id")
    )
    cutoffs = stored(certified_cutoffs(labelled), "quality-cutoffs")
    over = reduce(
        lambda a, b: a | b, [F.coalesce(share(m) > F.col(f"cut.{rule}"), F.lit(False)) for rule, share in RULES.items()]
    )
    return (
        rows.join(cutoffs.alias("cut"), _stratum(F.col("doc"), stratum) == F.col("cut.stratum"), "left")
        .select("doc", "m", base_failed(m).alias("failed"), (~base_failed(m) & ~over).alias("kept"))
    )


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, its measures, ``base_failed`` and ``kept``.

    Repeated rows and ids are judged each by itself.  Texts are read once: the
    measures are stored and used both to certify cutoffs and to judge.
    """
    rows = stored(measured(docs, ["doc_id", "lang"]), "quality-measures")
    return judged(rows, labels).select(
        "doc.doc_id", *[f"m.{c}" for c in MEASURES], F.col("failed").alias("base_failed"), "kept"
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass every rule, with all their columns."""
    return judged(measured(docs), labels).where("kept").select("doc.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document, with cutoffs certified on the labels."""
    return quality_report(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
