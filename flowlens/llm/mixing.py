"""Mix sources to tempered weights by repeating or thinning whole blocks of documents.

A source's weight is its share of words raised to an exponent and normalised.
Exponent 1 keeps the natural mix and 0 makes all sources equal.  The exponent
is found by bisection: the flattest mix in which no source is repeated more
than a limit allows, or the one that reaches a target entropy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.llm.text_columns import words
from flowlens.session import stored

BLOCKS = 1024
STEPS = 50
#: A pass that ends this close to its end, as a share of the source, is whole.
NEARLY = 1e-9


def _entropy(bins: Column, exponent: Column) -> Column:
    """Entropy in nats of the mix that ``exponent`` gives."""
    zero = F.lit(0.0)
    total = F.aggregate(bins, zero, lambda s, x: s + x.sources * F.exp(exponent * x.log_share))
    inner = F.aggregate(
        bins, zero, lambda s, x: s + x.sources * F.exp(exponent * x.log_share) * exponent * x.log_share
    )
    return F.log(total) - inner / total


def temperature(shares: DataFrame, max_repeats: float | None = None, entropy: float | None = None) -> DataFrame:
    """One row with ``exponent``, between 0 and 1, bisected to the limit or the target.

    ``shares`` has ``log_share`` per source.  Sources are first counted in bins
    of 1/64 of a nat, so the row that is bisected stays small for any number
    of sources.  With an entropy beyond reach the nearest end is taken.
    """
    binned = (
        shares.groupBy((F.round(F.col("log_share") * 64) / 64).alias("log_share"))
        .agg(F.count("*").alias("sources"), F.min(shares.log_share).alias("least"), F.max(shares.log_share).alias("most"))
        .agg(
            F.collect_list(F.struct("log_share", "sources")).alias("bins"),
            (F.max("most") - F.min("least")).alias("spread"),
        )
    )
    bins = F.col("bins")

    def too_flat(exponent: Column) -> Column:
        if entropy is not None:
            return _entropy(bins, exponent) > entropy
        # uses of the smallest source when the largest is used once
        return F.exp((1 - exponent) * F.col("spread")) > max_repeats

    def halve(s: Column, _: Column) -> Column:
        middle = (s.low + s.high) / 2
        return F.struct(
            F.when(too_flat(middle), middle).otherwise(s.low).alias("low"),
            F.when(too_flat(middle), s.high).otherwise(middle).alias("high"),
        )

    ends = F.struct(F.lit(0.0).alias("low"), F.lit(1.0).alias("high"))
    found = F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), ends, halve, lambda s: s.high)
    return binned.select(F.when(F.size(bins) > 0, found).alias("exponent"))


def mixing_plan(
    sizes: DataFrame, max_repeats: float = 2.0, entropy: float | None = None, budget: int | None = None
) -> DataFrame:
    """Per source: ``weight``, whole passes ``passes`` and ``part_words`` more words of one more pass.

    ``sizes`` has ``source`` and ``n_words``.  ``budget`` is the number of words
    wanted in all; unset, it is the least that uses every source whole.
    """
    total = sizes.agg(F.sum("n_words").alias("all_words"))
    shares = sizes.crossJoin(F.broadcast(total)).select(
        "source", "n_words", F.log(F.col("n_words") / F.col("all_words")).alias("log_share")
    )
    weighed = shares.crossJoin(F.broadcast(temperature(shares, max_repeats, entropy))).select(
        "source", "n_words", F.exp(F.col("exponent") * F.col("log_share")).alias("power")
    )
    sums = weighed.agg(F.sum("power").alias("powers"), F.max(F.col("n_words") / F.col("power")).alias("scale"))
    wanted = F.col("power") * (F.col("scale") if budget is None else F.lit(float(budget)) / F.col("powers"))
    passes = F.floor(wanted / F.col("n_words") + NEARLY)
    return weighed.crossJoin(F.broadcast(sums)).select(
        "source",
        (F.col("power") / F.col("powers")).alias("weight"),
        passes.alias("passes"),
        F.when(wanted / F.col("n_words") - passes > NEARLY, wanted - passes * F.col("n_words")).otherwise(0.0).alias("part_words"),
    )


def position(doc: Column, pass_: Column) -> Column:
    """Where a document with the hash ``doc`` comes in a pass: by its block's place, then by its own hash."""
    block = F.xxhash64(F.pmod(doc, F.lit(BLOCKS)), pass_)
    return F.shiftleft(F.pmod(block, F.lit(1 << 20)), 40) + F.pmod(F.shiftright(doc, 10), F.lit(1 << 40))


def last_positions(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Per source that ends within a pass: ``last``, the position of the last document that its budget takes.

    Words are summed by block first, then by 1,024th of the block in which the
    budget ends, and by document only there.  The last document may go over the budget.
    """
    part = plan.where("part_words > 0").select("source", "passes", F.col("part_words").alias("left"))
    rows = sized.join(part, "source").select("source", "left", "n_words", position(F.col("doc"), F.col("passes")).alias("at"))
    earlier = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    for bits in (40, 30, 0):
        step = F.shiftright("at", bits)
        steps = rows.groupBy("source", "left", step.alias("step")).agg(F.sum("n_words").alias("n"))
        steps = steps.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).where("before < left")
        ends = steps.groupBy("source").agg(F.max(F.struct("step", "before")).alias("end"))
        ends = stored(ends.select("source", "end.*"), "budget-ends")
        rows = rows.join(ends, "source").where(step == F.col("step")).select(
            "source", (F.col("left") - F.col("before")).alias("left"), "n_words", "at")
    return ends.select("source", F.col("step").alias("last"))


def mixed(docs: DataFrame, **targets) -> DataFrame:
    """``docs`` repeated or thinned to the tempered mix: the row as ``doc``, with ``pass`` and ``position``.

    Each document falls in one of 1,024 blocks by a hash of its id and text.
    Every pass over a source takes the blocks in an order of its own, and the last
    one stops at the document in which the budget ends.  So every source keeps a
    document at least, and none is sorted in one task.  A null source is a source of its
    own; documents without words count as one word.  Rows that are equal in id
    and text stay together.  ``position`` orders a pass.  ``targets`` are those of
    :func:`mixing_plan`.
    """
    source = F.coalesce(F.col("source").cast("string"), F.lit(""))
    n_words = F.greatest(F.size(words(F.col("text"))), F.lit(1)).cast("long")
    sized = docs.select(source.alias("source"), F.xxhash64("doc_id", "text").alias("doc"), n_words.alias("n_words"))
    sized = stored(sized, "document-sizes")
    plan = stored(mixing_plan(sized.groupBy("source").agg(F.sum("n_words").alias("n_words")), **targets), "mixing-plan")
    plan = stored(plan.join(last_positions(sized, plan), "source", "left"), "mixing-ends")
    at = position(F.xxhash64("doc.doc_id", "doc.text"), F.col("pass"))
    return (
        docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), source.alias("mix_source"))
        .join(plan.withColumnRenamed("source", "mix_source"), "mix_source")
        .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("passes"))).alias("pass"))
        .select("doc", "weight", "passes", "last", "pass", at.alias("position"))
        .where((F.col("pass") < F.col("passes")) | (F.col("position") <= F.col("last")))
        .select("doc", "weight", "pass", "position")
    )


def mix_sources(docs: DataFrame, **targets) -> DataFrame:
    """The rows of the mix with the columns of ``docs``; repeated documents appear once per pass."""
    return mixed(docs, **targets).select("doc.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every use of every document in the flattest mix that repeats no source more than twice."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mixed(docs).select("doc.doc_id", "doc.source", "weight", "pass", "position")
