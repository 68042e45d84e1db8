"""A probabilistic suffix tree over words, learnt from a corpus and kept as one table.

A text is a series of words and one end.  What comes next depends on the
longest known context: the last words, up to ``DEPTH`` of them (the end of the
text before counts as one).  A context is known if it occurs ``LEAST`` times
and if what follows it differs from what the next shorter context predicts by
more than chance explains.  Both are absolute, so the tree grows with the
corpus.  After a context of ``c`` occurrences, a word that followed it ``n``
times has the chance

    (max(n - DISCOUNT, 0) + held_back * shorter) / c

where ``held_back`` is what the discounts add up to and ``shorter`` the chance
by the next shorter context.  The root's chances are those of the word
frequencies, so the chances after any context add up to one.

In logarithms, a text's score is the root's score plus one gain for every
known context and one for every known series of a context and its next word.
The tree is therefore a table of keys and gains; scoring looks keys up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.arrow_words import long_keys, pieces, split_words, word_hashes
from flowlens.llm.key_blocks import from_blocks, to_blocks
from flowlens.session import passing_tables

#: Writes a table under a label and gives the copy.
Keep = Callable[[DataFrame, str], DataFrame]

DEPTH = 2
LEAST = 32
DISCOUNT = 1
#: The key of a text's end.
END = 0x5EED0E0D
#: Tasks get the keys they may need as this many bits.  Keys that share a bit are
#: told apart by a join, so a full table costs time, not results.
FILTER_BITS = 28
#: Counts gathered in a task before they are passed on.
HELD_COUNTS = 4_000_000
#: Blocks in a batch; a batch is in memory several times on its way.
BLOCKS_AT_ONCE = 16


def token_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word keys of all texts, each text between two ends, and where each begins."""
    words = split_words(texts, lower=True)
    first = words.first + 2 * np.arange(len(words.first))
    stream = np.full(first[-1], END, np.uint64)
    text_of = np.repeat(np.arange(len(texts)), np.diff(words.first))
    stream[np.arange(len(words.starts)) + 2 * text_of + 1] = word_hashes(words)
    return stream, first


def series_keys(stream: np.ndarray, length: int) -> np.ndarray:
    """A key for every ``length`` consecutive tokens: one token's is its own, longer ones grow as in `grown`."""
    keys = stream[: max(len(stream) - length + 1, 0)]
    for i in range(1, length):
        keys = ((keys << np.uint64(1)) | (keys >> np.uint64(63))) ^ stream[i : i + len(keys)]
    return keys


def grown(context: Column, word: Column) -> Column:
    """The key of a context followed by a word."""
    return F.shiftleft(context, 1).bitwiseOR(F.shiftrightunsigned(context, 63)).bitwiseXOR(word)


def key_filter(keys: DataFrame) -> np.ndarray:
    """The column ``key`` as a table of 2 ** ``FILTER_BITS`` bits."""
    cell = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    bit = F.expr("shiftleft(1L, cast(cell & 63 as int))")
    rows = (
        keys.select(cell.alias("cell"))
        .groupBy(F.shiftright("cell", 6).cast("int").alias("at"))
        .agg(F.bit_or(bit).alias("bits"))
        .toArrow()
    )
    out = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    out[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return out.view(np.uint64)


def may_have(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    cell = keys >> np.uint64(64 - FILTER_BITS)
    return (table[cell >> np.uint64(6)] >> (cell & np.uint64(63))) & np.uint64(1) == 1


def _summed(columns: list[np.ndarray], counts: np.ndarray) -> list[np.ndarray]:
    """Distinct rows of ``columns``, told apart and sorted by the last of them, and their summed counts."""
    order = np.argsort(columns[-1])
    last = columns[-1][order]
    first = np.flatnonzero(np.diff(last, prepend=~last[:1]))
    return [*(c[order[first]] for c in columns), np.add.reduceat(counts[order], first) if len(first) else counts]


def _counts(batches: Iterable[pa.RecordBatch], length: int, contexts: np.ndarray | None = None) -> Iterator[list[np.ndarray]]:
    """How often words follow contexts of ``length`` words, some millions at a time.

    Arrays: the context's last word, its last two and so on up to ``length - 1``;
    the word that follows; the key of context and word, ascending; the count.
    Only contexts in the table of bits ``contexts`` are counted; length 0 needs none.
    """
    held: list[list[np.ndarray]] = []

    def passed_on() -> list[np.ndarray]:
        columns = []
        while held[0]:  # column by column, so that memory has only one of them twice
            columns.insert(0, np.concatenate([h.pop() for h in held]))
        held.clear()
        return _summed(columns[:-1], columns[-1])

    for piece in pieces(batches):
        stream, first = token_stream(piece["text"])
        inside = np.ones(len(stream), bool)  # next words that have a whole context in their text
        for back in range(max(length, 1)):
            inside[np.minimum(first[:-1] + back, first[1:] - 1)] = False
        inside[first[1:] - 1] = np.diff(first) > max(length, 1)
        at = np.flatnonzero(inside)
        if length:
            at = at[may_have(contexts, series_keys(stream, length)[at - length])]
        shorter = [series_keys(stream, k)[at - k] for k in range(1, length)]
        whole = series_keys(stream, length + 1)[at - length]
        held.append(_summed([*shorter, stream[at], whole], np.ones(len(at), np.int64)))
        del stream, inside, at, shorter, whole
        if sum(len(h[0]) for h in held) > HELD_COUNTS:
            yield passed_on()
    if held:
        yield passed_on()


def word_counts(docs: DataFrame) -> DataFrame:
    """Every word's ``key`` and its occurrences ``n``; the end of each text counts as a word."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, n in _counts(batches, 0):
            yield pa.RecordBatch.from_arrays([long_keys(words), pa.array(n)], ["key", "n"])

    return docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def followers(docs: DataFrame, length: int, candidates: DataFrame, blocks: int) -> DataFrame:
    """The words that follow contexts of ``length`` words more than ``DISCOUNT`` times: ``c1`` to ``c<length>``, ``word`` and ``n``.

    ``c1`` is the context's last word, ``c2`` its last two, and so on.
    Contexts whose ``key`` isn't among ``candidates`` are left out, but for a few.
    """
    sent = docs.sparkSession.sparkContext.broadcast(key_filter(candidates))
    columns = [*(f"c{k}" for k in range(1, length)), "word"]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *values, whole, n in _counts(batches, length, sent.value):
            table = pa.table(to_blocks(whole, [*values, n], blocks), ["block", "whole", *columns, "n"])
            del values, whole, n
            yield from table.to_batches(max_chunksize=BLOCKS_AT_ONCE)

    def total(table: pa.Table) -> pa.Table:
        whole, *values, n = from_blocks(table["whole"], [*((table[c], np.uint64) for c in columns), (table["n"], np.int64)])
        *values, whole, n = _summed([*values, whole], n)
        often = n > DISCOUNT
        *shorter, word, whole = [v[often] for v in [*values, whole]]
        context = whole ^ word  # undoes what `series_keys` does for the last word
        context = (context >> np.uint64(1)) | (context << np.uint64(63))
        return pa.table([*map(long_keys, [*shorter, context, word]), pa.array(n[often])], [*(f"c{k}" for k in range(1, length + 1)), "word", "n"])

    sums = ", ".join(f"{c} binary" for c in ["whole", *columns, "n"])
    rows = ", ".join(f"{c} long" for c in [*(f"c{k}" for k in range(1, length + 1)), "word", "n"])
    return docs.select("text").mapInArrow(count, f"block int, {sums}").groupBy("block").applyInArrow(total, rows)


def learn_level(
    docs: DataFrame, length: int, candidates: DataFrame, words: DataFrame, gains: DataFrame | None, blocks: int, keep: Keep
) -> DataFrame:
    """Known contexts of ``length`` words and the series they begin: ``key``, ``n``, ``gain`` and ``is_series``.

    ``candidates`` has the ``key`` and the occurrences ``n`` of every context
    that is common enough, ``words`` the root's ``chance`` of each word
    ``key``, and ``gains`` what was learnt of shorter contexts.  Rows whose
    ``gain`` is null are common series of contexts that aren't known; they can
    still begin longer ones.  ``keep`` writes the result.
    """
    with passing_tables(docs.sparkSession) as kept:
        names = [f"c{k}" for k in range(1, length + 1)]
        context = names[-1]
        found = kept(followers(docs, length, candidates, blocks), "followers")
        # a word follows every context, so those that the discount leaves nothing are the rest of its occurrences
        held_back = F.col("c") - F.col("often") + DISCOUNT * F.col("kinds")
        totals = kept(
            found.groupBy(F.col(context).alias("context"))
            .agg(F.sum("n").alias("often"), F.count("*").alias("kinds"))
            .join(candidates.select(F.col("key").alias("context"), F.col("n").alias("c")), "context")
            .select("context", "c", "kinds", held_back.alias("held_back")),
            "totals",
        )
        rows = found.join(words.where(F.col("n") > DISCOUNT).select(F.col("key").alias("word"), "chance"), "word")
        for shorter in names[:-1]:
            for is_series, key in ((False, F.col(shorter)), (True, grown(F.col(shorter), F.col("word")))):
                known = gains.where((F.col("is_series") == is_series) & F.col("gain").isNotNull())
                known = known.select(F.col("key").alias("known"), F.col("gain").alias("more"))
                rows = rows.join(known, key == F.col("known"), "left")
                rows = rows.withColumn("chance", F.col("chance") * F.pow(F.lit(10.0), F.coalesce("more", F.lit(0.0))))
                rows = rows.drop("known", "more")
        gain = F.log10(1 + (F.col("n") - DISCOUNT) / (F.col("held_back") * F.col("chance")))
        rows = (
            rows.withColumnRenamed(context, "context")
            .join(totals.select("context", "held_back"), "context")
            .select("context", grown(F.col("context"), F.col("word")).alias("key"), "n", gain.alias("gain"))
        )
        rows = kept(rows, "follower-gains")
        fallback = F.log10(F.col("held_back") / F.col("c"))
        surprise = F.log(F.lit(10.0)) * (F.col("c") * fallback + F.col("gains"))
        contexts = kept(
            rows.groupBy("context")
            .agg(F.sum(F.col("n") * F.col("gain")).alias("gains"))
            .join(totals, "context")
            .where(surprise > 0.5 * F.col("kinds") * F.log("c"))
            .select("context", F.col("c").alias("n"), fallback.alias("gain")),
            "known-contexts",
        )
        is_known = contexts.select("context", F.lit(True).alias("known"))
        series = rows.join(is_known, "context", "left").select(
            "key", "n", F.when(F.col("known"), F.col("gain")).alias("gain"), F.lit(True).alias("is_series")
        )
        level = contexts.select(F.col("context").alias("key"), "n", "gain", F.lit(False).alias("is_series")).unionByName(
            series.where(F.col("gain").isNotNull() | (F.col("n") >= LEAST))
        )
        return keep(level, "tree-level")


def learn_gains(docs: DataFrame, words: DataFrame, blocks: int, keep: Keep) -> DataFrame:
    """The tree of ``docs``: ``key``, occurrences ``n`` and ``gain``; a key can have two rows, whose gains add up.

    ``words`` has ``key``, ``n`` and ``chance``; ``blocks`` says in how many parts followers
    are counted, and ``keep`` writes what is learnt of each length.
    """
    common, gains = words, None
    for length in range(1, DEPTH + 1):
        level = learn_level(docs, length, common.where(F.col("n") >= LEAST).select("key", "n"), words, gains, blocks, keep)
        common = level.where("is_series")
        gains = level if gains is None else gains.unionByName(level)
    return gains.where("gain IS NOT NULL").select("key", "n", "gain")
