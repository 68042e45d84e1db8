"""Score documents with a suffix tree learnt from the corpus, beside a word-frequency baseline."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.executor_code import ship_by_value
from flowlens.llm.arrow_words import pieces, whole_windows
from flowlens.llm.key_blocks import block_column, block_keys, packed, to_blocks, unpacked
from flowlens.llm.suffix_tree import (
    BLOCKS_AT_ONCE,
    DEPTH,
    HELD_COUNTS,
    key_filter,
    learn_gains,
    may_have,
    series_keys,
    token_stream,
    word_counts,
)
from flowlens.session import passing_tables, stored

#: Keys above this share of all tokens are sent to every task: at most 4 million of each length.
COMMON_SHARE = 2.5e-7
#: Tokens, or bytes of text, for each block of keys that is counted or looked up at once.
BLOCK_TOKENS, BLOCK_BYTES = 1_000_000, 8_000_000
#: What the model has for a key, and a text for all of its keys.
SUMS = ["known", "base", "gain"]
#: Texts go in sets.  A row is either a text or, with ``rows``, says which texts of its set a block of keys or sums is for.
SCORED = pa.schema(
    [*((c, pa.int64()) for c in ("set", "row", "doc_id", "n_tokens")), *((c, pa.float64()) for c in SUMS), ("rows", pa.binary()), ("packed", pa.binary())]
)
SCORED_SQL = "set long, row long, doc_id long, n_tokens long, known double, base double, gain double, rows binary, packed binary"


class Model(NamedTuple):
    """What the corpus taught.

    ``table`` has a row for every word and every known series of words: its
    ``key``, its occurrences ``n``, 1 in ``known`` if it is a word, and what it
    adds to the base score (``base``) and to the tree's (``gain``) beyond the
    score ``unseen`` of a word that the corpus doesn't have.
    """

    n_tokens: int
    unseen: float
    table: DataFrame


def learn(texts: DataFrame) -> Model:
    """Count all words of ``texts`` (column ``text``) and learn the contexts that tell what comes next."""
    ship_by_value()
    with passing_tables(texts.sparkSession) as kept:
        words = kept(word_counts(texts), "word-counts")
        n_tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        chances = n_tokens + 0.1 * (distinct + 1)
        gains = learn_gains(texts, words.withColumn("chance", (F.col("n") + 0.1) / chances), 1 + n_tokens // BLOCK_TOKENS, kept)
        base = F.log10((F.col("n") + 0.1) / 0.1)
        table = (
            words.select("key", "n", F.lit(1).alias("known"), base.alias("base"), F.lit(0.0).alias("gain"))
            .unionByName(gains.select("key", "n", F.lit(0).alias("known"), F.lit(0.0).alias("base"), "gain"))
            .groupBy("key")
            .agg(F.max("n").alias("n"), F.max("known").alias("known"), F.sum("base").alias("base"), F.sum("gain").alias("gain"))
        )
        return Model(n_tokens, float(np.log10(0.1 / chances)), stored(table, "language-model"))


def _scored(**columns: pa.Array) -> pa.Table:
    """A table of ``SCORED``; columns that aren't given are null."""
    n = len(next(iter(columns.values())))
    return pa.table([columns.get(f.name, pa.nulls(n, f.type)) for f in SCORED], schema=SCORED)


def _places(known: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ascending ``known`` keys have each of ``keys``, and whether they do."""
    at = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
    return at, known[at] == keys if len(known) else np.zeros(len(keys), bool)


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every row.

    Common keys are looked up in a table that every task has.  The rest travel
    in blocks to the part of the model that has them; sums for each text come
    back in blocks as well, never more of them than keys were sent.
    Null text counts as empty: one end.  Repeated rows are scored each by itself.
    """
    ship_by_value()
    least = model.n_tokens * COMMON_SHARE
    with passing_tables(docs.sparkSession):
        common = model.table.where(F.col("n") >= least).toArrow()
        every = key_filter(model.table)
    keys = common["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    values = [common[c].to_numpy()[order].astype(np.float64) for c in SUMS]
    sent = docs.sparkSession.sparkContext.broadcast((keys[order], values, every))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + max(size // BLOCK_BYTES, model.n_tokens // BLOCK_TOKENS)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, values, every = sent.value
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size, number = 0, None

        def rare() -> Iterator[pa.RecordBatch]:
            keys, rows = [np.concatenate(x) for x in zip(*held)]
            held.clear()
            order = np.argsort(keys)
            block, keys, rows = to_blocks(keys[order], [rows[order]], blocks)
            found = _scored(set=pa.array(np.full(len(block), number, np.int64)), rows=rows, packed=keys)
            yield from found.append_column("block", block).to_batches(max_chunksize=BLOCKS_AT_ONCE)

        for piece in pieces(batches):
            stream, first = token_stream(piece["text"])
            text_of = np.repeat(np.arange(piece.num_rows), np.diff(first))
            rows = piece["row"].to_numpy()
            number = rows[0] if number is None else number
            sums = np.zeros((3, piece.num_rows))
            for length in range(1, DEPTH + 2):
                # the end before a text stands for the one that closes it, so single tokens leave it out
                starts = np.setdiff1d(np.arange(len(stream)), first[:-1]) if length == 1 else whole_windows(first, length)
                series = series_keys(stream, length)[starts]
                maybe = may_have(every, series)
                series, owners = series[maybe], text_of[starts[maybe]]
                at, found = _places(common, series)
                for i, value in enumerate(values):
                    sums[i] += np.bincount(owners[found], value[at[found]], minlength=piece.num_rows)
                held.append((series[~found], rows[owners[~found]]))
                size += len(held[-1][0])
            texts = _scored(
                set=pa.array(np.full(len(rows), number)),
                row=piece["row"],
                doc_id=piece["doc_id"],
                n_tokens=pa.array(np.diff(first) - 1),
                **dict(zip(SUMS, map(pa.array, sums))),
            )
            yield from texts.append_column("block", pa.array((np.arange(len(rows)) % blocks).astype(np.int32))).to_batches()
            size += len(rows)
            if size > HELD_COUNTS:
                yield from rare()
                size, number = 0, None
        if held:
            yield from rare()

    def look_up(asked: pa.Table, part: pa.Table) -> pa.Table:
        """Texts as they are, and instead of each block of keys what they add up to for each text."""
        is_text = pa.compute.is_null(asked["rows"])
        texts, asked = asked.filter(is_text), asked.filter(pa.compute.invert(is_text))
        known = part["key"].to_numpy().view(np.uint64)
        order = np.argsort(known)
        known, values = known[order], [part[c].to_numpy()[order].astype(np.float64) for c in SUMS]
        rows, sums = [], []
        for keys, owners in zip(asked["packed"].to_pylist(), asked["rows"].to_pylist()):
            at, found = _places(known, block_keys(keys))
            owners, place = np.unique(unpacked(owners, np.int64)[found], return_inverse=True)
            rows.append(packed(owners))
            sums.append(packed(np.concatenate([np.bincount(place, v[at[found]], minlength=len(owners)) for v in values])))
        answers = _scored(set=asked["set"], rows=pa.array(rows, pa.binary()), packed=pa.array(sums, pa.binary()))
        return pa.concat_tables([texts.select(SCORED.names).cast(SCORED), answers])

    def total(part: pa.Table) -> pa.Table:
        """The texts of one set with all their sums."""
        is_text = pa.compute.is_null(part["rows"])
        texts, answers = part.filter(is_text).sort_by("row"), part.filter(pa.compute.invert(is_text))
        row = texts["row"].to_numpy()
        sums = np.array([texts[c].to_numpy() for c in SUMS])
        for rows, more in zip(answers["rows"].to_pylist(), answers["packed"].to_pylist()):
            sums[:, np.searchsorted(row, unpacked(rows, np.int64))] += unpacked(more, np.float64).reshape(3, -1)
        return pa.table([texts["doc_id"], texts["n_tokens"], *sums], ["doc_id", "n_tokens", *SUMS])

    rest = model.table.where(F.col("n") < least).select(block_column(F.col("key"), blocks).alias("block"), "key", *SUMS)
    base = F.col("n_tokens") * F.lit(model.unseen) + F.col("base")
    return (
        docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
        .mapInArrow(score, f"{SCORED_SQL}, block int")
        .groupBy("block")
        .cogroup(rest.groupBy("block"))
        .applyInArrow(look_up, SCORED_SQL)
        .groupBy("set")
        .applyInArrow(total, "doc_id long, n_tokens long, known double, base double, gain double")
        .select("doc_id", "n_tokens", F.col("known").cast("long").alias("n_known"), base.alias("base_score"), (base + F.col("gain")).alias("score"))
    )


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0, F.lit(False))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; ids whose CRC-32 ends in 0 teach nothing.  Null ids do teach."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = learn(docs.where(~_held_out(F.col("doc_id"))))
    return score_texts(docs, model).select(
        "doc_id",
        _held_out(F.col("doc_id")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
