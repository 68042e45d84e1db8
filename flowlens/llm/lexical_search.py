"""Rank documents for search items by the words they share (BM25 in whole numbers).

One pass over the texts writes an index of the items' terms: per document, its
length and how often it has each term.  The search reads that index in blocks of
documents.  In every block, an item's short posting lists are summed term by term
into accumulators.  These then count as one more posting list with a known
highest score, beside the long lists.  A document is looked at only if lists that
can lift it into the best ones hold it; the other lists, mostly those of very
common terms, are asked for such documents alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.executor_code import ship_by_value
from flowlens.llm.arrow_words import pieces, split_words, word_hashes
from flowlens.operators.ranking import top_n_per_group
from flowlens.session import stored

#: ASCII characters that end a term: all but digits and letters.
BREAKS = bytes(c for c in range(128) if not chr(c).isalnum())
TOP = 10
#: Items are searched for in blocks of about this many characters.
ITEM_CHARS = 1 << 20
#: Documents that are searched at a time.
BLOCK_DOCS = 4096
#: Lists with a smaller share of a block's documents are short.
SHORT_SHARE = 1 / 16

INDEX_SCHEMA = "doc_id long, n long, terms array<int>, counts array<int>"
FOUND_SCHEMA = "item long, doc_id long, score long"


class Items(NamedTuple):
    """Search items: their ids, the sorted hashes of all terms, and each item's terms with repeats."""

    ids: list[int]
    vocabulary: np.ndarray
    terms: list[tuple[np.ndarray, np.ndarray]]


class Corpus(NamedTuple):
    """Documents with a term, all their terms, and each term's weight."""

    docs: int
    length: int
    weights: np.ndarray


class Postings(NamedTuple):
    """Documents (numbers in a block) that hold a term, ascending, and what they score by it."""

    docs: np.ndarray
    scores: np.ndarray
    most: int


def item_blocks(items: DataFrame) -> Iterator[Items]:
    """The items in blocks of bounded size.  Texts that share an id make one item; null ids or texts make none."""
    rows = items.where("item_id IS NOT NULL AND text IS NOT NULL").groupBy(F.col("item_id").cast("long").alias("item_id"))
    rows = rows.agg(F.array_join(F.array_sort(F.collect_set("text")), " ").alias("text"))
    n = rows.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0] // ITEM_CHARS + 1
    for i in range(n):
        block = rows.where(F.pmod(F.xxhash64("item_id"), F.lit(n)) == i).toArrow().combine_chunks()
        if not block.num_rows:
            continue
        words = split_words(block["text"].combine_chunks(), lower=True, breaks=BREAKS)
        vocabulary, numbers = np.unique(word_hashes(words), return_inverse=True)
        terms = [np.unique(numbers[a:b], return_counts=True) for a, b in zip(words.first, words.first[1:])]
        yield Items(block["item_id"].to_pylist(), vocabulary, terms)


def indexed(batches: Iterable[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Length and counts of the vocabulary's terms for every text with a term."""
    for piece in pieces(batches):
        words = split_words(piece["text"], lower=True, breaks=BREAKS)
        hashes, lengths = word_hashes(words), np.diff(words.first)
        at = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
        known = vocabulary[at] == hashes if len(vocabulary) else np.zeros(len(hashes), bool)
        text_of = np.repeat(np.arange(len(lengths)), lengths)[known]
        pairs, counts = np.unique(text_of * max(len(vocabulary), 1) + at[known], return_counts=True)
        some = np.flatnonzero(lengths)
        begins = np.searchsorted(pairs, np.append(some, len(lengths)) * len(vocabulary)).astype(np.int32)
        lists = [pa.ListArray.from_arrays(begins, v.astype(np.int32)) for v in (pairs % max(len(vocabulary), 1), counts)]
        yield pa.RecordBatch.from_arrays(
            [piece["doc_id"].take(pa.array(some)), pa.array(lengths[some], pa.int64()), *lists],
            ["doc_id", "n", "terms", "counts"],
        )


def postings_of(block: pa.RecordBatch, corpus: Corpus) -> dict[int, Postings]:
    """The block's documents by term."""
    terms, counts = block["terms"], block["counts"]
    docs = np.repeat(np.arange(len(terms)), pa.compute.list_value_length(terms).to_numpy(zero_copy_only=False))
    terms, counts = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
    length = 25 + (75 * block["n"].to_numpy() * corpus.docs) // corpus.length
    scores = corpus.weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + 8 * length[docs]))
    order = np.argsort(terms, kind="stable")
    docs, scores = docs[order], scores[order]
    found, begins = np.unique(terms[order], return_index=True)
    most = np.maximum.reduceat(scores, begins) if len(begins) else begins
    ends = np.append(begins[1:], len(docs))
    return {int(t): Postings(docs[a:b], scores[a:b], int(m)) for t, a, b, m in zip(found, begins, ends, most)}


def summed(lists: list[Postings], size: int) -> Postings:
    """The lists added up document by document, as one list."""
    totals = np.zeros(size, np.int64)
    for one in lists:
        totals[one.docs] += one.scores
    docs = np.flatnonzero(totals)
    return Postings(docs, totals[docs], int(totals.max(initial=0)))


def candidates(lists: list[Postings], size: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that score at least ``least``, and maybe some that score less but more than 0, with full scores."""
    short = [one for one in lists if len(one.docs) < SHORT_SHARE * size]
    lists = sorted([summed(short, size), *(one for one in lists if len(one.docs) >= SHORT_SHARE * size)], key=lambda p: p.most)
    reach = np.cumsum([one.most for one in lists])  # what a document can score by a list and all before it
    first = int(np.searchsorted(reach, max(least, 1)))  # documents in none of the lists from here on score too little
    together = summed(lists[first:], size)
    docs, scores = together.docs, together.scores
    for i in reversed(range(first)):
        able = scores + reach[i] >= least
        docs, scores = docs[able], scores[able]
        if not len(docs):
            break
        at = np.minimum(np.searchsorted(lists[i].docs, docs), len(lists[i].docs) - 1)
        if len(lists[i].docs):
            scores = scores + np.where(lists[i].docs[at] == docs, lists[i].scores[at], 0)
    return docs, scores


class Best:
    """The ``top`` best documents of an item so far; equal scores by ascending id."""

    def __init__(self, top: int):
        self.top = top
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """The score a document needs to get in."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        enough = scores >= self.least
        ids, scores = np.append(self.ids, ids[enough]), np.append(self.scores, scores[enough])
        order = np.lexsort((ids, -scores))[: self.top]
        self.ids, self.scores = ids[order], scores[order]


def searched(batches: Iterable[pa.RecordBatch], items: Items, corpus: Corpus, top: int) -> Iterator[pa.RecordBatch]:
    """Each item's best documents among the indexed ones in ``batches``."""
    best = [Best(top) for _ in items.ids]
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_DOCS):
            block = batch.slice(start, BLOCK_DOCS)
            ids, postings = block["doc_id"].to_numpy(), postings_of(block, corpus)
            for found, (terms, repeats) in zip(best, items.terms):
                lists = [
                    Postings(p.docs, p.scores * n, p.most * n)
                    for t, n in zip(terms.tolist(), repeats.tolist())
                    if (p := postings.get(t))
                ]
                if lists and sum(one.most for one in lists) >= found.least:
                    docs, scores = candidates(lists, block.num_rows, found.least)
                    found.add(ids[docs], scores)
    sizes = [len(b.ids) for b in best]
    if sum(sizes):
        columns = [np.repeat(items.ids, sizes), np.concatenate([b.ids for b in best]), np.concatenate([b.scores for b in best])]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "doc_id", "score"])


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents of every item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are ignored.  Terms are runs of digits, letters and characters
    beyond ASCII; case of A-Z doesn't matter.  A term scores more the fewer
    documents have it, the more often it occurs and the shorter the document is.
    Equal scores rank by ascending ``doc_id``; repeated rows rank each by itself.
    Documents without an id count for the weights, but aren't listed.  Null or
    empty texts have no terms, and items without terms or matches have no rows.
    Terms are told apart by 64-bit hashes.
    """
    ship_by_value()
    spark = docs.sparkSession
    out = spark.createDataFrame([], FOUND_SCHEMA)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    for block in item_blocks(items):
        vocabulary = block.vocabulary
        index = stored(texts.mapInArrow(lambda b, v=vocabulary: indexed(b, v), INDEX_SCHEMA), "term-index")
        n, length = index.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(1))).first()
        held = np.zeros(len(vocabulary), np.int64)
        for term, count in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            held[term] = count
        weights = [math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in held.tolist()]
        corpus = Corpus(n, length, np.array(weights, np.int64))
        useful = index.where("doc_id IS NOT NULL AND size(terms) > 0")
        out = out.unionByName(
            useful.mapInArrow(lambda b, i=block, c=corpus: searched(b, i, c, top), FOUND_SCHEMA)
        )
    ranked = top_n_per_group(out, ["item"], [F.desc("score"), F.asc("doc_id")], top, salt_of="doc_id")
    return ranked.select(F.col("item").alias("item_id"), F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest in wording to each benchmark item."""
    tables = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return search(*tables)
