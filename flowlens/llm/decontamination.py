"""Find benchmark items inside training documents.

Every window of a document that is as long as an item gets a SimHash
fingerprint of its words.  A pair of fingerprints within the radius must agree
in one of ``RADIUS + 1`` blocks of bits, so looking up the blocks misses none.
Pairs found that way are compared exactly: the shingles of 5 words, weighted by
their counts, must overlap by three quarters.  A document shorter than an item
is one window, compared exactly with every item that has enough of its shingles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.executor_code import ship_by_value
from flowlens.llm.arrow_words import pieces, sequence_hashes, split_words, word_hashes

RADIUS = 16
SHINGLE = 5
SIMILARITY = 0.75
#: Benchmarks are searched for in blocks of about this many characters.
BLOCK_CHARS = 16 << 20
_BITS = np.arange(64, dtype=np.uint64)
_CUTS = np.linspace(0, 64, RADIUS + 2).astype(int)


class Items(NamedTuple):
    """Items of one length: ids, sorted shingle rows and fingerprints."""

    ids: np.ndarray
    shingles: np.ndarray
    prints: np.ndarray


def fingerprints(words: np.ndarray) -> np.ndarray:
    """SimHash of each row of word hashes: the majority of every bit over the words."""
    out = np.zeros(len(words), np.uint64)
    for bit in _BITS:
        ones = ((words >> bit) & np.uint64(1)).sum(axis=1)
        out |= (2 * ones > words.shape[1]).astype(np.uint64) << bit
    return out


def build_items(ids: pa.Array, texts: pa.Array) -> dict[int, Items]:
    """Index items by their number of words; items without words are left out."""
    words = split_words(texts, lower=True)
    hashes, counts = word_hashes(words), np.diff(words.first)
    out = {}
    for length in np.unique(counts[counts > 0]).tolist():
        at = np.flatnonzero(counts == length)
        rows = hashes[words.first[at][:, None] + np.arange(length)]
        k = min(SHINGLE, length)
        shingles = np.sort(np.stack([sequence_hashes(r, k) for r in rows]), axis=1)
        out[length] = Items(np.array(ids)[at], shingles, fingerprints(rows))
    return out


def near_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of fingerprints at most ``RADIUS`` bits apart, found through equal blocks."""
    found = []
    for low, high in zip(_CUTS, _CUTS[1:]):
        mask = np.uint64((1 << int(high - low)) - 1)
        a, b = (left >> np.uint64(low)) & mask, (right >> np.uint64(low)) & mask
        order = np.argsort(b, kind="stable")
        start, end = np.searchsorted(b[order], a), np.searchsorted(b[order], a, "right")
        n = end - start
        i = np.repeat(np.arange(len(a)), n)
        j = order[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - start, n)]
        close = np.bitwise_count(left[i] ^ right[j]) <= RADIUS
        found.append(i[close] * len(right) + j[close])
    both = np.unique(np.concatenate(found))
    return both // len(right), both % len(right)


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Sum of the smaller counts over the sum of the larger ones."""
    (x, n), (y, m) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    shared = np.minimum(n[i], m[j]).sum()
    return shared / (len(a) + len(b) - shared)


def matches(texts: pa.Array, items: dict[int, Items]) -> list[tuple[int, int, int, float]]:
    """(text number, item id, first word, similarity) of the best window of each item in each text.

    A window can only be similar enough if most of its shingles occur in items
    of its length; the others are passed over before they get a fingerprint.
    """
    words = split_words(texts, lower=True)
    hashes = word_hashes(words)
    text_of = np.repeat(np.arange(len(texts)), np.diff(words.first))
    best: dict[tuple[int, int], tuple[float, int]] = {}
    shingles = {k: sequence_hashes(hashes, k) for k in {min(SHINGLE, n) for n in items}}
    every = {
        k: np.unique(np.concatenate([i.shingles.ravel() for n, i in items.items() if min(SHINGLE, n) == k]))
        for k in shingles
    }
    # positions whose shingle any item has; the exact tests below look at these only
    known = {k: np.flatnonzero(_member(shingles[k], every[k])) for k in shingles}
    room = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(len(hashes))

    def compare(start: int, size: int, its: Items, j: int) -> None:
        similarity = weighted_similarity(shingles[k][start : start + size], its.shingles[j])
        key = (int(text_of[start]), int(its.ids[j]))
        if similarity >= SIMILARITY and similarity > best.get(key, (0.0, 0))[0]:
            best[key] = (float(similarity), int(start - words.first[text_of[start]]))

    for length, its in items.items():
        k = min(SHINGLE, length)
        per_window = length - k + 1
        at = known[k]
        sizes = np.diff(words.first) - k + 1
        least = np.ceil(SIMILARITY / (1 + SIMILARITY) * (sizes + per_window) - 1e-9)
        n_known = np.searchsorted(at, words.first[:-1] + sizes) - np.searchsorted(at, words.first[:-1])
        for text in np.flatnonzero((sizes > 0) & (sizes < per_window) & (n_known >= least)):
            start = words.first[text]
            common = np.isin(its.shingles, shingles[k][start : start + sizes[text]]).sum(axis=1)
            for j in np.flatnonzero(common >= least[text]):
                compare(start, sizes[text], its, j)
        need = int(np.ceil(2 * SIMILARITY / (1 + SIMILARITY) * per_window - 1e-9))
        if len(at) < need:
            continue
        spots = np.unique((at[:, None] - np.arange(per_window - need + 1)).ravel())
        spots = spots[spots >= 0]
        spots = spots[room[spots] >= length]
        enough = np.searchsorted(at, spots + per_window) - np.searchsorted(at, spots) >= need
        spots = spots[enough]
        for part in np.array_split(spots, len(spots) // 4096 + 1):
            if not len(part):
                continue
            prints = fingerprints(hashes[part[:, None] + np.arange(length)])
            for i, j in zip(*near_pairs(prints, its.prints)):
                compare(part[i], per_window, its, j)
    return [(text, item, start, similarity) for (text, item), (similarity, start) in sorted(best.items())]


def _member(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are among ``known``; a table of their first 20 bits settles most."""
    table = np.zeros(1 << 20, bool)
    table[known >> np.uint64(44)] = True
    out = table[values >> np.uint64(44)]
    at = np.flatnonzero(out)
    out[at] = np.isin(values[at], known)
    return out


def item_blocks(benchmark: DataFrame) -> Iterator[dict[int, Items]]:
    """The benchmark as indexes of bounded size, one after the other."""
    items = benchmark.where("text IS NOT NULL AND item_id IS NOT NULL").select("item_id", "text").distinct()
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    n = chars // BLOCK_CHARS + 1
    for i in range(n):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == i).toArrow().combine_chunks()
        if rows.num_rows:
            yield build_items(rows["item_id"].combine_chunks(), rows["text"].combine_chunks())


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and item found in it: ``doc_id``, ``item_id``, ``start`` and ``similarity``.

    ``start`` counts words from 0.  Case of A-Z doesn't matter.  Items with
    fewer than 5 words match only whole; null or empty texts and items match
    nothing.  Repeated documents are reported each by itself.
    """
    ship_by_value()
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, start long, similarity double"
    found = spark.createDataFrame([], schema)
    for items in item_blocks(benchmark):
        sent = spark.sparkContext.broadcast(items)

        def search(batches: Iterable[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for piece in pieces(batches):
                rows = matches(piece["text"], sent.value)
                texts, ids, starts, similarities = zip(*rows) if rows else ([], [], [], [])
                yield pa.RecordBatch.from_arrays(
                    [
                        piece["doc_id"].take(pa.array(texts, pa.int64())),
                        pa.array(ids, pa.int64()),
                        pa.array(starts, pa.int64()),
                        pa.array(similarities, pa.float64()),
                    ],
                    ["doc_id", "item_id", "start", "similarity"],
                )

        found = found.unionByName(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, schema))
    return found


def without_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found, with all their columns."""
    ship_by_value()
    for items in item_blocks(benchmark):
        sent = docs.sparkSession.sparkContext.broadcast(items)

        def keep(batches: Iterable[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for piece in pieces(batches):
                clean = np.ones(piece.num_rows, bool)
                clean[[m[0] for m in matches(piece["text"], sent.value)]] = False
                yield piece.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_items(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
