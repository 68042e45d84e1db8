"""Exact near-duplicate groups: a join of word-shingle sets in Jaccard distance.

Almost all documents are at distance 1 from any fixed pivot, so pivots are
chosen where documents meet.  Every set leaves keys, made of neighbours among
its 40 smallest shingle hashes; of the sets that share a key the lowest becomes
the pivot, and all of them join its region.  Two sets similar enough share a
key, and so a region, except with a chance below one in a billion.

A region is joined by pivots as well: all distances to the first are measured,
and the triangle inequality limits whom each later pivot can be close to.  Sets
close to a pivot that no set of another group can reach drop out at once, so a
large group of near copies takes one pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.executor_code import ship_by_value
from flowlens.llm.arrow_words import long_keys, mix, pieces, shingles, split_words, word_hashes
from flowlens.llm.components import components
from flowlens.session import stored

SHINGLE = 5
PERCENT = 75
SKETCH = 40
#: Larger regions are cut into blocks of this size, and every two blocks meet in a task.
BLOCK = 2048
_TEXT_BITS = 14


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes (50 bits) of all texts, sorted within each, and where each text's begin."""
    words = split_words(texts, lower=True)
    owners, hashes = shingles(word_hashes(words), words.first, SHINGLE)
    both = np.unique((owners.astype(np.uint64) << np.uint64(64 - _TEXT_BITS)) | (hashes >> np.uint64(_TEXT_BITS)))
    owners = (both >> np.uint64(64 - _TEXT_BITS)).astype(np.int64)
    first = np.searchsorted(owners, np.arange(len(texts) + 1))
    return both & np.uint64((1 << (64 - _TEXT_BITS)) - 1), first


def _sketched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        for at in range(0, piece.num_rows, 1 << _TEXT_BITS):
            part = piece.slice(at, 1 << _TEXT_BITS)
            values, first = shingle_sets(part["text"])
            sizes = np.diff(first)
            totals = [
                np.diff(np.concatenate([[np.uint64(0)], np.cumsum(mix(values ^ np.uint64(salt)))])[first]) for salt in (0, 1 << 60)
            ]
            rank = np.arange(len(values)) - np.repeat(first[:-1], sizes)
            room = np.repeat(np.minimum(sizes, SKETCH), sizes) - rank
            pairs = np.flatnonzero(room > 1)
            keys = mix(mix(values[pairs]) + values[pairs + 1])
            n_keys = np.concatenate([[0], np.cumsum(np.clip(np.minimum(sizes, SKETCH) - 1, 0, None))])
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"],
                    part["text_key"],
                    pa.array(sizes),
                    long_keys(totals[0]),
                    long_keys(totals[1]),
                    pa.ListArray.from_arrays(n_keys.astype(np.int32), long_keys(keys)),
                ],
                ["doc_id", "text_key", "n_shingles", "set_a", "set_b", "keys"],
            )


def region_links(texts: pa.Array) -> list[tuple[int, int]]:
    """Pairs of text numbers that connect all sets of a region that are linked, one pair less than their number."""
    parts = [shingle_sets(texts.slice(i, 1 << _TEXT_BITS)) for i in range(0, len(texts), 1 << _TEXT_BITS)]
    _, ids = np.unique(np.concatenate([v for v, _ in parts]), return_inverse=True)
    sizes = np.concatenate([np.diff(f) for _, f in parts])
    first = np.concatenate([[0], np.cumsum(sizes)])
    inside = np.zeros(ids.max(initial=0) + 1, bool)

    def shared(pivot: int, low: int, high: int) -> np.ndarray:
        own = ids[first[pivot] : first[pivot + 1]]
        inside[own] = True
        total = np.concatenate([[0], np.cumsum(inside[ids[first[low] : first[high]]])])
        inside[own] = False
        return np.diff(total[first[low : high + 1] - first[low]])

    def distances(pivot: int, low: int, high: int) -> np.ndarray:
        common = shared(pivot, low, high)
        return 1 - common / (sizes[low:high] + sizes[pivot] - common)

    # order the sets by their distance to the first pivot; only a window of them can be close to each later one,
    # and only a window twice as wide can be close to those
    from_first = distances(0, 0, len(sizes))
    order = np.argsort(from_first, kind="stable")
    from_first = from_first[order]
    ids = np.concatenate([ids[first[i] : first[i + 1]] for i in order]) if len(order) else ids
    sizes = sizes[order]
    first = np.concatenate([[0], np.cumsum(sizes)])
    reach = 1 - PERCENT / 100 + 1e-9

    group, active, links = np.arange(len(sizes)), np.ones(len(sizes), bool), []
    for pivot in range(len(sizes)):
        if not active[pivot]:
            continue
        active[pivot] = False
        low = np.searchsorted(from_first, from_first[pivot] - 2 * reach)
        high = np.searchsorted(from_first, from_first[pivot] + 2 * reach, "right")
        common = shared(pivot, low, high)
        union = sizes[low:high] + sizes[pivot] - common
        close = (100 * common >= PERCENT * union) & active[low:high]
        near = low + np.flatnonzero(close)
        for x in near[group[near] != group[pivot]]:
            if group[x] != group[pivot]:
                links.append((int(order[pivot]), int(order[x])))
                group[group == group[x]] = group[pivot]
        distance = 1 - common / union
        others = distance[active[low:high] & (group[low:high] != group[pivot])]
        active[near[distance[near - low] + reach < others.min(initial=2)]] = False
    return links


def _joined(rows: pa.Table) -> pa.Table:
    ids = rows["rep"].to_numpy()
    links = np.array(region_links(rows["text"].combine_chunks()), np.int64).reshape(-1, 2)
    return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})


def _text_key():
    return F.xxhash64(F.coalesce("text", F.lit("")))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key``, ``n_shingles`` and ``component_id``.

    A document's set has its distinct shingles of 5 words (A-Z in lower case),
    or all its words as one if it has fewer.  Two are linked if the sets share
    75% of what they have together.  ``component_id`` is the smallest id that
    links reach, itself included.  Null and empty texts are linked with
    nothing; repeated rows and texts are copies of each other.
    """
    ship_by_value()
    sets = stored(
        docs.select(F.col("doc_id").cast("long"), _text_key().alias("text_key"), "text").mapInArrow(
            _sketched, "doc_id long, text_key long, n_shingles long, set_a long, set_b long, keys array<long>"
        ),
        "shingle-sketches",
    )
    reps = stored(
        sets.where("n_shingles > 0")
        .groupBy("set_a", "set_b")
        .agg(F.min("text_key").alias("rep"), F.first("keys").alias("keys"), F.min("doc_id").alias("lowest")),
        "distinct-sets",
    )
    keyed = reps.select("rep", F.explode("keys").alias("key"))
    pivots = keyed.groupBy("key").agg(F.min("rep").alias("pivot"), F.max("rep").alias("last")).where("pivot < last")
    regions = stored(keyed.join(pivots.drop("last"), "key").select("pivot", "rep").distinct(), "regions")
    blocks = regions.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("rep"), F.col("blocks"))
    meetings = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")),
    )
    placed = regions.join(blocks, "pivot").select("pivot", "rep", F.explode(meetings).alias("pair"))
    wanted = regions.select(F.col("rep").alias("text_key")).distinct().hint("merge")  # grows with the corpus: never broadcast
    texts = (
        docs.select(_text_key().alias("text_key"), "text")
        .join(wanted, "text_key", "left_semi")
        .groupBy("text_key")
        .agg(F.first("text").alias("text"))
    )
    links = (
        placed.join(texts.withColumnRenamed("text_key", "rep"), "rep")
        .groupBy("pivot", "pair")
        .applyInArrow(_joined, "a long, b long")
    )
    groups = components(links).withColumnRenamed("node", "rep")
    linked = reps.select("set_a", "set_b", "rep", "lowest").join(groups, "rep", "left")
    linked = linked.withColumn("component", F.coalesce("component", "rep"))
    lowest = linked.groupBy("component").agg(F.min("lowest").alias("component_id"))
    found = linked.join(lowest, "component").select("set_a", "set_b", "component_id")
    return sets.join(found, ["set_a", "set_b"], "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, but of each near-duplicate group only that with the lowest id.

    Texts without words all stay.  Of rows that share id and text one stays.
    """
    chosen = (
        near_duplicates(docs)
        .withColumn("alone", F.when(F.col("n_shingles") == 0, F.col("doc_id")))
        .groupBy("component_id", "alone", F.col("n_shingles") == 0)
        .agg(F.min(F.struct("doc_id", "text_key")).alias("pick"))
        .select(F.col("pick.doc_id").alias("pick_id"), F.col("pick.text_key").alias("pick_key"))
    )
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), _text_key().alias("key"))
    return (
        rows.join(chosen, F.col("doc.doc_id").eqNullSafe(F.col("pick_id")) & (F.col("key") == F.col("pick_key")))
        .groupBy("pick_id", "pick_key")
        .agg(F.first("doc").alias("doc"))
        .select("doc.*")
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet")).drop("text_key")
