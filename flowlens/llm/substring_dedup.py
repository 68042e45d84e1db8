"""Remove passages that the corpus holds more than once.

Every document is parsed relative to all others: a factor is the longest
stretch of words that can be copied from reference text.  The reference is an
index of every window of ``LENGTH`` words of the corpus, dealt into blocks by
hash.  A factor of at least that length is a run of windows that the index
holds a second time, and since windows start at every word, copies that join
at a factor's boundary are seen as well.

Only hashes travel to the index, each distinct one once from about 4 MB of
text, so a passage that all documents share doesn't pile up.  Answers come
back as one bit a window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.executor_code import ship_by_value
from flowlens.llm.arrow_words import long_keys, pieces, respaced, sequence_hashes, split_words, whole_windows, word_hashes

LENGTH = 35
NOT_SENT = 0xFFFF
_ROUTED = "block long, piece long, hashes binary, blocks binary, repeated binary, keys binary, sizes binary"


def _binary(*arrays: np.ndarray | None) -> list[pa.Array]:
    return [pa.array([None if a is None else a.tobytes()], pa.binary()) for a in arrays]


def _row(block: int, piece: int, hashes=None, blocks=None, repeated=None, keys=None, sizes=None) -> pa.RecordBatch:
    columns = [pa.array([block]), pa.array([piece]), *_binary(hashes, blocks, repeated, keys, sizes)]
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _ROUTED.split(", ")])


def _windows(n_blocks: int):
    """For each piece of text, its distinct window hashes by block and one row that describes the piece."""

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = split_words(piece["text"])
            hashes = sequence_hashes(word_hashes(words), LENGTH)[whole_windows(words.first, LENGTH)]
            if not len(hashes):
                continue
            _, first, place, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
            blocks = np.full(len(hashes), NOT_SENT, np.uint16)
            blocks[first] = (hashes[first] >> np.uint64(20)) % np.uint64(n_blocks)
            keys = np.stack([piece["key"].to_numpy(), piece["second_key"].to_numpy()])
            name = int.from_bytes(hashlib.blake2b(keys.tobytes(), digest_size=8).digest(), "little", signed=True)
            order = np.argsort(blocks, kind="stable")[: len(first)]
            cuts = np.flatnonzero(np.diff(blocks[order])) + 1
            for part in np.split(order, cuts):
                yield _row(int(blocks[part[0]]), name, hashes=hashes[part])
            yield _row(
                name % n_blocks,
                name,
                blocks=blocks,
                repeated=np.packbits(counts[place] > 1),
                keys=keys,
                sizes=np.diff(words.first),
            )

    return deal


def _looked_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answer each row of hashes with a bit per hash: does another piece have it too?"""
    asked: list[tuple[int, int, np.ndarray]] = []
    for batch in batches:
        for i in range(batch.num_rows):
            hashes = batch["hashes"][i].as_py()
            if hashes is None:
                yield batch.slice(i, 1)
            else:
                asked.append((batch["block"][i].as_py(), batch["piece"][i].as_py(), np.frombuffer(hashes, np.uint64)))
    if asked:
        every = np.concatenate([h for _, _, h in asked])
        order = np.argsort(every)
        equal = every[order[1:]] == every[order[:-1]]
        twice = np.zeros(len(every), bool)
        twice[order[1:][equal]] = True
        twice[order[:-1][equal]] = True
        at = 0
        for block, piece, hashes in asked:
            yield _row(block, piece, hashes=np.packbits(twice[at : at + len(hashes)]))
            at += len(hashes)


def _covered(rows: pa.Table) -> pa.Table:
    """Join the answers for one piece: per document with a repeated passage, a bit for each word."""
    rows = rows.sort_by("block")
    about = rows.filter(pa.compute.is_valid(rows["blocks"])).slice(0, 1).to_pylist()[0]
    answers = rows.filter(pa.compute.is_valid(rows["hashes"]))
    blocks = np.frombuffer(about["blocks"], np.uint16)
    sizes = np.frombuffer(about["sizes"], np.int64)
    repeated = np.unpackbits(np.frombuffer(about["repeated"], np.uint8), count=len(blocks)).astype(bool)
    order, counts = np.argsort(blocks, kind="stable"), np.bincount(blocks)
    ends = np.cumsum(counts)
    for block, bits in zip(answers["block"].to_pylist(), answers["hashes"].to_pylist()):
        at = order[ends[block] - counts[block] : ends[block]]
        repeated[at] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=len(at)).astype(bool)
    first = np.concatenate([[0], np.cumsum(sizes)])
    starts = whole_windows(first, LENGTH)[repeated]
    change = np.zeros(first[-1] + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + LENGTH, -1)
    covered = np.cumsum(change)[:-1] > 0
    touched = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(covered)])[first]))
    keys = np.frombuffer(about["keys"], np.int64).reshape(2, -1)
    bits = [np.packbits(covered[first[i] : first[i + 1]]).tobytes() for i in touched]
    return pa.table(
        {"key": keys[0][touched], "second_key": keys[1][touched], "covered": pa.array(bits, pa.binary())}
    )


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long"),
        text.alias("text"),
        F.xxhash64("doc_id", text).alias("key"),
        F.xxhash64(text, F.coalesce("doc_id", F.lit(-1))).alias("second_key"),
    )


def repeated_words(docs: DataFrame, n_blocks: int | None = None) -> DataFrame:
    """Per distinct (id, text) with a repeated passage: its two keys and ``covered``, a bit for each word.

    ``n_blocks`` is the number of blocks of the index, one task each; by
    default the session's number of shuffle partitions.
    """
    ship_by_value()
    n_blocks = min(n_blocks or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), NOT_SENT - 1)
    return (
        _keyed(docs)
        .mapInArrow(_windows(n_blocks), _ROUTED)
        .repartition(n_blocks, "block")
        .mapInArrow(_looked_up, _ROUTED)
        .groupBy("piece")
        .applyInArrow(_covered, "key long, second_key long, covered binary")
        .groupBy("key", "second_key")
        .agg(F.first("covered").alias("covered"))
    )


def _kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        words = split_words(piece["text"])
        kept = np.ones(len(words.starts), bool)
        bits = piece["covered"]
        for i in np.flatnonzero(bits.is_valid().to_numpy(zero_copy_only=False)):
            a, b = words.first[i], words.first[i + 1]
            kept[a:b] = np.unpackbits(np.frombuffer(bits[i].as_py(), np.uint8), count=b - a) == 0
        n_words = np.diff(words.first)
        n_kept = np.diff(np.concatenate([[0], np.cumsum(kept)])[words.first])
        data, first = respaced(words, kept)
        ends = np.maximum(first[1:] - 1, first[:-1])
        texts = pa.array([data[a:b].tobytes() for a, b in zip(first, ends)], pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays(
            [piece["doc_id"], pa.array(n_words), pa.array(n_words - n_kept), texts],
            ["doc_id", "n_words", "n_removed", "text"],
        )


def without_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``text`` without repeated passages.

    A word goes if a window of 35 words around it occurs anywhere else, in the
    same document or another; no copy stays.  The words left are joined by one
    space.  Null and empty texts stay empty; repeated rows are copies of each
    other.  ``docs`` should come from files or a stored table, so that reading
    it again gives the same rows in the same order.
    """
    found = repeated_words(docs)
    return (
        _keyed(docs)
        .join(found, ["key", "second_key"], "left")
        .select("doc_id", "text", "covered")
        .mapInArrow(_kept, "doc_id long, n_words long, n_removed long, text string")
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat elsewhere, and a digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
