"""Toxicity scores from a sparse linear model over hashed word patterns.

The features of a text are its distinct words, word pairs and pairs with one
word skipped, hashed to a fixed number of weights.  Logistic regression learns
them with follow-the-regularised-leader updates: every weight has a learning
rate of its own and an L1 penalty keeps those that carry nothing at zero, so
what is sent to the executors is small.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.executor_code import ship_by_value
from flowlens.llm.arrow_words import mix, pieces, split_words, word_hashes

BITS = 20
#: Punctuation and digits also end a word here, so "word." and "word" are one.
BREAKS = bytes(c for c in range(128) if not chr(c).isalpha() and chr(c) != "'")


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, weight number) of every word, word pair and skipped pair, and one constant a text."""
    words = split_words(texts, lower=True, breaks=BREAKS)
    hashes, n = word_hashes(words), len(texts)
    text_of = np.repeat(np.arange(n), np.diff(words.first))
    owners, found = [np.arange(n), text_of], [np.zeros(n, np.uint64), hashes]
    for gap in (1, 2):
        together = text_of[gap:] == text_of[:-gap]
        owners.append(text_of[gap:][together])
        found.append(mix(hashes[:-gap] * np.uint64(2 * gap + 1) + hashes[gap:])[together])
    return np.concatenate(owners), (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64)


def distinct(owners: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs, in order of text."""
    both = np.unique((owners << BITS) | slots)
    return both >> BITS, both & ((1 << BITS) - 1)


def fit(
    examples: list[np.ndarray], labels: list[int], rate: float = 1.0, l1: float = 4.0, l2: float = 1.0, passes: int = 8
) -> np.ndarray:
    """Weights after ``passes`` over the examples' features, one update for each example."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        pull = np.sign(z) * l1 - z
        return np.where(np.abs(z) <= l1, 0.0, pull / ((1.0 + np.sqrt(n)) / rate + l2))

    for _ in range(passes):
        for at, label in zip(examples, labels):
            old = n[at]
            w = weights(z[at], old)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            n[at] = old + error * error
            z[at] += error - (np.sqrt(n[at]) - np.sqrt(old)) / rate * w
    return weights(z, n)


def scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The chance of each text to be toxic; each distinct feature counts once."""
    owners, slots = text_features(texts)
    telling = weights[slots] != 0
    owners, slots = distinct(owners[telling], slots[telling])
    total = np.bincount(owners, weights[slots], minlength=len(texts))
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        owners, slots = distinct(*text_features(piece["text"]))
        each = np.split(slots.astype("<i4"), np.searchsorted(owners, np.arange(1, piece.num_rows)))
        features = pa.array([x.tobytes() for x in each], pa.binary())
        yield pa.RecordBatch.from_arrays([piece["place"], piece["label"], features], ["place", "label", "features"])


def _fitted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples, labels = [], []
    for batch in batches:
        examples += [np.frombuffer(x.as_py(), "<i4") for x in batch["features"]]
        labels += batch["label"].to_pylist()
    weights = fit(examples, labels)
    at = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weights[at])], ["slot", "weight"])


def learn_weights(docs: DataFrame, labels: DataFrame, max_examples: int = 10_000) -> np.ndarray:
    """Weights learnt from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``: 0 or 1), one for an id.

    At most ``max_examples`` documents are learnt from, those whose ids have
    the smallest hashes; they fit in one task.  They are chosen by their ids
    alone, so the texts of the others go nowhere.  Features are made in parallel,
    the updates run in one task in the order of the hashes.  At most 2^20
    weights come back, and the penalty leaves a few thousand.
    """
    ship_by_value()
    known = docs.select("doc_id").join(labels.select("doc_id", "label"), "doc_id")
    chosen = known.withColumn("place", F.xxhash64("doc_id")).orderBy("place", "doc_id").limit(max_examples)
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen.distinct()), "doc_id")
        .select("place", "label", "text")
        .mapInArrow(_examples, "place long, label int, features binary")
    )
    rows = (
        examples.repartition(1)
        .sortWithinPartitions("place", "features")
        .mapInArrow(_fitted, "slot long, weight double")
        .toPandas()
    )
    weights = np.zeros(1 << BITS)
    weights[rows["slot"]] = rows["weight"]
    return weights


def toxicity_scores(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; null text counts as empty."""
    ship_by_value()
    at = np.flatnonzero(weights)
    sent = docs.sparkSession.sparkContext.broadcast((at, weights[at]))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(1 << BITS)
        slots, values = sent.value
        known[slots] = values
        for piece in pieces(batches):
            yield pa.RecordBatch.from_arrays([piece["doc_id"], pa.array(scores(piece["text"], known))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labelled ones.

    Ids whose CRC-32 leaves 1 when divided by 3 are held out.  Unlabelled
    rows, null labels and null ids teach nothing; an id with several labels
    counts as toxic if any says so.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    labels = (
        spark.read.parquet(f"{folder}/labels.parquet")
        .where(~held_out & F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
    )
    weights = learn_weights(docs, labels)
    return toxicity_scores(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
