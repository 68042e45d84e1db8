"""Token ids in compact binary files, in order of document.

Ids are replaced by their rank in frequency, so common ids are small numbers,
and stored in whole bytes: a control byte holds the byte counts of four
values, and the value bytes follow in a stream of their own.  A reader looks
the control bytes up in a table and gathers all values at once with numpy.

A file is a series of blocks.  Each block has four 64-bit counts (documents,
values, control bytes, value bytes), then the documents' ids (64-bit), their
validity (one byte each) and lengths (32-bit), then the two streams.  All
numbers are little-endian.  ``ranks`` beside the files holds the id of every rank.
"""

from __future__ import annotations

import unicodedata
import uuid
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowlens.executor_code import ship_by_value
from flowlens.llm.arrow_words import pieces, split_words, word_hashes
from flowlens.session import fresh_folder, stored

#: For each control byte, the byte counts of its four values.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1
DIVIDER = "\0"


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control bytes and value bytes of 32-bit numbers."""
    values = values.astype("<u4")
    size = 1 + (values > 0xFF) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[: len(values)] = size - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return control, values.view(np.uint8).reshape(-1, 4)[np.arange(4) < size[:, None]]


def unpack(control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` numbers that :func:`pack` stored."""
    size = LENGTHS[control].reshape(-1)[:n]
    out = np.zeros((n, 4), np.uint8)
    out[np.arange(4) < size[:, None]] = data
    return out.view("<u4").reshape(-1)


class WordEncoder:
    """Encode texts with a tokenizer whose tokens never cross white space.

    Each distinct word is encoded once, until there are over ``KEPT_WORDS``.  Words are joined by a
    divider that has an id of its own, so one call encodes many.  Words that
    the tokenizer's normalizer would leave alone skip it.  Texts that hold
    the divider or might hold a special token are encoded whole.
    """

    KEPT_WORDS = 2_000_000

    def __init__(self, definition: str):
        self.whole = Tokenizer.from_str(definition)
        self.plain = Tokenizer.from_str(definition)
        self.plain.normalizer = None
        self.divider = self._ids(self.whole, DIVIDER)[0]
        self.forget()

    def forget(self) -> None:
        # of every word met so far: its hash, sorted, and its place in the ids of all words
        self.hashes, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.flat, self.starts = [np.zeros(0, np.uint32)], np.zeros(1, np.int64)

    @staticmethod
    def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all words, how many each has, and the order in which the words were taken."""
        order = np.arange(len(words))
        text = DIVIDER.join(words)
        if unicodedata.is_normalized("NFC", text) and text.lower() == text:
            ids = self._ids(self.plain, f" {DIVIDER} ".join(words))
        else:
            same = np.array([unicodedata.is_normalized("NFC", w) and w.lower() == w for w in words])
            order = np.argsort(~same, kind="stable")
            n = int(same.sum())
            parts = [(self.plain, order[:n]), (self.whole, order[n:])]
            found = [self._ids(t, f" {DIVIDER} ".join([words[i] for i in at])) for t, at in parts if len(at)]
            ids = np.concatenate([x for part in found for x in (part, [self.divider])][:-1]).astype(np.uint32)
        cuts = np.concatenate([[-1], np.flatnonzero(ids == self.divider), [len(ids)]])
        return ids[ids != self.divider], np.diff(cuts) - 1, order

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids, sizes, order = self._encode_words(words)
        places = np.empty(len(words), np.int64)
        places[order] = len(self.starts) - 1 + np.arange(len(words))
        self.flat.append(ids)
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        every = np.concatenate([self.hashes, hashes])
        order = np.argsort(every, kind="stable")
        self.hashes, self.places = every[order], np.concatenate([self.places, places])[order]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where each text's begin in them."""
        if len(self.hashes) > self.KEPT_WORDS:
            self.forget()
        odd = pa.compute.match_substring_regex(pa.compute.fill_null(texts, ""), r"<\||\x00").to_numpy(zero_copy_only=False)
        usual = pa.compute.if_else(pa.array(~odd), texts, pa.scalar("", texts.type)) if odd.any() else texts
        words = split_words(usual, lower=True)
        hashes, at, place = np.unique(word_hashes(words), return_index=True, return_inverse=True)
        fresh = np.flatnonzero(~np.isin(hashes, self.hashes, assume_unique=True))
        if len(fresh):
            data = words.data.tobytes()
            bounds = zip(words.starts[at[fresh]].tolist(), words.ends[at[fresh]].tolist())
            self._learn(hashes[fresh], [data[a:b].decode() for a, b in bounds])
        self.flat = [np.concatenate(self.flat)]
        known = self.places[np.searchsorted(self.hashes, hashes)][place]
        sizes = (self.starts[1:] - self.starts[:-1])[known]
        ends = np.cumsum(sizes)
        ids = self.flat[0][np.repeat(self.starts[known] - (ends - sizes), sizes) + np.arange(sizes.sum())]
        first = np.concatenate([[0], ends])[words.first]
        if odd.any():
            each = np.split(ids, first[1:-1])
            for i in np.flatnonzero(odd):
                each[i] = self._ids(self.whole, texts[i].as_py())
            ids, first = np.concatenate(each), np.cumsum([0, *map(len, each)])
        return ids, first


def encoded(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """``doc_id``, ``ids`` (numbers as bytes, ``end_id`` last) and their ``width`` in bytes; null text is empty."""
    ship_by_value()
    text = Path(tokenizer_file).read_text(encoding="utf-8")
    # worker processes keep their copy of this from task to task, and with it the words they have met
    kept = docs.sparkSession.sparkContext.broadcast({"definition": text})
    width = 2 if max(Tokenizer.from_str(text).get_vocab_size(), end_id + 1) <= 1 << 16 else 4

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept.value.get("encoder") or kept.value.setdefault("encoder", WordEncoder(kept.value["definition"]))
        for piece in pieces(batches):
            ids, first = encoder.encode(piece["text"])
            ids = np.insert(ids, first[1:], end_id).astype(f"<u{width}")
            offsets = ((first + np.arange(len(first))) * width).astype(np.int32)
            column = pa.Array.from_buffers(
                pa.binary(), piece.num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
            )
            yield pa.RecordBatch.from_arrays([piece["doc_id"], column], ["doc_id", "ids"])

    ids = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")
    return ids.withColumn("width", F.lit(width))


def _numbers(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the rows, and how many each row has."""
    width, (_, offsets, data) = rows["width"][0].as_py(), rows["ids"].buffers()
    at = np.frombuffer(offsets, np.int32)[rows["ids"].offset :][: rows.num_rows + 1] // width
    return np.frombuffer(data, f"<u{width}")[at[0] : at[-1]], np.diff(at)


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1, np.int64)
    for batch in batches:
        for piece in pieces([batch], "ids"):
            found = np.bincount(_numbers(piece)[0], minlength=len(total))
            found[: len(total)] += total
            total = found
    at = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["id", "n"])


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[5:]
    return fs.FileSystem.from_uri(uri)


def write_token_files(ids: DataFrame, folder: str) -> DataFrame:
    """Write ``ids`` in ascending order of ``doc_id`` (nulls first) and return the list of files.

    Every attempt of a task writes a file of its own name, and only files on
    the returned list count, so a task that ran twice does no harm.  The list
    has ``part`` (the order), ``file``, ``n_docs`` and ``n_ids``.
    """
    ship_by_value()
    spark = ids.sparkSession
    counts = ids.select("ids", "width").mapInArrow(_counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    ranks = counts.orderBy(F.desc("n"), "id").select("id").toPandas()["id"].to_numpy()  # one row per known id
    spark.createDataFrame(list(enumerate(ranks.tolist())), "rank long, id long").coalesce(1).write.parquet(f"{folder}/ranks")
    rank_of = np.zeros(int(ranks.max(initial=0)) + 1, np.uint32)
    rank_of[ranks] = np.arange(len(ranks))
    sent = spark.sparkContext.broadcast(rank_of)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, name = TaskContext.get().partitionId(), None
        out, n_docs, n_ids = None, 0, 0
        for piece in pieces(batches, "ids"):
            if out is None:
                system, root = _file_system(folder)
                name = f"part-{part:06d}-{uuid.uuid4().hex}.ids"
                out = system.open_output_stream(f"{root}/{name}")
            docs = piece["doc_id"]
            values, sizes = _numbers(piece)
            control, data = pack(sent.value[values])
            out.write(np.array([piece.num_rows, len(values), len(control), len(data)], "<i8").tobytes())
            out.write(pa.compute.fill_null(docs, 0).to_numpy().astype("<i8").tobytes())
            out.write(pa.compute.is_valid(docs).to_numpy(zero_copy_only=False).astype(np.uint8).tobytes())
            out.write(sizes.astype("<u4").tobytes())
            out.write(control.tobytes())
            out.write(data.tobytes())
            n_docs, n_ids = n_docs + piece.num_rows, n_ids + len(values)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([part]), pa.array([name]), pa.array([n_docs]), pa.array([n_ids])],
                ["part", "file", "n_docs", "n_ids"],
            )

    ordered = ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    return stored(ordered.mapInArrow(write, "part long, file string, n_docs long, n_ids long"), "token-file-list")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Per document ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids`` as the files give them."""
    ship_by_value()
    spark = files.sparkSession
    ranks = spark.read.parquet(f"{folder}/ranks").orderBy("rank").toPandas()["id"].to_numpy().astype("<u4")
    sent = spark.sparkContext.broadcast(ranks)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                system, root = _file_system(folder)
                with system.open_input_stream(f"{root}/{file}") as source:
                    while head := source.read(32):
                        n_docs, n_ids, n_control, n_data = np.frombuffer(head, "<i8").tolist()
                        doc_ids = np.frombuffer(source.read(8 * n_docs), "<i8")
                        valid = np.frombuffer(source.read(n_docs), np.uint8) == 1
                        sizes = np.frombuffer(source.read(4 * n_docs), "<u4").astype(np.int64)
                        control = np.frombuffer(source.read(n_control), np.uint8)
                        ids = sent.value[unpack(control, np.frombuffer(source.read(n_data), np.uint8), n_ids)]
                        first = np.concatenate([[0], np.cumsum(sizes)])
                        column = pa.Array.from_buffers(
                            pa.binary(), n_docs, [None, pa.py_buffer((first * 4).astype(np.int32)), pa.py_buffer(ids)]
                        )
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(doc_ids, mask=~valid), pa.array(start + first[:-1]), pa.array(sizes), column],
                            ["doc_id", "start", "n_tokens", "ids"],
                        )
                        start += n_ids

    spread = placed.repartition(spark.sparkContext.defaultParallelism * 4, "file")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def tokenize_to_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 1) -> DataFrame:
    """Encode every row of ``docs`` into files in ``folder`` and read them back.

    Each document ends with ``end_id``.  Null text counts as empty; repeated
    rows and ids each keep a place of their own.
    """
    ids = stored(encoded(docs, tokenizer_file, end_id), "token-ids")
    return read_token_files(write_token_files(ids, folder), folder)


def token_digests(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ``ids_crc32``, the checksum of its 32-bit ids, in place of the ids."""
    return tokens.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place, length and checksum of every document in the token files."""
    import os

    file = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return token_digests(tokenize_to_files(docs, file, fresh_folder(spark, "token-files")))
