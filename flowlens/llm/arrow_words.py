"""Words of whole texts as numpy arrays, for functions that get Arrow batches.

A word is a run without space, tab or line ends.  Texts are handled as one
buffer of UTF-8 bytes, so no Python code runs per document or word.  Words are
compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are taken in pieces of about this many bytes, which bounds memory.
PIECE_BYTES = 4 << 20
_BLOCK = 1 << 19
BREAKS = b" \t\n\v\f\r"
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


class Words(NamedTuple):
    """Words of several texts in order; text ``i`` has those from ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each add up to about ``PIECE_BYTES``; a longer text stays whole."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pa.compute.fill_null(pa.compute.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // PIECE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts`` and the offsets of each text in them; null counts as empty."""
    texts = pa.compute.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def lowered(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case, every other byte as it is."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def split_words(texts: pa.Array, lower: bool = False, breaks: bytes = BREAKS) -> Words:
    """Words between the characters ``breaks``, lower-cased (A-Z only) if asked."""
    data, offsets = text_bytes(texts)
    in_word = np.ones(256, bool)
    in_word[list(breaks)] = False
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    fresh = np.zeros(len(data) + 1, bool)  # places where a text begins or ends
    fresh[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | fresh))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | fresh))
    return Words(lowered(data) if lower else data, starts, ends, np.searchsorted(starts, offsets))


def respaced(words: Words, kept: np.ndarray, spare: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The kept words of every text, each followed by one space, then ``spare`` more spaces; and where texts begin."""
    starts, sizes = words.starts[kept], (words.ends - words.starts)[kept]
    first = np.concatenate([[0], np.cumsum(kept)])[words.first]
    text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    ends = np.cumsum(sizes + 1)
    at = ends - sizes - 1 + spare * text_of
    begins = np.concatenate([[0], ends])[first] + spare * np.arange(len(first))
    out = np.full(int(begins[-1]), 32, np.uint8)
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(at, sizes) + within] = words.data[np.repeat(starts, sizes) + within]
    return out, begins


def mix(h: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes.

    The hash is a polynomial in the bytes, read off a running sum, so words of
    any length cost the same per byte.  Bytes are taken in blocks of words.
    """
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))
    out = np.empty(len(words.starts), np.uint64)
    up, down = powers(_FACTOR, _BLOCK), powers(_INVERSE, _BLOCK)
    a = 0
    while a < len(out):
        low = words.starts[a]
        b = max(a + 1, int(np.searchsorted(words.ends, low + _BLOCK, "right")))
        size = words.ends[b - 1] - low
        if size > len(up):
            up, down = powers(_FACTOR, size), powers(_INVERSE, size)
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(values[words.data[low : low + size]] * up[:size], out=total[1:])
        first = words.starts[a:b] - low
        out[a:b] = (total[words.ends[a:b] - low] - total[first]) * down[first]
        a = b
    return mix(out)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for every ``length`` consecutive elements (texts aren't kept apart here)."""
    n = len(hashes)
    if n < length:
        return np.zeros(0, np.uint64)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * powers(_FACTOR, n), out=total[1:])
    return mix((total[length:] - total[:-length]) * powers(_INVERSE, n - length + 1))


def whole_windows(first: np.ndarray, length: int) -> np.ndarray:
    """Start positions of the windows of ``length`` words that lie within one text."""
    n = int(first[-1])
    room = np.repeat(first[1:], np.diff(first)) - np.arange(n)
    return np.flatnonzero(room >= length)


def shingles(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every shingle of ``length`` words.

    A text with fewer words, but at least one, has all of them as its only shingle.
    """
    counts = np.diff(first)
    at = whole_windows(first, length)
    text_of = np.repeat(np.arange(len(counts)), counts)
    found, texts = [sequence_hashes(hashes, length)[at]], [text_of[at]]
    for n in range(1, length):
        short = np.flatnonzero(counts == n)
        if len(short):
            found.append(sequence_hashes(hashes, n)[first[short]] + np.uint64(n))
            texts.append(short)
    return np.concatenate(texts), np.concatenate(found)


def long_keys(hashes: np.ndarray) -> pa.Array:
    """Hashes as a column of Spark's ``long``."""
    return pa.array(hashes.view(np.int64))
