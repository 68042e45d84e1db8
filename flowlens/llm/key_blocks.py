"""Millions of 64-bit keys and their values, passed between tasks as blocks of bytes instead of rows.

Keys are hashes, so equal ranges of them hold about equally many.  Each range
is a block; all blocks with one number are read together by one function call.
Keys are sorted and kept as steps from one to the next.  Bytes are put in order
of their significance, so that a shuffle's compression removes the leading zeros.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def packed(values: np.ndarray) -> bytes:
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def block_of(keys: np.ndarray, blocks: int) -> np.ndarray:
    """Which of ``blocks`` equal ranges each key is in."""
    return ((keys >> np.uint64(33)) * np.uint64(blocks)) >> np.uint64(31)


def block_column(key: Column, blocks: int) -> Column:
    """`block_of` for a column."""
    return F.shiftrightunsigned(F.shiftrightunsigned(key, 33) * F.lit(blocks).cast("long"), 31).cast("int")


def to_blocks(keys: np.ndarray, values: list[np.ndarray], blocks: int) -> list[pa.Array]:
    """Block numbers, keys and values of ascending ``keys``; a row for every block that has any."""
    numbers, starts = np.unique(block_of(keys, blocks), return_index=True)
    cuts = [*zip(starts, [*starts[1:], len(keys)])]
    return [
        pa.array(numbers.astype(np.int32)),
        pa.array([packed(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in cuts], pa.binary()),
        *(pa.array([packed(v[a:b]) for a, b in cuts], pa.binary()) for v in values),
    ]


def block_keys(data: bytes) -> np.ndarray:
    """The ascending keys of one block."""
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)


def from_blocks(keys: pa.ChunkedArray, values: list[tuple[pa.ChunkedArray, type]]) -> list[np.ndarray]:
    """The keys of several blocks, one block after the other, and their values."""
    whole = [block_keys(k) for k in keys.to_pylist()]
    rest = [[unpacked(v, kind) for v in column.to_pylist()] for column, kind in values]
    return [np.concatenate([np.zeros(0, kind), *parts]) for parts, kind in zip([whole, *rest], [np.uint64, *(k for _, k in values)])]
