"""Enrich rows through a slow external lookup with bounded concurrency.

Each task runs its rows through a thread pool: at most ``capacity`` lookups
are in flight, each must finish within ``timeout_s`` of being sent, and an
error or a timeout fails the task (and, after Spark's retries, the job)
rather than dropping the row.  ``ordered`` emits each Arrow batch's results
in input order; otherwise results are emitted as they complete.  Order is
kept within a partition only.  A retried task repeats its calls, so lookups
must be idempotent.
"""

from __future__ import annotations

import time
from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait

import pandas as pd
from pyspark.sql import DataFrame

from flowlens.executor_code import ship_by_value
from pyspark.sql.types import StructField, StructType, StringType


class LookupTimeout(TimeoutError):
    """A lookup did not answer within its time limit."""


def _deadline_result(fut: Future, sent: float, timeout_s: float):
    remaining = sent + timeout_s - time.monotonic()
    if remaining <= 0 and not fut.done():
        raise LookupTimeout(f"lookup exceeded {timeout_s} s")
    try:
        return fut.result(timeout=max(remaining, 0.0))
    except TimeoutError as exc:
        raise LookupTimeout(f"lookup exceeded {timeout_s} s") from exc


def _ordered(values: list, lookup: Callable, pool: ThreadPoolExecutor, capacity: int, timeout_s: float):
    results: list = [None] * len(values)
    in_flight: deque = deque()
    for i, v in enumerate(values):
        if len(in_flight) >= capacity:
            j, fut, sent = in_flight.popleft()
            results[j] = _deadline_result(fut, sent, timeout_s)
        in_flight.append((i, pool.submit(lookup, v), time.monotonic()))
    while in_flight:
        j, fut, sent = in_flight.popleft()
        results[j] = _deadline_result(fut, sent, timeout_s)
    return list(range(len(values))), results


def _unordered(values: list, lookup: Callable, pool: ThreadPoolExecutor, capacity: int, timeout_s: float):
    order: list[int] = []
    results: list = []
    pending: dict[Future, tuple[int, float]] = {}
    it = iter(enumerate(values))
    exhausted = False
    while pending or not exhausted:
        while not exhausted and len(pending) < capacity:
            try:
                i, v = next(it)
            except StopIteration:
                exhausted = True
                break
            pending[pool.submit(lookup, v)] = (i, time.monotonic())
        if not pending:
            break
        soonest = min(sent for _, sent in pending.values()) + timeout_s
        done, _ = wait(list(pending), timeout=max(soonest - time.monotonic(), 0.0), return_when=FIRST_COMPLETED)
        if not done:
            raise LookupTimeout(f"lookup exceeded {timeout_s} s")
        for fut in done:
            i, _sent = pending.pop(fut)
            order.append(i)
            results.append(fut.result())
    return order, results


def async_lookup(
    df: DataFrame,
    input_col: str,
    lookup: Callable[[object], object],
    output_col: str = "result",
    output_type=StringType(),
    capacity: int = 20,
    timeout_s: float = 10.0,
    ordered: bool = True,
) -> DataFrame:
    """Add ``output_col = lookup(input_col)`` for every row; see the module notes."""
    ship_by_value()
    schema = StructType(df.schema.fields + [StructField(output_col, output_type, True)])
    run = _ordered if ordered else _unordered

    def enrich(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pool = ThreadPoolExecutor(max_workers=capacity)
        try:
            for pdf in batches:
                values = pdf[input_col].tolist()
                order, results = run(values, lookup, pool, capacity, timeout_s)
                out = pdf.iloc[order].reset_index(drop=True)
                out[output_col] = results
                yield out
        finally:
            # a hung lookup must not hold up the failure that its timeout raised
            pool.shutdown(wait=False, cancel_futures=True)

    return df.mapInPandas(enrich, schema)


def modulo_key_service(n: int, delay_s: float = 0.0) -> str:
    """Deterministic test service: ``key-`` plus ``n`` modulo 10, sign kept like the JVM."""
    if delay_s:
        time.sleep(delay_s)
    r = abs(int(n)) % 10
    return f"key-{-r if n < 0 else r}"
