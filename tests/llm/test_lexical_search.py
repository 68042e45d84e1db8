"""Ranked search compared with scoring every document.  All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from flowlens.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text: str | None) -> list[str]:
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def scored_all(docs: list[tuple], items: dict[int, str], top: int) -> list[tuple]:
    counts = [(i, Counter(terms(text))) for i, text in docs]
    counts = [(i, c) for i, c in counts if c]
    n, length = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items.items():
        scores = []
        for i, c in counts:
            m = 25 + 75 * sum(c.values()) * n // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                for t in terms(text)
            )
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def invented(seed: int, n: int, words: int) -> str:
    """Words of which the first are very common."""
    rng = random.Random(seed)
    return " ".join(f"W{int(rng.paretovariate(0.6)) % words}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    docs = [(i, invented(i, rng.randint(1, 80), 400)) for i in range(900)]
    docs += [(1000 + i, docs[5][1]) for i in range(40)]
    return docs + [(2000, None), (2001, ""), (2002, "?! \t"), (None, docs[7][1]), (2003, "é-ß_Ünï w3 " * 9000), (2003, "w3")]


@pytest.mark.parametrize("block, share", [(4096, 1 / 16), (64, 1 / 4), (7, 0), (100, 2)])
def test_same_documents_as_scoring_all(spark, rows, monkeypatch, block, share):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", block)
    monkeypatch.setattr(lexical_search, "SHORT_SHARE", share)
    items = {i: invented(5000 + i, 30, 400) for i in range(12)} | {50: "É-ß w3 w3", 51: "nowhere", 52: "...", 53: rows[5][1]}
    given = [*items.items(), (1, items[1]), (None, "w1"), (60, None)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, n long, item string").repartition(3)
    found = lexical_search.search(docs, spark.createDataFrame(given, "item_id long, text string"), top=7)
    assert sorted(map(tuple, found.collect())) == scored_all(rows, items, 7)


def test_items_in_several_blocks(spark, rows, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEM_CHARS", 300)
    items = {i: invented(7000 + i, 20, 400) for i in range(9)}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = lexical_search.search(docs, spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == scored_all(rows, items, 10)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    some_docs, some_items = spark.createDataFrame([(1, "a b")], docs.schema), spark.createDataFrame([(1, "a")], items.schema)
    for pair in ((docs, items), (docs, some_items), (some_docs, items)):
        assert lexical_search.search(*pair).collect() == []
