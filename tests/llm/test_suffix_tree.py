"""The suffix tree's scores against chances worked out one by one."""

from __future__ import annotations

import collections
import math
import pathlib
import random

import numpy as np
import pyarrow as pa
import pytest

from flowlens.llm import key_blocks, language_scores, suffix_tree
from flowlens.session import checkpoint_root

END = "</s>"


def made_up_texts(n: int) -> list[str]:
    """Texts in which the last one or two words say much about the next."""
    rng = random.Random(4)
    texts = []
    for _ in range(n):
        words = ["a", rng.choice("bc")]
        while len(words) < 40:
            after = {"a": "bbbc", "b": "ca", "c": "ad"}.get(words[-1], "abcd")
            after = "d" if words[-2:] == ["a", "c"] else after
            words.append(rng.choice([*after, f"w{rng.randrange(400)}"]))
        texts.append(" ".join(words))
    return [*texts, "", "a"]


class Tree:
    """The same tree in plain dictionaries."""

    def __init__(self, texts: list[str]):
        series = [[END, *t.split(), END] for t in texts]
        self.words = collections.Counter(w for s in series for w in s[1:])
        self.total = self.words.total() + 0.1 * (len(self.words) + 1)
        self.known: dict[tuple, collections.Counter] = {}
        for length in range(1, suffix_tree.DEPTH + 1):
            after = collections.defaultdict(collections.Counter)
            for s in series:
                for i in range(length, len(s)):
                    after[tuple(s[i - length : i])][s[i]] += 1
            fresh = {c: n for c, n in after.items() if n.total() >= suffix_tree.LEAST and self.tells_more(c, n)}
            self.known |= fresh

    def tells_more(self, context: tuple, counts: collections.Counter) -> bool:
        shorter = {w: self.chance(context[1:], w) for w in counts}
        gain = sum(n * math.log(self.mixed(counts, w, shorter[w]) / shorter[w]) for w, n in counts.items())
        kinds = sum(n > suffix_tree.DISCOUNT for n in counts.values())
        return kinds > 0 and gain > 0.5 * kinds * math.log(counts.total())

    def mixed(self, counts: collections.Counter, word: str, shorter: float) -> float:
        held_back = sum(min(n, suffix_tree.DISCOUNT) for n in counts.values())
        return (max(counts[word] - suffix_tree.DISCOUNT, 0) + held_back * shorter) / counts.total()

    def chance(self, context: tuple, word: str) -> float:
        if not context:
            return (self.words[word] + 0.1) / self.total
        shorter = self.chance(context[1:], word)
        return self.mixed(self.known[context], word, shorter) if context in self.known else shorter

    def score(self, text: str) -> float:
        s = [END, *text.split(), END]
        return sum(math.log10(self.chance(tuple(s[max(0, i - suffix_tree.DEPTH) : i]), s[i])) for i in range(1, len(s)))


@pytest.mark.parametrize("share", [2.5e-7, 1e-2])
def test_scores_equal_those_of_a_plain_tree(spark, monkeypatch, share):
    monkeypatch.setattr(language_scores, "COMMON_SHARE", share)  # how many keys tasks hold changes no score
    learnt = made_up_texts(400)
    tree = Tree(learnt)
    assert {len(c) for c in tree.known} == {1, 2}
    for context in [(), *tree.known]:
        assert sum(tree.chance(context, w) for w in [*tree.words, "never seen"]) == pytest.approx(1)
    texts = [*learnt[:20], "a c d never seen a b", "", None, "c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = language_scores.learn(spark.createDataFrame([(t,) for t in learnt], "text string"))
    got = {r.doc_id: r.score for r in language_scores.score_texts(docs, model).collect()}
    assert got == pytest.approx({i: tree.score(t or "") for i, t in enumerate(texts)})


def test_series_keys_and_filter(spark):
    stream, first = suffix_tree.token_stream(pa.array(["a b c a b", "b a"]))
    assert first.tolist() == [0, 7, 11]
    pairs, triples = suffix_tree.series_keys(stream, 2), suffix_tree.series_keys(stream, 3)
    assert pairs[1] == pairs[4] and pairs[1] != pairs[8] and len(np.unique(triples)) == len(triples)
    keys = spark.createDataFrame([(int(k),) for k in pairs.view(np.int64)], "key long")
    assert suffix_tree.may_have(suffix_tree.key_filter(keys), pairs).all()


def test_blocks_give_back_keys_and_values():
    rng = np.random.default_rng(3)
    keys = np.sort(rng.integers(0, 2**64, 5000, np.uint64))
    values = rng.integers(0, 9, 5000)
    numbers, packed_keys, packed_values = key_blocks.to_blocks(keys, [values], 7)
    assert numbers.to_pylist() == list(range(7))
    got = key_blocks.from_blocks(packed_keys, [(packed_values, np.int64)])
    assert (got[0] == keys).all() and (got[1] == values).all()


def test_learning_and_scoring_pass_blocks_and_keep_only_the_model(spark, monkeypatch):
    monkeypatch.setattr(language_scores, "COMMON_SHARE", 1e-2)
    monkeypatch.setattr(language_scores, "BLOCK_TOKENS", 2000)
    monkeypatch.setattr(suffix_tree, "HELD_COUNTS", 1000)
    monkeypatch.setattr(language_scores, "HELD_COUNTS", 1000)
    learnt = made_up_texts(300)
    root = pathlib.Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.glob("*/**/*.parquet"))
    texts = spark.createDataFrame(list(enumerate(learnt)), "doc_id long, text string").repartition(3)
    model = language_scores.learn(texts)
    assert {p.parent.parent.name.rpartition("-")[0] for p in set(root.glob("*/**/*.parquet")) - before} == {"language-model"}
    scored = language_scores.score_texts(texts, model)
    assert "Generate" not in scored._jdf.queryExecution().toString()  # no row for every key of a text
    tree = Tree(learnt)
    assert {r.doc_id: r.score for r in scored.collect()} == pytest.approx({i: tree.score(t) for i, t in enumerate(learnt)})
