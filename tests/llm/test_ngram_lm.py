import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from chartloom.llm import ngram_lm
from chartloom.llm.elias_fano import EliasFano

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.mark.parametrize(("n", "largest"), [(0, 5), (1, 2**62), (5, 9), (1000, 2**62), (70_000, 300_000)])
def test_elias_fano(n, largest):
    pick = np.random.default_rng(n)
    values = np.unique(pick.integers(0, largest, n, dtype=np.uint64))
    sequence = EliasFano.build(values, largest)
    assert (sequence.get(np.arange(len(values))) == values).all()
    if len(values) > 1:
        first, second = sequence.get_pairs(np.arange(len(values) - 1))
        assert (first == values[:-1]).all() and (second == values[1:]).all()
    asked = np.concatenate([values, pick.integers(0, largest, 500, dtype=np.uint64)])
    assert (sequence.find(asked) == np.where(np.isin(asked, values), np.searchsorted(values, asked), -1)).all()


def toks(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def check(rows, learned, got, order=3):
    seen = Counter()
    for text in learned:
        t = [None, *toks(text)]
        seen.update((w,) for w in t[1:])
        seen.update(tuple(t[i - n + 1 : i + 1]) for n in range(2, order + 1) for i in range(max(n - 1, 1), len(t)))
    total, distinct = sum(n for k, n in seen.items() if len(k) == 1), sum(len(k) == 1 for k in seen)
    alone = lambda w: (seen[(w,)] + 0.5) / (total + 0.5 * (distinct + 1))

    def chance(before, w):
        if not before:
            return alone(w)
        shorter, n = chance(before[1:], w), seen[before]
        return (seen[(*before, w)] + ngram_lm.PRIOR * shorter) / (n + ngram_lm.PRIOR) if n else shorter

    for (_, text), r in zip(rows, got, strict=True):
        t = [None, *toks(text)]
        assert (r["n_tokens"], r["n_known"]) == (len(t) - 1, sum(seen[(w,)] > 0 for w in t[1:]))
        assert math.isclose(r["base_score"], sum(math.log10(alone(w)) for w in t[1:]), rel_tol=1e-9)
        model = sum(math.log10(chance(tuple(t[max(i - order + 1, 0) : i]), t[i])) for i in range(1, len(t)))
        assert abs(r["score"] - model) < 2e-4 * len(t)
    return total


@pytest.mark.parametrize("shard", [1 << 22, 64])
def test_brute_force(spark, scratch, monkeypatch, shard):
    monkeypatch.setattr(ngram_lm, "SHARD_TOKENS", shard)
    pick = random.Random(4)
    said = lambda n: " ".join(pick.choice("abcdefghijklmnopqrstuvwxyzÉ") * pick.randint(1, 3) for _ in range(n))
    rows = list(enumerate([said(pick.randint(0, 60)) for _ in range(60)] + [None, "", "Zz9 zz9", "a " * 20_000, "?" * 50_000]))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, Score string")
    model = ngram_lm.train(docs.where("doc_id < 50"), f"{scratch}/m")
    got = sorted(ngram_lm.score(docs, model).collect(), key=lambda r: r["doc_id"])
    assert model.total == check(rows, [t for i, t in rows if i < 50], got)
    assert ngram_lm.score(docs.select("doc_id", "text").limit(0), model).count() == 0
    nothing = ngram_lm.train(docs.limit(0), f"{scratch}/n")
    assert all(r["n_known"] == 0 and r["score"] == r["base_score"] for r in ngram_lm.score(docs.select("text"), nothing).collect())


@pytest.mark.parametrize("order", [1, 2, 4])
def test_other_orders(spark, scratch, order):
    rows = [(1, "a b c d a b c e"), (2, "a b c d"), (3, None), (4, "d a b c d e f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(ngram_lm.score(docs, ngram_lm.train(docs.where("doc_id < 4"), scratch, order)).collect(), key=lambda r: r["doc_id"])
    check(rows, [t for i, t in rows if i < 4], got, order)


def test_successors_of_a_common_word_are_divided(spark, scratch, monkeypatch):
    monkeypatch.setattr(ngram_lm, "SHARD_TOKENS", 256)
    pick = random.Random(5)
    rows = [(i, " ".join(f"the w{pick.randint(0, 2000)}" for _ in range(100))) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = ngram_lm.train(docs, scratch)
    held = model.splits[0][2]
    assert held.sum() > 1900 and held.max() < 400
    got = sorted(ngram_lm.score(docs, model).collect(), key=lambda r: r["doc_id"])
    check(rows, [t for _, t in rows], got)


def test_tables(spark, sf001):
    rows = sorted((r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect())
    got = sorted(ngram_lm.scored_documents(spark, sf001).collect(), key=lambda r: r["doc_id"])
    held = {d for d, _ in rows if zlib.crc32(str(d).encode()) % 5 == 1}
    assert {r["doc_id"] for r in got if r["held_out"]} == held
    assert {r["train_tokens"] for r in got} == {check(rows, [t for d, t in rows if d not in held], got)}
    assert sum(r["score"] for r in got if r["held_out"]) > sum(r["base_score"] for r in got if r["held_out"])
