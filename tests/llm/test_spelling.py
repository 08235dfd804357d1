import random
from collections import Counter

import pytest

from chartloom.llm.spelling import F, variants, words_of


def edits(word, alphabet):
    """Every text one edit away."""
    for i in range(len(word) + 1):
        yield from (word[:i] + c + word[i:] for c in alphabet)
        if i < len(word):
            yield word[:i] + word[i + 1 :]
            yield from (word[:i] + c + word[i + 1 :] for c in alphabet)


def expected(words, min_length, min_count, ratio):
    counts = {w: n for w, n in Counter(words).items() if len(w) >= min_length and n >= min_count}
    alphabet = sorted({c for w in counts for c in w})
    near = {w: {e for e in edits(w, alphabet) if e in counts and e != w} for w in counts}
    forms = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    forms = {w: f if f is not None and counts[f] >= ratio * counts[w] else None for w, f in forms.items()}

    def root(w):
        return w if forms[w] is None else root(forms[w])

    return {(w, forms[w], root(w), n, len(near[w]), counts.get(forms[w])) for w, n in counts.items()}


@pytest.mark.parametrize("seed, min_length", [(1, 7), (2, 1), (3, 3)])
def test_equals_brute_force(spark, seed, min_length):
    pick, words = random.Random(seed), []
    for _ in range(120):
        stem = "".join(pick.choice("abé") for _ in range(pick.randint(1, 12)))
        for n in (60, 5, 1):
            words += [stem] * n
            stem = pick.choice(list(edits(stem, "abé")))
    words = [w for w in words if w]
    found = variants(spark.createDataFrame([(w,) for w in words], "word string"), min_length, 2, 3)
    rows = found.collect()
    assert len(rows) == len(set(rows)) and {tuple(r) for r in rows} == expected(words, min_length, 2, 3)


def test_very_long_words(spark):
    # Words around the length from which pairs are found by hashes.
    long = ["ab" * n + tail for n in (18, 19, 20, 21, 400) for tail in ("", "b", "c", "bc")] + ["a" * n for n in range(36, 46)]
    long += ["x" + "ab" * 400, "ab" * 200 + "z" + "ab" * 200, "ab" * 200 + "zb" + "ab" * 199]
    words = [w for i, w in enumerate(long) for _ in range(2 + i % 5 * 9)]
    found = variants(spark.createDataFrame([(w,) for w in words], "word string"))
    assert {tuple(r) for r in found.collect()} == expected(words, 7, 2, 10)


def test_words_of_odd_texts(spark):
    rows = [(1, "Straße-ÉCOLE Ærø×÷9x", "A"), (2, None, "b"), (None, "", None), (3, "\u212a don't", None), (3, "\u212a don't", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Word string")
    found = sorted(tuple(r) for r in words_of(docs).collect())
    assert found == sorted([(1, w) for w in ("straße", "École", "Ærø×÷", "x")] + [(3, "don"), (3, "t")] * 2)
    assert variants(words_of(docs.limit(0))).count() == 0
