import hashlib
import os
import random
import re

import pytest

from chartloom.llm import decontaminate
from chartloom.llm.decontaminate import contaminated_documents, contamination, drop_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        size = min(13, len(item))
        for k in range(len(item) - size + 1 if size else 0):
            for at in range(len(doc) - size + 1):
                if doc[at : at + size] == item[k : k + size]:
                    hit.update(range(at, at + size))
                    found.add(item_id)
    return len(doc), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(doc)


@pytest.mark.parametrize("at_once", [200_000, 7])
def test_brute_force(spark, scratch, monkeypatch, at_once):
    monkeypatch.setattr(decontaminate.pattern_blocks, "__defaults__", (at_once,))
    pick = random.Random(3)
    said = lambda n: " ".join(pick.choice(["a", "B", "é", "7"]) for _ in range(n))
    items = [("1", said(30)), ("10", said(14)), ("2", "one, Two three"), ("3", "x"), ("4", None), ("5", "..."), ("6", said(13))]
    items.append(("7", items[0][1]))
    texts = [said(400) for _ in range(6)] + [f"{said(40)} {t}-{said(9)}" for _, t in items if t]
    texts += [None, "", "x", "one two", "three", "ONE TWO;three " * 3, "y " * 300 + items[0][1].upper(), "z" * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = contamination(docs, benchmark, scratch).collect()
    assert len(got) == len(texts)
    for row in got:
        want = brute_force(texts[row["doc_id"]], items)
        assert (row["n_words"], row["n_hit"], row["items"], row["contaminated"]) == want, texts[row["doc_id"]]
    kept = {r["doc_id"] for r in drop_contaminated(docs, benchmark).collect()}
    assert kept == {r["doc_id"] for r in got if not r["contaminated"]}
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)
    assert drop_contaminated(docs.limit(0), benchmark).count() == 0


def test_repeated_rows_and_ids(spark, monkeypatch):
    monkeypatch.setattr(decontaminate.pattern_blocks, "__defaults__", (1,))
    benchmark = spark.createDataFrame([("1", "one two"), ("2", "six"), ("3", "two three")], "item_id string, text string")
    rows = [(1, "one two three", "x"), (1, "one two three", "y"), (1, "clean", "z"), (None, "six", None), (None, None, "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Items string")
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r["Items"] for r in kept.collect()) == ["n", "z"]


def test_tables(spark, sf001):
    items = [(str(r["item_id"]), r["text"]) for r in spark.read.parquet(os.path.join(sf001, "benchmark.parquet")).collect()]
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    runs = {}
    for item_id, text in items:
        item = words(text)
        for k in range(len(item) - 12):
            runs.setdefault(tuple(item[k : k + 13]), set()).add(item_id)
    for row in contaminated_documents(spark, sf001).collect():
        doc, hit, found = words(texts[row["doc_id"]]), set(), set()
        for k in range(len(doc) - 12):
            if names := runs.get(tuple(doc[k : k + 13])):
                hit.update(range(k, k + 13))
                found |= names
        assert (row["n_words"], row["n_hit"], row["n_items"]) == (len(doc), len(hit), len(found))
        assert row["items_sha256"] == hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
