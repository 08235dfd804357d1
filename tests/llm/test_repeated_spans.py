import hashlib
import random
import re

from chartloom.llm.repeated_spans import documents_without_repeats, remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows):
    """What stays of each (doc_id, text), in order."""
    first = {}
    texts = [WORD.findall(t or "") for _, t in rows]
    for (doc_id, _), words in zip(rows, texts):
        if doc_id is not None:
            for k in range(len(words) - 49):
                run = tuple(words[k : k + 50])
                first[run] = min(first.get(run, doc_id), doc_id)
    out = []
    for (doc_id, _), words in zip(rows, texts):
        gone = set()
        if doc_id is not None:
            for k in range(len(words) - 49):
                if first[tuple(words[k : k + 50])] < doc_id:
                    gone.update(range(k, k + 50))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        out.append((doc_id, len(words), len(gone), kept))
    return out


def test_brute_force(spark, scratch):
    pick = random.Random(5)
    said = lambda n: [pick.choice(["a", "b", "É", "d,"]) for _ in range(n)]
    passages = [said(n) for n in (50, 51, 49, 90, 300)]
    rows = []
    for doc_id in range(40):
        words = said(pick.randint(0, 70))
        for _ in range(pick.randint(0, 3)):
            passage = pick.choice(passages)
            cut = pick.randint(0, 20)
            words += passage[cut:] + said(pick.randint(0, 30))
        rows.append((doc_id, "\t ".join(words)))
    rows += [(50, rows[3][1]), (50, rows[3][1]), (50, rows[4][1]), (51, None), (52, ""), (None, rows[3][1]), (53, "x " * 20_000), (54, "x\n" * 120), (55, "y\x1c" * 9_000)]
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, row_key int")
    got = [(r["doc_id"], r["n_words"], r["n_removed"], bytes(r["kept"]).decode()) for r in remove_repeats(docs, scratch).collect()]
    assert sorted(got, key=str) == sorted(brute_force(rows), key=str)


def test_no_documents(spark, scratch):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string"), scratch).count() == 0


def test_tables(spark, sf001):
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    want = sorted((d, n, g, hashlib.sha256(k.encode()).hexdigest()) for d, n, g, k in brute_force(rows))
    assert sorted(map(tuple, documents_without_repeats(spark, sf001).collect())) == want
    assert any(n for _, _, n, _ in want)
