import random
import re

from chartloom.llm.components import components
from chartloom.llm.near_dedup import drop_near_duplicates, near_duplicates, near_duplicates_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def brute_force(rows):
    """doc_id, set size and smallest reachable doc_id of each document."""
    sets = {d: shingle_set(t) for d, t in rows}
    holders = {}
    for d, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(d)
    root = {d: d for d in sets}

    def top(d):
        while root[d] != d:
            d = root[d]
        return d

    for d, s in sets.items():
        common = {}
        for x in s:
            for other in holders[x]:
                common[other] = common.get(other, 0) + 1
        for other, both in common.items():
            if 100 * both >= 75 * (len(s) + len(sets[other]) - both):
                a, b = top(d), top(other)
                root[max(a, b)] = min(a, b)
    return sorted((d, len(s), top(d), top(d) == d) for d, s in sets.items())


def test_brute_force(spark, scratch):
    pick = random.Random(9)
    said = lambda n: [pick.choice("abcdefgh") * pick.randint(1, 9) for _ in range(n)]
    rows = []
    for _ in range(25):
        words = said(pick.randint(1, 120))
        for _ in range(pick.randint(1, 12)):
            for _ in range(pick.randint(0, 2)):
                words[pick.randrange(len(words))] = pick.choice("xyz")
            rows.append(" ".join(words))
    rows += ["", None, "a", "A", "a b", "a b c d", "w " * 30_000, "W\n" * 6, " ".join(said(20_000))]
    pick.shuffle(rows)
    rows = list(enumerate(rows, 10))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, near_duplicates_of(docs, scratch).collect())) == brute_force(rows)


def test_link_behind_almost_similar_texts(spark, scratch):
    """Light copies of a text, and heavily edited ones that are linked with few of them."""
    pick = random.Random(4)
    rows = []
    for family in range(6):
        base = [f"{family}w{k}" for k in range(200)]
        for edits in [1] * 60 + [2] * 30 + [5, 6, 6, 7, 7, 8] * 4:
            words = list(base)
            for k in range(edits):
                words[pick.randrange(200)] = f"x{len(rows)}y{k}"
            rows.append(" ".join(words))
    pick.shuffle(rows)
    rows = list(enumerate(rows))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, near_duplicates_of(docs, scratch).collect())) == brute_force(rows)


def test_tables(spark, sf001):
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert sorted(map(tuple, near_duplicates(spark, sf001).collect())) == brute_force(rows)


def test_documents_keep_their_columns(spark):
    text = "one two three four five six seven"
    rows = [(1, text, "x"), (2, text, "y"), (None, text, "z"), (None, None, "n"), (3, "other", None), (3, "other", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Node string")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["Node"] or "" for r in kept.collect()) == ["", "", "n", "x", "z"]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_repeated_ids_keep_the_links_of_every_text(spark, scratch):
    said = lambda name, edit: " ".join([f"{name}{k}" for k in range(60)] + [edit])
    rows = [(1, said("a", "x")), (1, said("b", "x")), (1, said("c", "x")), (2, said("a", "y")), (3, said("b", "y")), (4, said("c", "y")), (5, "else")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r["doc_id"], r["component_id"]) for r in near_duplicates_of(docs, scratch).collect()}
    assert found == {(1, 1), (2, 1), (3, 1), (4, 1), (5, 5)}


def test_components_of_a_long_chain(spark, scratch):
    links = spark.createDataFrame([(k, k + 1) for k in range(3000) if k != 1000], "a long, b long").repartition(7)
    found = components(links, scratch).collect()
    assert sorted(map(tuple, found)) == [(k, 0 if k <= 1000 else 1001) for k in range(3001) if k not in (0, 1001)]
