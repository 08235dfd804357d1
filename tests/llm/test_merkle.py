import hashlib
import random

import pytest

from chartloom.llm.merkle import F, folded, leaf, manifest, proof_digest, verify

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, Digest string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(r):
    values = [None if v is None else str(v) for v in (r[0], r[3], r[2], r[4], r[1])]
    return h(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def tree(leaves, fan_out):
    """Root, and for each leaf the siblings in order."""
    nodes, siblings = [(d, [i]) for i, d in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        runs, nodes = [nodes[i : i + fan_out] for i in range(0, len(nodes), fan_out)], []
        for run in runs:
            for digest, below in run:
                for i in below:
                    siblings[i] += [d for d, b in run if b is not below]
            nodes.append((h(*[d for d, _ in run]), [i for _, b in run for i in b]))
    return nodes[0][0], siblings


def expected(rows, fan_out):
    def order(v):
        return (v is not None, v.encode() if isinstance(v, str) else v or 0)

    groups = {}
    for r in sorted(rows, key=lambda r: (order(r[3]), order(r[0]), row_digest(r))):
        groups.setdefault(r[3], []).append((r[0], row_digest(r)))
    below = [tree([d for _, d in g], fan_out) for g in groups.values()]
    root, above = tree([top for top, _ in below], fan_out)
    return sorted(
        (str(doc_id), digest, top, root, h(*own, *up))
        for group, (top, siblings), up in zip(groups.values(), below, above)
        for (doc_id, digest), own in zip(group, siblings)
    )


def got(found):
    rows = found.select(F.col("doc_id"), "leaf", "subroot", "root", proof_digest(F.col("proof"))).collect()
    return sorted((str(r[0]), *r[1:]) for r in rows)


@pytest.mark.parametrize("fan_out", [2, 3, 4])
def test_equals_plain_trees(spark, fan_out):
    pick = random.Random(fan_out)
    rows = [(i, pick.choice(["", "a\nb", "é" * 5, None]), "en", pick.choice(["b", "b", "b", "é", "Z", "lone"][: 5 + (i == 7)]), i, "x") for i in range(70)]
    rows += [(None, None, None, None, None, None), (3, "again", "en", "b", 1, None), (80, "x" * 300_000, None, "b", None, None)]
    rows += [(90, "same", "en", "Z", 4, None)] * 2
    docs = spark.createDataFrame(rows, SCHEMA)
    found = manifest(docs, fan_out)
    assert got(found) == expected(rows, fan_out)
    assert found.where(folded(F.col("leaf"), F.col("proof")) != F.col("root")).isEmpty()


def test_changes_are_found(spark):
    rows = [(i, f"text\n{i}", "en", f"s{i % 4}", i, None) for i in range(40)]
    known = manifest(spark.createDataFrame(rows, SCHEMA)).cache()
    now = [r if r[0] % 7 else (r[0], r[1].replace("\n", ""), *r[2:]) for r in rows if r[0] != 5] + [(99, "new", "en", "s1", 1, None)]
    found = {r["doc_id"]: (r["verified"], r["folded_root"]) for r in verify(spark.createDataFrame(now, SCHEMA), known).collect()}
    assert found.keys() == {r[0] for r in rows}
    assert all(ok == (doc_id % 7 > 0 and doc_id != 5) for doc_id, (ok, _) in found.items())
    assert found[5][1] is None and found[7][1] not in (None, found[1][1])


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(1, "a", None, None, 1, None)], SCHEMA)
    row = manifest(one).first()
    assert row["leaf"] == row["subroot"] == row["root"] == one.select(leaf()).first()[0] and row["proof"] == []
    assert manifest(one.limit(0)).count() == 0
