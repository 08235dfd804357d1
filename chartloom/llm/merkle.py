"""Merkle manifest of a document table: one root digest for all of it, and for each
row the sibling digests that lead from its own digest to the root.

Each source has a tree of its own over its rows in ascending doc_id; the sources'
roots, in ascending order, are the leaves of the last tree.  A tree grows level by
level.  Every node finds the others of its run by equality joins on their computed
places, and the first node of a run emits the parent.  Each level is written before
the next one starts, and rows are numbered across partitions, so a source may hold
any part of all rows.

H is the SHA-256 of its inputs joined, as lower-case hex; digests go in as hex text.
Inside trees and proofs digests are bytes, half as long.

Defined cases: every row is a leaf, repeated rows too; null values have a mark of
their own and differ from empty text; null sources and ids come first; a lone leaf is
its source's root, and a lone source's root is the root; an empty table has an empty
manifest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.llm.frames import run_folder, stored
from chartloom.operators.loading import number_rows

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEPS = "array<struct<left binary, right binary>>"


def leaf(*fields: str) -> Column:
    """Digest of a row: each field as its UTF-8 length, ':' and value, or '-' if null."""
    values = [F.col(f).cast("string") for f in fields or FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _text(digests: Column) -> Column:
    """Digests, one or several in a row, as hex text."""
    return F.lower(F.hex(digests))


def proof_digest(proof: Column) -> Column:
    """H of all siblings from the leaf to the root, left to right on each level."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: _text(F.concat(s["left"], s["right"]))), ""), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its siblings give."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(_text(s["left"]), node, _text(s["right"])), 256))


def _level(nodes: DataFrame, fan_out: int) -> DataFrame:
    """Nodes (tree, place, size, digest) with the digests of their run's other nodes
    to the left and to the right."""
    slot = F.col("place") % fan_out
    found = nodes
    for k in range(1, fan_out):
        other = nodes.select("tree", F.col("place").alias("_at"), F.col("digest").alias(f"_{k}"))
        at = F.col("place") - slot + (slot + k) % fan_out
        found = found.withColumn("_at", at).join(other, ["tree", "_at"], "left").drop("_at")
    # The k-th neighbour of slot s wraps round to the left side from k = fan_out - s on.
    none = F.lit(b"")
    left = F.concat(*[F.when(slot + k >= fan_out, F.coalesce(f"_{k}", none)).otherwise(none) for k in range(1, fan_out)])
    right = F.concat(*[F.when(slot + k < fan_out, F.coalesce(f"_{k}", none)).otherwise(none) for k in range(1, fan_out)])
    return found.select("tree", "place", "size", "digest", left.alias("left"), right.alias("right"))


def _grow(leaves: DataFrame, fan_out: int, work: str) -> tuple[list[DataFrame], DataFrame]:
    """Levels of all trees from the leaves up, and each tree's root (tree, digest).
    `size` is the number of the tree's nodes on the level; a tree ends where it is 1."""
    levels, roots, nodes = [], leaves.where("size = 1"), leaves.where("size > 1")
    height, largest = 0, leaves.agg(F.max("size")).first()[0] or 1
    while largest > 1:
        level = stored(_level(nodes, fan_out), f"{work}/{height}")
        parents = level.where(F.col("place") % fan_out == 0).select(
            "tree",
            (F.col("place") / fan_out).cast("long").alias("place"),
            F.ceil(F.col("size") / fan_out).alias("size"),
            F.unhex(F.sha2(_text(F.concat("digest", "right")), 256)).alias("digest"),
        )
        levels.append(level)
        roots, nodes = roots.unionByName(parents.where("size = 1")), parents.where("size > 1")
        height, largest = height + 1, -(-largest // fan_out)
    return levels, roots.select("tree", "digest")


def _with_proofs(leaves: DataFrame, levels: list[DataFrame], fan_out: int, name: str) -> DataFrame:
    """The leaves with the steps to their tree's root.  Steps are put together from the
    top down, so what many leaves share is joined once for each of its nodes, and whole
    proofs are not shuffled."""
    none, own = F.array().cast(STEPS), F.array(F.struct("left", "right"))
    if not levels:
        return leaves.withColumn(name, none)
    above = None
    for height, level in reversed(list(enumerate(levels))):
        rows = level.select("tree", "place", own.alias("_step"))
        if height == 0:
            rows = leaves.join(rows, ["tree", "place"], "left")
        if above is not None:
            parents = above.select("tree", F.col("place").alias("_up"), F.col("_steps").alias("_rest"))
            rows = rows.withColumn("_up", (F.col("place") / fan_out).cast("long")).join(parents, ["tree", "_up"], "left").drop("_up")
        else:
            rows = rows.withColumn("_rest", none)
        above = rows.withColumn("_steps", F.concat(F.coalesce("_step", none), F.coalesce("_rest", none))).drop("_step", "_rest")
    return above.withColumnRenamed("_steps", name)


def manifest(docs: DataFrame, fan_out: int = 3) -> DataFrame:
    """One row per row of docs: doc_id, source, leaf, copy (its number among rows of that
    doc_id, from 1), subroot (its source's), root and proof, an array of steps with the
    siblings left and right of the path."""
    work = run_folder(docs.sparkSession, "manifest")
    copies = Window.partitionBy("doc_id").orderBy("source", "leaf")
    rows = docs.select("doc_id", "source", leaf().alias("leaf")).withColumn("copy", F.row_number().over(copies))
    rows = number_rows(rows, ["source", "doc_id", "leaf"], "n")
    sources = stored(rows.groupBy("source").agg(F.min("n").alias("tree"), F.count("*").alias("size")), f"{work}/sources")
    named = sources.select(F.col("source").alias("_source"), "tree", "size")
    leaves = rows.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    leaves = stored(leaves.withColumn("place", F.col("n") - F.col("tree")).drop("n"), f"{work}/leaves")
    levels, subroots = _grow(leaves.select("tree", "place", "size", F.unhex("leaf").alias("digest")), fan_out, f"{work}/rows")

    # A tree's number is that of its first row, so trees ascend as their sources do.
    top = number_rows(subroots, ["tree"], "n").select(F.col("tree").alias("below"), F.col("digest").alias("subroot"), (F.col("n") - 1).alias("place"))
    top = stored(top.select("*", F.lit(sources.count()).cast("long").alias("size"), F.lit(0).cast("long").alias("tree")), f"{work}/top")
    upper, root = _grow(top.select("tree", "place", "size", F.col("subroot").alias("digest")), fan_out, f"{work}/sources-up")
    ends = _with_proofs(top, upper, fan_out, "_higher").join(root.select("tree", F.col("digest").alias("root")), "tree")
    ends = stored(ends.select(F.col("below").alias("tree"), _text(F.col("subroot")).alias("subroot"), _text(F.col("root")).alias("root"), "_higher"), f"{work}/ends")
    found = _with_proofs(leaves, levels, fan_out, "_own").join(ends, "tree")
    return found.select("doc_id", "copy", "source", "leaf", "subroot", "root", F.concat("_own", "_higher").alias("proof"))


def verify(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Check docs against a manifest made earlier: its rows with folded_root, computed
    from the digests that the rows have now, and verified.  A row that is gone has a
    null folded_root and isn't verified.  Several rows of one doc_id are compared in
    the order of their source and digest."""
    copies = Window.partitionBy("doc_id").orderBy("source", "leaf")
    now = docs.select("doc_id", "source", leaf().alias("leaf")).withColumn("copy", F.row_number().over(copies))
    now = now.select(F.col("doc_id").alias("_id"), F.col("copy").alias("_copy"), F.col("leaf").alias("_now"))
    found = known.join(now, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("copy") == F.col("_copy")), "left")
    found = found.withColumn("folded_root", folded(F.col("_now"), F.col("proof")))
    return found.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))).drop("_id", "_copy", "_now")
