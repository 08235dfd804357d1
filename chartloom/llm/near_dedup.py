"""Near-duplicate groups by a MinHash LSH forest.

A document is the set of its 5-word shingles; two are linked when their sets
have a Jaccard similarity of 0.75 or more.  Equal sets are one class, and only
classes are compared.

Each class has 16 signatures of 8 MinHash values.  For every tree, classes are
sorted by that tree's signature, and neighbours in the order whose signatures
share at least two values are candidates: where texts are alike, the order goes
by later values too, so the depth adapts to the region.  Two linked classes
share two values in some tree with a probability above 0.999998.  Candidates are
confirmed on the full shingle sets, first those of a few trees, then those of
all trees that would still join two components.

A text's only link may hide behind neighbours that are almost similar enough.
So components that a refused candidate still holds apart are compared exactly:
two linked sets share one of their rarest shingles, early enough in both.

Words are separated by white space, with A-Z in lower case.  Defined cases: a
text of one to four words is one shingle; a null or empty text is linked with
nothing; a document without doc_id is linked with nothing and stays; rows that
repeat a doc_id are one document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, Row

from chartloom.llm.components import components
from chartloom.llm.frames import documents, run_folder, stored
from chartloom.llm.words import NOT_SPACE, RangeHashes, Texts, mix64, random_keys, split_words

SHINGLE = 5
TREES, DEPTH = 16, 8
MIN_SHARED = 2
FIRST_TREES = 3
COUNT_SLOTS = 1 << 21
_FACTORS = (random_keys(TREES * DEPTH, 11) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def shingles(part: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every shingle of the texts, in order of rows."""
    counts, first = part.counts, part.bounds[:-1]
    n = np.where(counts >= SHINGLE, counts - SHINGLE + 1, (counts > 0).astype(np.int64))
    row = np.repeat(np.arange(part.n_rows), n)
    start = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n) + first[row]
    return row, RangeHashes(part.hashes(), 1).of(start, np.minimum(start + SHINGLE, part.bounds[1:][row]))


def distinct_shingles(part: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The same with each row's repeated shingles once, sorted by hash in a row."""
    row, hashes = shingles(part)
    order = np.argsort(hashes, kind="stable")
    order = order[np.argsort(row[order].astype(np.int32), kind="stable")]
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    return row[new], hashes[new]


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids = batch.column("doc_id")
        for part in split_words(batch.column("text"), NOT_SPACE, True, 1 << 20):
            row, hashes = distinct_shingles(part)
            size = np.bincount(row, minlength=part.n_rows)
            full = np.flatnonzero(size)
            prints = np.zeros((2, part.n_rows), np.uint64)
            least = np.zeros((part.n_rows, TREES * DEPTH), np.uint32)
            if len(full):
                starts = (np.cumsum(size) - size)[full]
                for k in range(2):
                    prints[k, full] = np.add.reduceat(mix64(hashes + np.uint64(k)), starts)
                low = hashes.astype(np.uint32)
                for k, factor in enumerate(_FACTORS):
                    least[full, k] = np.minimum.reduceat(low * factor, starts)
            yield pa.RecordBatch.from_arrays(
                [
                    doc_ids.slice(part.first_row, part.n_rows),
                    pa.array(size.astype(np.int64)),
                    *(pa.array(p.view(np.int64)) for p in prints),
                    pa.array([s.tobytes() for s in least], pa.binary()),
                ],
                ["doc_id", "n_shingles", "print1", "print2", "signature"],
            )


_NEIGHBOURS = "tree int, a long, b long, edge string, part int, key binary"


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of neighbours in a sorted partition that share enough of their
    signatures, and the partition's first and last row for its neighbours."""
    part, last = TaskContext.get().partitionId(), None
    for batch in batches:
        rows = list(zip(*(batch.column(c).to_pylist() for c in ("tree", "key", "node"))))
        out = []
        if last is None and rows:
            out.append((rows[0][0], rows[0][2], None, "first", part, rows[0][1]))
        for row in rows:
            if last is not None and last[0] == row[0] and last[1][: 4 * MIN_SHARED] == row[1][: 4 * MIN_SHARED]:
                out.append((row[0], last[2], row[2], None, None, None))
            last = row
        yield _batch(out)
    if last is not None:
        yield _batch([(last[0], last[2], None, "last", part, last[1])])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.binary()]
    columns = list(zip(*rows)) or [()] * 6
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [c.split()[0] for c in _NEIGHBOURS.split(", ")])


def candidates(classes: DataFrame, work: str) -> DataFrame:
    """Pairs (tree, a, b) of neighbouring classes (node, signature) in any tree."""
    step = 4 * DEPTH
    trees = F.explode(F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.struct(t.alias("tree"), F.substring(F.col("signature"), t * step + 1, F.lit(step)).alias("key"))))
    rows = classes.select("node", trees.alias("t")).select("node", "t.tree", "t.key")
    ordered = rows.repartitionByRange("tree", "key", "node").sortWithinPartitions("tree", "key", "node")
    found = stored(ordered.mapInArrow(_neighbours, _NEIGHBOURS), f"{work}/neighbours")
    # Two rows for each partition.
    edges = sorted(found.where("edge IS NOT NULL").collect(), key=lambda r: (r["part"], r["edge"]))
    across = [
        Row(tree=x["tree"], a=x["a"], b=y["a"])
        for x, y in zip(edges, edges[1:])
        if (x["edge"], y["edge"]) == ("last", "first") and x["tree"] == y["tree"] and x["key"][: 4 * MIN_SHARED] == y["key"][: 4 * MIN_SHARED]
    ]
    pairs = found.where("edge IS NULL").select("tree", "a", "b")
    return pairs.union(classes.sparkSession.createDataFrame(across, "tree int, a long, b long")) if across else pairs


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in split_words(batch.column("text"), NOT_SPACE, True, 1 << 20):
            row, hashes = distinct_shingles(part)
            ends = np.searchsorted(row, np.arange(part.n_rows + 1)).tolist()
            found = pa.array([hashes[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(part.first_row, part.n_rows), found], ["node", "shingles"])


@F.arrow_udf(BooleanType())
def _linked(a: pa.Array, b: pa.Array) -> pa.Array:
    out = []
    for x, y in zip(a, b):
        x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
        both = len(x) + len(y) - len(np.union1d(x, y))
        out.append(100 * both >= 75 * (len(x) + len(y) - both))
    return pa.array(out, pa.bool_())


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    found = pairs.join(sets.toDF("a", "set_a").hint("shuffle_hash"), "a").join(sets.toDF("b", "set_b").hint("shuffle_hash"), "b")
    return found.where(_linked("set_a", "set_b")).select("a", "b")


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(COUNT_SLOTS - 1)).astype(np.int64)


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNT_SLOTS, np.int64)
    for batch in batches:
        for held in batch.column("shingles"):
            np.add.at(counts, _slot(np.frombuffer(held.as_buffer(), np.uint64)), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])


def rare_shingles(sets: DataFrame) -> DataFrame:
    """The rarest quarter of each set (node, root, shingles), without shingles of
    one set only: shingle, node, root, size and how many of the set's shingles
    are left from this one on.  How often shingles occur is counted in a table
    of fixed size; it only orders them, so shared slots cost time, not links."""
    found = sets.select("shingles").mapInArrow(_slot_counts, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNT_SLOTS, np.uint32)
    counts[found["slot"].to_numpy()] = np.minimum(found["n"].to_numpy(), 2**32 - 1)
    shared = sets.sparkSession.sparkContext.broadcast(counts)

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            picked, rows, left, sizes = [np.zeros(0, np.uint64)], [], [], []
            for held in batch.column("shingles"):
                hashes = np.frombuffer(held.as_buffer(), np.uint64)
                seen = shared.value[_slot(hashes)]
                first = np.lexsort((hashes, seen))[: len(hashes) // 4 + 1]
                at = np.flatnonzero(seen[first] > 1)
                picked.append(hashes[first[at]])
                left.append(len(hashes) - at)
                rows.append(len(at))
                sizes.append(len(hashes))
            row = np.repeat(np.arange(len(rows)), rows)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate(picked).view(np.int64)),
                    batch.column("node").take(pa.array(row)),
                    batch.column("root").take(pa.array(row)),
                    pa.array(np.array(sizes, np.int32)[row]),
                    pa.array(np.concatenate([np.zeros(0, np.int64), *left]).astype(np.int32)),
                ],
                ["shingle", "node", "root", "size", "remaining"],
            )

    return sets.mapInArrow(rare, "shingle long, node long, root long, size int, remaining int")


def pairs_across(rare: DataFrame) -> DataFrame:
    """Pairs (a, b) of different components that share a rare shingle and can
    still be similar enough.  Sets of a shingle's largest component meet only
    those of the others, never each other."""
    roots = rare.groupBy("shingle", "root").count().groupBy("shingle").agg(F.max_by("root", "count").alias("main"), F.count("*").alias("roots"))
    shared = rare.join(roots.where("roots > 1").drop("roots"), "shingle")
    x, y = shared.where("root <> main").alias("x"), shared.drop("main").alias("y")
    able = "4 * least(x.size, y.size) >= 3 * greatest(x.size, y.size) AND 7L * least(x.remaining, y.remaining) >= 3L * (x.size + y.size)"
    found = x.join(y, "shingle").where(f"x.root <> y.root AND (y.root = x.main OR x.node < y.node) AND {able}")
    return found.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def links_across(pairs: DataFrame, groups: DataFrame, full: DataFrame, work: str) -> DataFrame:
    """Links (a, b) between components that some pair of candidates still holds apart."""
    nodes = full.select("node").distinct().join(groups, "node", "left").select("node", F.coalesce("root", "node").alias("root"))
    nodes = stored(nodes, f"{work}/nodes")
    held = pairs.select("a", "b").distinct().join(nodes.toDF("a", "root_a"), "a").join(nodes.toDF("b", "root_b"), "b").where("root_a <> root_b")
    roots = held.select(F.explode(F.array("root_a", "root_b")).alias("root")).distinct()
    apart = stored(full.join(nodes.join(roots, "root", "left_semi"), "node"), f"{work}/apart")
    rare = stored(rare_shingles(apart), f"{work}/rare")
    return confirmed(stored(pairs_across(rare), f"{work}/pairs"), apart.select("node", "shingles"))


def near_duplicates_of(docs: DataFrame, work: str) -> DataFrame:
    """Groups of documents (doc_id, text): doc_id, n_shingles, component_id (the
    smallest doc_id that links lead to) and kept."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(docs.mapInArrow(_signatures, "doc_id long, n_shingles long, print1 long, print2 long, signature binary"), f"{work}/signed")
    sets = signed.where("doc_id IS NOT NULL AND n_shingles > 0")
    classes = sets.groupBy("print1", "print2").agg(F.min(F.struct("doc_id", "signature")).alias("c")).select("print1", "print2", "c.*")
    classes = stored(classes.withColumnRenamed("doc_id", "node"), f"{work}/classes")
    pairs = candidates(classes, work)

    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = docs.join(involved.hint("shuffle_hash"), "doc_id", "left_semi")
    # A doc_id that repeats with other words has several sets; each of them may link it.
    full = stored(texts.mapInArrow(_sets, "node long, shingles binary").dropDuplicates(), f"{work}/sets")

    first = stored(confirmed(pairs.where(F.col("tree") < FIRST_TREES).select("a", "b").distinct(), full), f"{work}/links")
    groups = components(first, f"{work}/components")
    label = lambda side: groups.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}"))
    apart = pairs.select("a", "b").distinct().join(label("a"), "a", "left").join(label("b"), "b", "left")
    apart = apart.where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")
    more = stored(confirmed(apart, full), f"{work}/more-links")
    # Rows that repeat a doc_id with other words tie their classes together.
    same = sets.groupBy("doc_id").agg(F.count_distinct("print1", "print2").alias("n")).where("n > 1").select("doc_id")
    ties = sets.join(same, "doc_id").join(classes.select("print1", "print2", "node"), ["print1", "print2"]).select("doc_id", "node")
    groups = components(groups.union(more).union(ties), f"{work}/more-components")
    last = stored(links_across(pairs, groups, full, f"{work}/across"), f"{work}/last-links")
    groups = components(groups.union(last), f"{work}/all-components")

    root = classes.select("print1", "print2", "node").join(groups, "node", "left").select("print1", "print2", F.coalesce("root", "node").alias("root"))
    found = signed.drop("signature").join(root, ["print1", "print2"], "left")
    component = F.when(F.col("doc_id").isNull() | (F.col("n_shingles") == 0), F.col("doc_id")).otherwise(F.col("root"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates_of(documents(spark, tables_dir), run_folder(spark, "near-dedup"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, with all its columns."""
    work = run_folder(docs.sparkSession, "near-dedup")
    gone = near_duplicates_of(docs, work).where("NOT kept").select(F.col("doc_id").alias("_gone")).distinct()
    gone = stored(gone, f"{work}/gone")
    return docs.join(gone.hint("shuffle_hash"), docs["doc_id"].cast("long") == gone["_gone"], "left_anti")
