"""Groups of spelling variants: words that differ by one inserted, deleted or replaced
letter, and for each the far more frequent word that it probably stands for.

Near words are found by walking a trie.  The trie is a table of edges, and a walk is a
row (word, position, node, edited).  On each level all walks are joined with the edges
of that level: an unedited walk follows its own word, and may leave it once by
replacing or skipping a letter; an edited one must match from then on.  Walks that end
on a word are its near words.

Three things keep the walks few.  Each word is also walked backwards, so an edit is
looked for only in the second half of either direction, where nodes have few children.
Letters are only skipped or replaced by smaller ones; the other word of the pair finds
the rest.  And an edge knows the letters that follow it, so walks that can't go on are
never written.

Every level would be a job of its own, so words over `LONGEST` letters are paired by
the hashes of what stands before and after each possible edit instead.

Defined cases: null texts have no words; repeated rows count each time; of equally
frequent near words the first in code-point order is the form; an empty table gives
an empty result."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.llm.frames import run_folder, stored
from chartloom.llm.words import RangeHashes, mix64

LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LONGEST = 40
BACKWARDS = "\0"  # begins the words that are walked backwards


def words_of(docs: DataFrame) -> DataFrame:
    """Every run of letters of the texts (doc_id, word), A-Z in lower case."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    plain = F.octet_length("word") == F.length("word")
    return runs.withColumn("word", F.when(plain, F.lower("word")).otherwise(F.translate("word", UPPER, LOWER)))


def _letter(text: str, at: Column) -> Column:
    """The letter at a position from 0, or '' behind the end."""
    return F.substring(text, at + 1, F.lit(1))


def _directions(words: DataFrame) -> DataFrame:
    """Both directions of each word: text, size, n and start, where edits begin."""
    size = F.length("word")
    half = F.when(size < 4, 0).otherwise((size / 2).cast("int"))

    def walked(text: Column, size: Column, start: Column) -> Column:
        return F.struct(text.alias("text"), size.alias("size"), start.alias("start"))

    back = walked(F.concat(F.lit(BACKWARDS), F.reverse("word")), size + 1, size - half + 1)
    return words.select("n", F.inline(F.array(walked(F.col("word"), size, half), back)))


def _edges(texts: DataFrame) -> DataFrame:
    """Edges below the starts: depth, node, letter, following letters, and n where a word ends."""
    depth = F.explode(F.sequence("start", "size"))
    nodes = texts.select("text", "size", "n", depth.alias("depth")).select(
        F.left("text", F.col("depth")).alias("path"), "depth", _letter("text", F.col("depth")).alias("next"), F.when(F.col("depth") == F.col("size"), F.col("n")).alias("ends")
    )
    nodes = nodes.where("depth > 0").groupBy("depth", "path").agg(F.array_join(F.collect_set("next"), "").alias("next"), F.max("ends").alias("ends"))
    return nodes.select((F.col("depth") - 1).alias("depth"), F.left("path", F.col("depth") - 1).alias("node"), F.right("path", F.lit(1)).alias("letter"), "next", "ends")


def _by_level(df: DataFrame, column: str, path: str) -> DataFrame:
    df.hint("rebalance", column).write.partitionBy(column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _step(walks: DataFrame, edges: DataFrame) -> DataFrame:
    """Edited walks one level further down; `found` is set where one ends on a word."""
    at, edited, ends = F.col("at"), F.col("edited"), F.col("ends").isNotNull()
    own, after = _letter("text", at), _letter("text", at + 1)

    def go(when: Column, to: Column) -> Column:
        done = to == F.col("size")
        on = F.when(done, ends).otherwise(F.instr("next", _letter("text", to)) > 0)
        return F.when(when & on, F.struct(to.alias("at"), F.when(done, F.col("ends")).alias("found")))

    skip_last = ~edited & (F.col("letter") == own) & (at + 2 == F.col("size")) & ends
    moves = F.array(
        go(F.when(edited, F.col("letter") == own).otherwise(F.col("letter") < own), at + 1),
        go(~edited & (after != own) & (F.col("letter") == after) & (after != ""), at + 2),
        F.when(skip_last, F.struct(F.col("size").alias("at"), F.col("ends").alias("found"))),
    )
    moved = walks.join(edges, "node").select("text", "size", "n", F.concat("node", "letter").alias("node"), F.inline(F.array_compact(moves)))
    return moved.withColumn("edited", F.lit(True))


def _pairs_by_trie(words: DataFrame, work: str) -> DataFrame:
    """Pairs of near words up to LONGEST letters: word, n, near, near_n, once each."""
    texts = _by_level(_directions(words), "start", f"{work}/texts")
    edges = _by_level(_edges(texts), "depth", f"{work}/edges")
    deepest = texts.agg(F.max("size")).first()[0] or 0
    walks = None
    for depth in range(deepest):
        own = texts.where((F.col("start") <= depth) & (F.col("size") > depth))
        own = own.select("text", "size", "n", F.left("text", F.lit(depth)).alias("node"), F.lit(depth).alias("at"), F.lit(False).alias("edited"))
        if walks is not None:
            own = own.unionByName(walks.where("found IS NULL").drop("found"))
        walks = stored(_step(own, edges.where(F.col("depth") == depth)), f"{work}/walks/depth={depth}")
    if walks is None:
        return words.select("word", "n", F.col("word").alias("near"), F.col("n").alias("near_n")).limit(0)

    def word(text: str) -> Column:
        return F.when(F.col(text).startswith(BACKWARDS), F.reverse(F.substring(text, 2, LONGEST + 1))).otherwise(F.col(text))

    ended = words.sparkSession.read.schema(walks.schema).parquet(f"{work}/walks").where("found IS NOT NULL")
    return ended.select(word("text").alias("word"), "n", word("node").alias("near"), F.col("found").alias("near_n"))


def _splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of each word's text around every position: with the letter there left out
    (`open`), and with nothing left out."""
    for batch in batches:
        for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist()):
            letters = np.frombuffer(word.encode("utf-32-le"), "<u4").astype(np.uint64)
            size, at = len(letters), np.arange(len(letters) + 1)
            hashes = RangeHashes(mix64(letters), 7)
            before = hashes.of(np.zeros_like(at), at)
            for is_open, places in ((True, at[:-1]), (False, at)):
                rest = hashes.of(places + is_open, np.full_like(places, size))
                keys = mix64(before[places] ^ mix64(rest + places.astype(np.uint64))).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.repeat(is_open, len(keys)), pa.repeat(word, len(keys)), pa.repeat(n, len(keys))], ["key", "open", "word", "n"])


def _pairs_of_long(words: DataFrame, work: str) -> DataFrame:
    splits = stored(words.mapInArrow(_splits, "key long, open boolean, word string, n long"), f"{work}/splits")
    others = splits.select("key", F.col("open").alias("_open"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = splits.where("open").join(others, "key").where("word <> near AND (NOT _open OR word < near)")
    return pairs.where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n")


def near_words(words: DataFrame, work: str) -> DataFrame:
    """All pairs of words (word, n) that differ by one letter, in both orders."""
    short, long = words.where(F.length("word") <= LONGEST), words.where(F.length("word") >= LONGEST)
    pairs = _pairs_by_trie(short, work).unionByName(_pairs_of_long(long, work)).distinct()
    both = pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return stored(both.distinct(), f"{work}/near")


def _last_forms(forms: DataFrame, work: str) -> DataFrame:
    """Follow forms (word, root) to the last.  Each round doubles the steps taken."""
    step, moved = 0, True
    forms = stored(forms, f"{work}/0")
    while moved:
        step += 1
        ahead = forms.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        joined = forms.join(ahead, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved"))
        joined = stored(joined, f"{work}/{step}")
        moved, forms = not joined.where("moved").isEmpty(), joined.drop("moved")
    return forms


def variants(words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """One row per distinct word of `min_length` letters and `min_count` occurrences:
    word, n, n_near (near words), form (the most frequent near word, if at least
    `ratio` times as frequent), form_n and root (the last form of forms)."""
    work = run_folder(words.sparkSession, "spelling")
    counts = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    counts = stored(counts.where(F.col("n") >= min_count), f"{work}/words")
    near = near_words(counts, work)
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    known = -F.col("best.less") >= ratio * F.col("n")
    found = counts.join(best, "word", "left").select(
        "word", F.when(known, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(known, -F.col("best.less")).alias("form_n")
    )
    found = stored(found, f"{work}/forms")
    roots = _last_forms(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")), f"{work}/roots")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
