"""Benchmark decontamination by multi-pattern search over words.

Every run of 13 words of a benchmark item is a pattern; an item with fewer words
is one pattern.  The search follows Wu and Manber: a shift table over blocks of
two words says how far the search may skip at each position; where it says
nothing, a table over the pattern's last and first blocks selects patterns, and
comparing word by word confirms an occurrence.

Words are runs of digits, letters and non-ASCII characters, with A-Z in lower
case.  Patterns are searched in blocks of a bounded number, and what a block finds is
written before the next one is built, so a large benchmark needs more passes over the
texts, not more memory.

Defined cases: a null text has no words; an item without words has no patterns;
items with equal patterns all count; a null item_id counts as an empty one."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.llm.exact_dedup import text_digest
from chartloom.llm.frames import documents, run_folder, stored
from chartloom.llm.words import ALPHANUMERIC, mix64, random_keys, split_words

WINDOW = 13
PATTERNS_AT_ONCE = 200_000
LANE = 256  # words that one lane of the search covers
_KEYS = random_keys(2, 7)
_FOUND = "n_words long, spans array<struct<start:long,stop:long>>, items array<string>"


class PatternTable:
    """Patterns of one length (rows of word hashes) and the items that hold them."""

    def __init__(self, patterns: np.ndarray, items: list[str]):
        self.size = patterns.shape[1]
        self.block = min(2, self.size)
        blocks = self.block_hashes(patterns)  # by pattern and place
        key = self._bucket(blocks[:, -1], blocks[:, 0])
        order = np.argsort(key, kind="stable")
        self.keys, self.patterns, self.items = key[order], patterns[order], [items[k] for k in order]
        self.bits = max(16, int(16 * blocks.size - 1).bit_length())
        self.shifts = np.full(1 << self.bits, self.size - self.block + 1, np.uint8)
        for place in range(blocks.shape[1]):  # nearer to the end, smaller shift
            self.shifts[self._slot(blocks[:, place])] = blocks.shape[1] - 1 - place

    def block_hashes(self, words: np.ndarray) -> np.ndarray:
        """Hash of each run of `block` words along the last axis."""
        n = words.shape[-1] - self.block + 1
        return mix64(sum(words[..., k : k + n] * _KEYS[k] for k in range(self.block)))

    def _slot(self, blocks: np.ndarray) -> np.ndarray:
        return (blocks >> np.uint64(64 - self.bits)).astype(np.int64)

    @staticmethod
    def _bucket(last: np.ndarray, first: np.ndarray) -> np.ndarray:
        return last * _KEYS[0] ^ first

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of all occurrences, and the pattern of each."""
        none = np.zeros(0, np.int64)
        if len(words) < self.size:
            return none, none
        blocks = self.block_hashes(words)
        shifts = self.shifts[self._slot(blocks)]
        # Positions are those of a window's last block; all lanes move at once.
        at = np.arange(self.size - self.block, len(blocks), LANE)
        stop = np.minimum(at + LANE, len(blocks))
        stopped = []
        while len(at):
            shift = shifts[at]
            stopped.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        last = np.concatenate(stopped)
        start = last - (self.size - self.block)
        key = self._bucket(blocks[last], blocks[start])
        low, high = np.searchsorted(self.keys, key, "left"), np.searchsorted(self.keys, key, "right")
        starts, found = [none], [none]
        while len(low):
            going = low < high
            start, low, high = start[going], low[going], high[going]
            same = np.ones(len(start), bool)
            for k in range(self.size):
                same &= words[start + k] == self.patterns[low, k]
            starts.append(start[same])
            found.append(low[same])
            low = low + 1
        return np.concatenate(starts), np.concatenate(found)


def pattern_blocks(benchmark: DataFrame, at_once: int = PATTERNS_AT_ONCE) -> Iterator[list[PatternTable]]:
    """Pattern tables of the benchmark (item_id, text), at most about `at_once`
    patterns together on the driver."""
    waiting: dict[int, list[tuple[np.ndarray, str]]] = {}
    count = 0

    def tables() -> list[PatternTable]:
        return [PatternTable(np.array([p for p, _ in found]), [i for _, i in found]) for _, found in sorted(waiting.items())]

    for row in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").toLocalIterator():
        for part in split_words(pa.array([row["text"]], pa.string()), ALPHANUMERIC, True):
            words = part.hashes()
            size = min(WINDOW, len(words))
            for k in range(len(words) - size + 1 if size else 0):
                waiting.setdefault(size, []).append((words[k : k + size], row["item_id"]))
                count += 1
                if count >= at_once:
                    yield tables()
                    waiting, count = {}, 0
    yield tables()


def occurrences(text: Column, shared: Broadcast[list[PatternTable]]) -> Column:
    """Struct of n_words, the word ranges that patterns cover, and their items."""

    @F.arrow_udf(_FOUND)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            out = []
            for part in split_words(column, ALPHANUMERIC, True):
                words, row = part.hashes(), part.rows()
                found = [{"n_words": int(n), "spans": [], "items": []} for n in part.counts]
                items: dict[int, set[str]] = {}
                covered = np.zeros(len(words) + 1, np.int64)
                for table in shared.value:
                    start, pattern = table.search(words)
                    inside = row[start] == row[start + table.size - 1] if len(start) else np.zeros(0, bool)
                    start, pattern = start[inside], pattern[inside]
                    np.add.at(covered, start, 1)
                    np.add.at(covered, start + table.size, -1)
                    for r, p in np.unique(np.stack([row[start], pattern], axis=1), axis=0).tolist():
                        items.setdefault(r, set()).add(table.items[p])
                if items:
                    hit = np.flatnonzero(np.cumsum(covered)[:-1] > 0)
                    new = np.flatnonzero((np.diff(hit, prepend=-2) > 1) | (np.diff(row[hit], prepend=-1) > 0))
                    for a, b in zip(hit[new].tolist(), hit[np.append(new[1:], len(hit)) - 1].tolist()):
                        first = int(part.bounds[row[a]])
                        found[row[a]]["spans"].append({"start": a - first, "stop": b + 1 - first})
                    for r, names in items.items():
                        found[r]["items"] = sorted(names)
                out += found
            yield pa.array(out, _FOUND_TYPE)

    return search(text)


_FOUND_TYPE = pa.struct(
    [("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), ("items", pa.list_(pa.string()))]
)


def contamination(docs: DataFrame, benchmark: DataFrame, work: str) -> DataFrame:
    """One row per document (doc_id, text): doc_id, digest (of its text), n_words, n_hit
    (words inside an occurrence), items (sorted ids of items with one) and
    contaminated: at least a twentieth of the words are hit.  `work` takes what each
    block of patterns finds."""
    texts = docs.select("doc_id", text_digest(F.col("text")).alias("digest"), "text")
    passes = []
    for tables in pattern_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(tables)
        found = texts.select("doc_id", "digest", occurrences(F.col("text"), shared).alias("found"))
        passes.append(stored(found, f"{work}/patterns-{len(passes)}").select("doc_id", "digest", "found.*"))
        shared.unpersist()
    found, rest = passes[0], [p.where("size(items) > 0") for p in passes[1:]]
    if rest:
        # Repeated rows find the same, so a document has at most one entry for each block.
        more = reduce(DataFrame.union, rest).groupBy("doc_id", "digest")
        more = more.agg(F.flatten(F.collect_set("spans")).alias("more_spans"), F.flatten(F.collect_set("items")).alias("more_items"))
        same = found["doc_id"].eqNullSafe(more["doc_id"]) & (found["digest"] == more["digest"])
        joined = found.join(more, same, "left")
        found = joined.select(
            found["doc_id"],
            found["digest"],
            "n_words",
            F.concat("spans", F.coalesce("more_spans", F.slice("spans", 1, 0))).alias("spans"),
            F.concat("items", F.coalesce("more_items", F.slice("items", 1, 0))).alias("items"),
        )
    zero = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("reach"))

    def cover(done: Column, span: Column) -> Column:
        new = F.greatest(span["stop"] - F.greatest(span["start"], done["reach"]), F.lit(0))
        return F.struct((done["hit"] + new).alias("hit"), F.greatest(done["reach"], span["stop"]).alias("reach"))

    n_hit = F.aggregate(F.array_sort("spans"), zero, cover)["hit"]
    found = found.select("doc_id", "digest", "n_words", n_hit.alias("n_hit"), F.array_sort(F.array_distinct("items")).alias("items"))
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = contamination(documents(spark, tables_dir), benchmark, run_folder(spark, "decontaminate"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, with all their columns."""
    found = contamination(docs, benchmark, run_folder(docs.sparkSession, "decontaminate")).where("contaminated")
    gone = found.select(F.col("doc_id").alias("_gone_id"), F.col("digest").alias("_gone_digest")).distinct()
    same = docs["doc_id"].eqNullSafe(gone["_gone_id"]) & (text_digest(docs["text"]) == gone["_gone_digest"])
    return docs.join(gone, same, "left_anti")
