"""Removal of long word spans that repeat across documents.

Every run of 50 words is an edge of a de Bruijn graph of the corpus.  A run that
also starts in a document with a smaller doc_id is a repeat, and its words go.

Edges that follow one another and share their marker (the smallest hash among
their 16-word runs) travel as one path, some 18 edges long.  Equal edges have
equal markers, so grouping paths by marker finds every repeat:

- a marker of one document repeats nothing;
- of equal paths, all but those of the document with the smallest id, their
  source, repeat from end to end;
- where paths with the same marker differ, the graph branches, and the sources'
  paths are compared edge by edge.

Runs are compared by 128-bit fingerprints at their coordinates (document, first
word).  All runs are judged on the input, not on what is left of it.

Defined cases: a null text has no words; texts under 50 words stay whole; a
document without doc_id loses nothing and is no source; rows that repeat a doc_id
are judged apart, each against smaller ids."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.llm.frames import documents, run_folder, stored
from chartloom.llm.words import NOT_SPACE, RangeHashes, split_words

RUN = 50
MARKER = 16


def _sliding_min(x: np.ndarray, size: int) -> np.ndarray:
    """Minimum of x[p : p + size] for every p."""
    span = 1
    while 2 * span <= size:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[: len(x) - (size - span)], x[size - span :]) if span < size else x


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, doc_ids = batch.column("row_key").to_numpy(), batch.column("doc_id").to_numpy()
        for part in split_words(batch.column("text"), NOT_SPACE, False):
            n = len(part.starts) - RUN + 1
            if n <= 0:
                continue
            row, hashes = part.rows(), RangeHashes(part.hashes(), 1)
            at = np.arange(len(row) - MARKER + 1)
            marker = _sliding_min(hashes.of(at, at + MARKER), RUN - MARKER + 1)
            inside = row[:n] == row[RUN - 1 :]
            new = np.ones(n, bool)
            new[1:] = (marker[1:] != marker[:-1]) | (row[1:n] != row[: n - 1])
            start = np.flatnonzero(new & inside)
            # A path ends before the next one, or before the first run that leaves the text.
            ends = np.append(np.flatnonzero(new | ~inside), n)
            length = ends[np.searchsorted(ends, start, "right")] - start
            place = row[start] + part.first_row
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys[place]),
                    pa.array(doc_ids[place]),
                    pa.array(marker[start].view(np.int64)),
                    pa.array(hashes.of(start, start + length + RUN - 1).view(np.int64)),
                    pa.array((start - part.bounds[row[start]]).astype(np.int32)),
                    pa.array(length.astype(np.int32)),
                ],
                ["row_key", "doc_id", "marker", "path", "start", "edges"],
            )


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of the single runs in the chosen paths of each text."""
    for batch in batches:
        keys, doc_ids = batch.column("row_key").to_numpy(), batch.column("doc_id").to_numpy()
        chosen = batch.column("paths").to_pylist()
        for part in split_words(batch.column("text"), NOT_SPACE, False):
            words = part.hashes()
            found = [(r, p["start"], p["edges"]) for r in range(part.n_rows) for p in chosen[part.first_row + r]]
            row, first, edges = np.array(found, np.int64).reshape(-1, 3).T
            place = np.repeat(row, edges)
            start = np.repeat(first - np.cumsum(edges) + edges, edges) + np.arange(int(edges.sum()))
            at = start + part.bounds[place]
            prints = [RangeHashes(words, seed).of(at, at + RUN).view(np.int64) for seed in (2, 3)]
            place = place + part.first_row
            columns = [keys[place], doc_ids[place], *prints, start.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row_key", "doc_id", "print1", "print2", "start"])


def repeated_spans(docs: DataFrame, work: str) -> DataFrame:
    """Word ranges (start, stop) of keyed documents (row_key, doc_id, text) that
    repeat a document with a smaller doc_id.  Ranges may overlap."""
    named = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    paths = stored(named.mapInArrow(_paths, "row_key long, doc_id long, marker long, path long, start int, edges int"), f"{work}/paths")
    seen = paths.groupBy("marker").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last"), F.min("path").alias("low"), F.max("path").alias("high"))
    repeats = paths.join(seen.where("source < last"), "marker").withColumn("branches", F.col("low") != F.col("high"))
    repeats = stored(repeats.select("marker", "path", "row_key", "doc_id", "start", "edges", "branches"), f"{work}/repeats")
    first = repeats.groupBy("marker", "path").agg(F.min("doc_id").alias("source"))
    placed = repeats.join(first, ["marker", "path"])
    whole = placed.where("source < doc_id").select("row_key", "start", (F.col("start") + F.col("edges") + RUN - 1).alias("stop"))

    branching = placed.where("branches AND source = doc_id").groupBy("row_key").agg(F.collect_set(F.struct("start", "edges")).alias("paths"))
    texts = named.join(branching.hint("shuffle_hash"), "row_key")
    edges = stored(texts.mapInArrow(_edges, "row_key long, doc_id long, print1 long, print2 long, start int"), f"{work}/edges")
    sources = edges.groupBy("print1", "print2").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last")).where("source < last")
    single = edges.join(sources, ["print1", "print2"]).where("source < doc_id").select("row_key", "start", (F.col("start") + RUN).alias("stop"))
    return whole.union(single)


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
            words = (text or b"").split()
            kept, at = [], 0
            for span in sorted(spans or [], key=lambda s: s["start"]):
                kept += words[at : span["start"]]
                at = max(at, span["stop"])
            kept += words[at:]
            out.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept)))
        columns = list(zip(*out)) or [()] * 4
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "n_words", "n_removed", "kept"])


def remove_repeats(docs: DataFrame, work: str) -> DataFrame:
    """Documents (doc_id, text) without their repeated spans: doc_id, n_words,
    n_removed and kept, the words that stay, joined by one space, as UTF-8."""
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    spans = repeated_spans(keyed, work).groupBy("row_key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    texts = keyed.join(spans.hint("shuffle_hash"), "row_key", "left").select("doc_id", F.encode("text", "UTF-8").alias("text"), "spans")
    return texts.mapInArrow(_removed, "doc_id long, n_words long, n_removed long, kept binary")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document."""
    left = remove_repeats(documents(spark, tables_dir), run_folder(spark, "repeated-spans"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
