"""Language identification by nearest centroid.

A text is the histogram of its hashed byte trigrams over the whole text, with
letters in lower case and runs of anything else as one space, damped, weighted by inverse document frequency and scaled to length one.
Each language has several centroids, clustered by cosine; a text takes the
language of the nearest one.  A text without letters, or too far from every
centroid, is rejected.  Short texts share few trigrams with any centroid, so the
least similarity is `min_similarity` from 200 trigrams on and falls with the root
of their number below.

The model is fitted on at most `per_language` labelled documents of each
language, chosen by a hash of doc_id; every text is classified.

Defined cases: a null text, and one without letters, is `und` with score 0;
equally near languages go to the first in order; without labelled documents all
texts are `und`."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartloom.llm.frames import documents, run_folder, stored
from chartloom.llm.words import ALPHANUMERIC, LOWER, row_slices, text_buffers

BINS = 4096
FULL_LENGTH = 200
UNKNOWN = "und"
SALTS = 64

#: Lower-case letters and bytes of longer characters as they are, all other bytes as spaces
_LETTERS = np.where(ALPHANUMERIC[LOWER], LOWER, ord(" ")).astype(np.uint8)
_LETTERS[ord("0") : ord("9") + 1] = ord(" ")


def trigram_counts(column: pa.Array, rows_at_once: int = 256) -> Iterator[np.ndarray]:
    """Rows of hashed trigram counts, for a few texts at a time."""
    data, offsets = text_buffers(column)
    for first, last in row_slices(offsets, 1 << 20):
        for row in range(first, last, rows_at_once):
            cuts = offsets[row : min(row + rows_at_once, last) + 1]
            part = _LETTERS[data[int(cuts[0]) : int(cuts[-1])]].astype(np.uint32)
            lengths, n = np.diff(cuts), len(cuts) - 1
            if len(part) < 3:
                yield np.zeros((n, BINS), np.float32)
                continue
            code = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761) >> np.uint32(20)
            place = np.repeat(np.arange(n) * BINS, lengths)[:-2] + code
            space = part == ord(" ")
            whole = ~(space[1:-1] & (space[:-2] | space[2:]))
            for back in (1, 2):  # trigrams that begin in the last two bytes leave their text
                ends = cuts[1:][lengths >= back] - cuts[0] - back
                whole[ends[ends < len(whole)]] = False
            yield np.bincount(place[whole], minlength=n * BINS).reshape(n, BINS).astype(np.float32)


def unit_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Up to k centroids of length one (spherical k-means, farthest-first start)."""
    centres = vectors[:1]
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack([centres, vectors[np.argmin((vectors @ centres.T).max(axis=1))]])
    for _ in range(rounds):
        near = (vectors @ centres.T).argmax(axis=1)
        sums = np.array([vectors[near == c].sum(axis=0) for c in range(len(centres)) if (near == c).any()])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


@dataclass
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    idf: np.ndarray
    min_similarity: float

    def classify(self, text: Column) -> Column:
        """Struct of lang_pred, score (cosine with the nearest centroid) and rejected."""
        model = self

        @F.arrow_udf("lang_pred string, score double, far boolean")
        def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            names = np.array(model.languages, object)
            for column in batches:
                labels, scores, far = [], [], []
                for counts in trigram_counts(column):
                    near = unit_vectors(counts, model.idf) @ model.centroids.T
                    best = near.argmax(axis=1)
                    labels += names[best].tolist()
                    score = np.clip(near[np.arange(len(best)), best], 0, 1)
                    scores += score.tolist()
                    far += (score < model.min_similarity * np.sqrt(np.minimum(counts.sum(axis=1) / FULL_LENGTH, 1))).tolist()
                columns = [pa.array(labels, pa.string()), pa.array(scores, pa.float64()), pa.array(far, pa.bool_())]
                yield pa.StructArray.from_arrays(columns, ["lang_pred", "score", "far"])

        if not self.languages:
            return F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
        known = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
        found = nearest(F.when(known, text))
        return F.struct(
            F.when(known, found["lang_pred"]).otherwise(UNKNOWN).alias("lang_pred"),
            F.when(known, found["score"]).otherwise(0.0).alias("score"),
            (~known | found["far"]).alias("rejected"),
        )


def fit(labelled: DataFrame, per_language: int = 400, centroids: int = 4, min_similarity: float = 0.09) -> LanguageModel:
    """Fit on labelled documents (doc_id, text, lang)."""
    spark = labelled.sparkSession
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = labelled.select("doc_id", "lang", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("salt"))
    # Thin out large languages before ranking, to some three times the rows that are needed.
    # The salt spreads a language's ids over many tasks.
    share = ids.groupBy("lang").agg((3 * per_language / F.count("*")).alias("share"))
    share = share.select("lang", "share", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    thinned = ids.join(share, ["lang", "salt"]).where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 20)) <= F.col("share") * (1 << 20))
    chosen = thinned.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language)
    # At most per_language ids for each language.
    sample = labelled.join(F.broadcast(chosen.select("doc_id", "lang").distinct()), ["doc_id", "lang"])
    sample = stored(sample.select("lang", "text"), run_folder(spark, "language-sample"))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, seen = 0, np.zeros(BINS)
        for batch in batches:
            for counts in trigram_counts(batch.column("text")):
                texts += len(counts)
                seen += (counts > 0).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([texts]), pa.array([seen.tobytes()])], ["texts", "seen"])

    parts = sample.select("text").coalesce(16).mapInArrow(frequencies, "texts long, seen binary").collect()
    texts = sum(p["texts"] for p in parts)
    seen = sum((np.frombuffer(p["seen"]) for p in parts), np.zeros(BINS))
    idf = (np.log((texts + 1) / (seen + 1)) + 1).astype(np.float32)

    def clustered(group: pd.DataFrame) -> pd.DataFrame:
        texts = pa.array(group["text"].sort_values(), pa.string())
        vectors = np.concatenate([unit_vectors(c, idf) for c in trigram_counts(texts)])
        found = cluster(vectors, centroids)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": [c.astype("<f4").tobytes() for c in found]})

    rows = sorted(map(tuple, sample.groupBy("lang").applyInPandas(clustered, "lang string, centroid binary").collect()))
    vectors = np.array([np.frombuffer(c, "<f4") for _, c in rows]).reshape(len(rows), BINS)
    return LanguageModel([lang for lang, _ in rows], vectors, idf, min_similarity)


def _fold(doc_id: Column) -> Column:
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 5


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a model fitted on four fifths of the labels."""
    docs = documents(spark, tables_dir)
    held_out = F.coalesce(_fold(F.col("doc_id")) == 0, F.lit(False))
    model = fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), model.classify(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The documents whose language the model accepts, with all their columns."""
    return docs.where(~fit(docs).classify(F.col("text"))["rejected"])
