"""Toxicity of whole texts by a factorization machine over hashed terms.

A text is the set of its terms: every word, and every word's first bytes, which
inflected forms share.  Terms are hashed; the `terms` hashes that separate the
labelled texts best become the machine's inputs.  Besides a weight for each term
the machine learns a short vector for each, and the product of two vectors is the
weight of the pair, so an insult next to the mention of a group can count for more
than both alone.

Spark ML fits the machine on at most about `max_labelled` labelled documents, chosen
by a hash of doc_id.  Every text is scored as a whole.

Defined cases: a null text counts as empty; a text without known terms gets the
machine's base score; rows with a null label are not learned from; when all labels
are equal, every text scores that label, and without labels every text scores 0."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.llm.frames import documents, run_folder, stored
from chartloom.llm.words import ALPHANUMERIC, split_words

STEM_BYTES = 5


def _text_terms(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For runs of rows: first row, number of rows, and row and hash of each word and stem."""
    for words in split_words(column, ALPHANUMERIC, lower=True):
        rows = words.rows()
        stems = replace(words, ends=np.minimum(words.ends, words.starts + STEM_BYTES))
        hashes = np.concatenate([words.hashes(), ~stems.hashes()])
        yield words.first_row, words.n_rows, np.concatenate([rows, rows]), hashes.view(np.int64)


def _known_terms(column: pa.Array, known: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of rows: number of rows, and the distinct pairs of a row and the
    place of one of its terms in `known`, which is sorted."""
    for _, n, rows, hashes in _text_terms(column):
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        hit = known[at] == hashes
        pairs = np.unique(rows[hit] * len(known) + at[hit])
        yield n, pairs // len(known), pairs % len(known)


@dataclass
class ToxicityModel:
    terms: np.ndarray  # sorted hashes
    base: float
    weights: np.ndarray
    factors: np.ndarray  # one row per term

    def score(self, text: Column) -> Column:
        """Chance that the text is toxic, from 0 to 1."""
        model = self

        @F.arrow_udf("double")
        def chance(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for column in batches:
                found = [np.zeros(0)]
                for n, rows, terms in _known_terms(column, model.terms):
                    total = model.base + np.bincount(rows, model.weights[terms], n)
                    for f in model.factors.T:
                        total += (np.bincount(rows, f[terms], n) ** 2 - np.bincount(rows, f[terms] ** 2, n)) / 2
                    found.append(1 / (1 + np.exp(-np.clip(total, -500, 500))))
                yield pa.array(np.concatenate(found))

        return chance(F.coalesce(text, F.lit(""))) if len(self.terms) else F.lit(self.base)


def _telling_terms(sample: DataFrame, n: int, least: int) -> np.ndarray:
    """The n hashed terms, of those in `least` texts or more, whose texts' labels
    differ most from the rest (chi-square), sorted."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            for first, _, rows, hashes in _text_terms(batch.column("text")):
                order = np.lexsort((rows, hashes))
                rows, hashes = rows[order], hashes[order]
                new = np.ones(len(rows), bool)
                new[1:] = (np.diff(rows) != 0) | (np.diff(hashes) != 0)
                terms, place = np.unique(hashes[new], return_inverse=True)
                bad = np.bincount(place, toxic[first + rows[new]], len(terms)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(np.bincount(place, minlength=len(terms))), pa.array(bad)], ["term", "texts", "bad"])

    total = sample.agg(F.count("*").alias("n"), F.sum("toxic").alias("bad")).first()
    counts = sample.mapInArrow(counted, "term long, texts long, bad long").groupBy("term").agg(F.sum("texts").alias("texts"), F.sum("bad").alias("bad"))
    expected = F.col("texts") * (total["bad"] / total["n"])
    surprise = (F.col("bad") - expected) ** 2 / expected
    best = counts.where(F.col("texts") >= least).orderBy(surprise.desc(), "term").limit(n)
    return np.sort(np.array([r["term"] for r in best.select("term").collect()], np.int64))


def fit(labelled: DataFrame, max_labelled: int = 20_000, terms: int = 2048, factors: int = 4, least_texts: int = 4) -> ToxicityModel:
    """Fit on labelled documents (doc_id, text, toxic as 0 or 1)."""
    labelled = labelled.where("toxic IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, max_labelled / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    work = run_folder(labelled.sparkSession, "toxicity")
    sample = stored(chosen.select("text", "toxic"), f"{work}/sample")
    labels = [r["toxic"] for r in sample.select("toxic").distinct().collect()]
    known = _telling_terms(sample, terms, least_texts) if len(labels) > 1 else np.zeros(0, np.int64)
    if not len(known):
        mean = sample.agg(F.avg("toxic")).first()[0]
        return ToxicityModel(known, float(mean or 0), np.zeros(0), np.zeros((0, factors)))

    @F.arrow_udf("array<string>")
    def inputs(column: pa.Array) -> pa.Array:
        found = []
        for n, rows, at in _known_terms(column, known):
            found += [part.astype(str).tolist() for part in np.split(at, np.searchsorted(rows, np.arange(1, n)))]
        return pa.array(found, pa.list_(pa.string()))

    rows = stored(sample.select(inputs("text").alias("terms"), F.col("toxic").cast("double").alias("label")), f"{work}/inputs")
    vectors = CountVectorizerModel.from_vocabulary([str(i) for i in range(len(known))], "terms", "features", binary=True).transform(rows)
    machine = FMClassifier(factorSize=factors, stepSize=0.1, maxIter=100, regParam=0.01, initStd=0.05, seed=5).fit(vectors)
    return ToxicityModel(known, machine.intercept, machine.linear.toArray(), machine.factors.toArray())


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every document, by a machine fitted on four fifths of the labels."""
    docs = documents(spark, tables_dir)
    fold = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 5
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    model = fit(docs.where(fold > 0).join(labels, "doc_id"))
    scored = docs.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
