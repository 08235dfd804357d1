"""Secret scan with a random forest against false findings.

Every run of key characters in a text is a finding, whatever its length: a
password can be a short word, and one word of minified JSON or of a URL can hold
many values.  The forest tells secrets from plain words, identifiers, card or
order numbers by the finding's length, its changes between kinds of characters,
how much of it dictionary words cover, the path it came from and what stands
around it.

All of it is DataFrame functions and Spark ML.  Nearly all findings are plain words
with nothing telling around them.  The forest sees only their length, capital, place
in the dictionary and path, so `secrets` has it judge each such combination once, and
besides only the findings that stand out.  That changes no verdict.

Defined cases: null and empty texts have no findings; repeated rows are scanned each;
a null path is an empty one; when all labelled findings are of one kind, so are all
others, and without labels every finding counts as a secret."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.llm.frames import run_folder, stored

RUN = r"[A-Za-z0-9_+/\-]+=*"  # = only ends a key; elsewhere it stands between a name and its value
PATHS = 32
TELLING = 64
PLAIN = "^[A-Za-z]?[a-z]*$"
LONGEST_PLAIN = 40


def _runs(docs: DataFrame) -> DataFrame:
    """Candidates with what stands around them: second and first before, and next."""
    words = docs.select("doc_id", F.coalesce("path", F.lit("")).alias("path"), F.split("text", r"\s+").alias("words"))
    words = words.select("doc_id", "path", "words", F.posexplode("words").alias("place", "word"))
    around = [F.get("words", F.col("place") + k).alias(name) for name, k in (("before2", -2), ("before1", -1), ("after", 1))]
    runs = words.select("doc_id", "path", "place", *around, F.regexp_extract_all("word", F.lit(RUN), F.lit(0)).alias("runs"))
    k = F.col("part")
    return runs.select("*", F.posexplode("runs").alias("part", "candidate")).select(
        "doc_id",
        "path",
        "place",
        "part",
        "candidate",
        F.when(k >= 2, F.get("runs", k - 2)).when(k == 1, F.col("before1")).otherwise(F.col("before2")).alias("second"),
        F.when(k >= 1, F.get("runs", k - 1)).otherwise(F.col("before1")).alias("first"),
        F.coalesce(F.get("runs", k + 1), "after").alias("next"),
    )


def _with_near(runs: DataFrame) -> DataFrame:
    near = F.array_compact(F.array("second", "first", "next"))
    return runs.select("doc_id", "path", "place", "part", "candidate", near.alias("near"))


def findings(docs: DataFrame) -> DataFrame:
    """Candidates in documents (doc_id, path, text): doc_id, path, place (word of
    the text, from 0), part (run of the word, from 0), candidate and near (two
    runs or words before it, one after)."""
    return _with_near(_runs(docs))


def some_documents(docs: DataFrame, most: int = 10_000) -> DataFrame:
    """About `most` documents, by a hash of doc_id, whose labelled findings a forest can
    be fitted on."""
    share = min(1.0, most / max(1, docs.count()))
    return docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))


def common_words(docs: DataFrame, n: int = 2000) -> list[str]:
    """The n words of three letters or more that most often occur in the texts."""
    words = docs.select(F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("word")).where(F.length("word") >= 3)
    return [r["word"] for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(n).collect()]


def _path_bin(path: Column) -> Column:
    return F.pmod(F.xxhash64(path), F.lit(PATHS)).cast("int")


def _features(found: DataFrame, dictionary: list[str], telling: list[str]) -> DataFrame:
    kinds = F.regexp_count("candidate", F.lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"))
    runs = F.filter(F.regexp_extract_all(F.lower("candidate"), F.lit("[a-z]{3,}"), F.lit(0)), lambda w: w.isin(dictionary))
    near = F.array_intersect(F.transform("near", lambda w: F.lower(w)), F.array(*[F.lit(w) for w in telling]).cast("array<string>"))
    return found.select(
        "*",
        F.length("candidate").cast("double").alias("_length"),
        (kinds / F.length("candidate")).alias("_changes"),
        (F.length(F.array_join(runs, "")) / F.length("candidate")).alias("_coverage"),
        _path_bin(F.col("path")).cast("double").alias("_path"),
        F.array_sort(near).alias("_near"),
    )


def _telling_words(labelled: DataFrame) -> list[str]:
    """Words that stand beside secrets ten times as often as beside all findings."""
    near = labelled.select("is_secret", F.explode(F.array_distinct(F.transform("near", lambda w: F.lower(w)))).alias("word"))
    counts = near.groupBy("word").agg(F.count_if("is_secret").alias("secrets"), F.count("*").alias("n")).where("secrets > 1")
    share = labelled.agg(F.avg(F.col("is_secret").cast("double"))).first()[0] or 0.0
    best = counts.where(F.col("secrets") / F.col("n") >= min(10 * share, 0.5)).orderBy(F.desc(F.col("secrets") ** 2 / F.col("n")), "word")
    return [r["word"] for r in best.limit(TELLING).collect()]


@dataclass
class SecretForest:
    dictionary: list[str]
    telling: list[str]
    forest: PipelineModel | None  # None: every finding is what `only` says
    only: bool = True

    def judge(self, found: DataFrame) -> DataFrame:
        """The findings with probability and is_secret."""
        if self.forest is None:
            return found.select("*", F.lit(float(self.only)).alias("probability"), F.lit(self.only).alias("is_secret"))
        judged = self.forest.transform(_features(found, self.dictionary, self.telling))
        chance = vector_to_array("_chances")[1]
        return judged.select(*found.columns, chance.alias("probability"), (chance >= 0.5).alias("is_secret"))

    def _plain_secrets(self, docs: DataFrame) -> list[int]:
        """Codes of the plain words that would be secrets with nothing telling around them."""
        n = F.col("id")
        kinds = F.when((n / (2 * PATHS)).cast("int") % 2 == 1, 2).otherwise(1)
        rows = docs.sparkSession.range(4 * PATHS, 4 * PATHS * (LONGEST_PLAIN + 1)).select("id", (n / (4 * PATHS)).cast("int").cast("double").alias("_length"), kinds.alias("kinds"))
        rows = rows.select(
            "id",
            "_length",
            (F.col("kinds") / F.col("_length")).alias("_changes"),
            ((n / PATHS).cast("int") % 2).cast("double").alias("_coverage"),
            (n % PATHS).cast("double").alias("_path"),
            F.array().cast("array<string>").alias("_near"),
        )
        judged = self.forest.transform(rows)
        return [r["id"] for r in judged.where(vector_to_array("_chances")[1] >= 0.5).select("id").collect()]

    def secrets(self, docs: DataFrame) -> DataFrame:
        """The findings of documents (doc_id, path, text) that are secrets."""
        runs = _runs(docs)
        if self.forest is not None:
            word = F.col("candidate")
            plain = word.rlike(PLAIN) & (F.length(word) <= LONGEST_PLAIN)
            for beside in ("second", "first", "next"):
                plain = plain & ~F.coalesce(F.lower(beside).isin(self.telling), F.lit(False))
            capital = (F.length(word) > 1) & (F.left(word, F.lit(1)) < "a")
            code = ((F.length(word) * 2 + capital.cast("int")) * 2 + F.lower(word).isin(self.dictionary).cast("int")) * PATHS + _path_bin(F.col("path"))
            known = self._plain_secrets(docs)
            runs = runs.where(~plain | code.isin(known) if known else ~plain)
        return self.judge(_with_near(runs)).where("is_secret")


def fit(labelled: DataFrame, dictionary: list[str]) -> SecretForest:
    """Fit on labelled findings (the columns of `findings`, and is_secret)."""
    labelled = labelled.where("is_secret IS NOT NULL").withColumn("is_secret", F.col("is_secret").cast("boolean"))
    work = run_folder(labelled.sparkSession, "secrets")
    labelled = stored(labelled.select("path", "candidate", "near", "is_secret"), f"{work}/labelled")
    telling = _telling_words(labelled)
    # Findings with equal features are one row with their number as weight.
    known = _features(labelled.withColumn("_label", F.col("is_secret").cast("double")), dictionary, telling)
    known = known.groupBy("_label", "_length", "_changes", "_coverage", "_path", "_near").agg(F.count("*").cast("double").alias("_times"))
    known = stored(known, f"{work}/known")
    totals = {r["_label"]: r["n"] for r in known.groupBy("_label").agg(F.sum("_times").alias("n")).collect()}
    if len(totals) < 2:
        return SecretForest(dictionary, telling, None, 0.0 not in totals)
    # Secrets are rare among words; both kinds weigh the same in all, or the forest would reject everything.
    known = known.withColumn("_weight", F.col("_times") * F.when(F.col("_label") > 0, totals[0.0] / totals[1.0]).otherwise(1.0))
    forest = Pipeline(
        stages=[
            CountVectorizerModel.from_vocabulary(telling or [""], "_near", "_words", binary=True),
            VectorAssembler(inputCols=["_length", "_changes", "_coverage", "_path", "_words"], outputCol="_features"),
            RandomForestClassifier(featuresCol="_features", labelCol="_label", weightCol="_weight", numTrees=30, maxDepth=6, seed=7, probabilityCol="_chances"),
        ]
    )
    return SecretForest(dictionary, telling, forest.fit(known))


def confirm(found: DataFrame, labelled: DataFrame, dictionary: list[str]) -> DataFrame:
    """All findings with probability and is_secret, by a forest fitted on labelled ones."""
    return fit(labelled, dictionary).judge(found)
