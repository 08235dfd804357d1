"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, written as Parquet
and read again, so a lost executor never repeats an earlier stage:

1. drop documents in no known language,
2. drop exact copies,
3. keep one document of each near-duplicate group,
4. drop documents that hold benchmark passages,
5. tokenise and pack the rest into sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartloom.llm.decontaminate import drop_contaminated
from chartloom.llm.exact_dedup import drop_exact_duplicates
from chartloom.llm.frames import documents, run_folder, stored
from chartloom.llm.language import keep_known_languages
from chartloom.llm.near_dedup import drop_near_duplicates
from chartloom.llm.packing import pack_corpus


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Null texts, texts without letters and texts unlike every labelled language go."""
    return keep_known_languages(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts the largest doc_id stays."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group the smallest doc_id stays; texts without words are in no group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents go when benchmark passages cover a twentieth of their words."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of token ids; null texts are empty, long ones are cut without loss."""
    return pack_corpus(docs)


STAGES = [
    ("known_language", known_language),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of a folder of tables."""
    work = run_folder(spark, "corpus")
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"{work}/{name}")
    return docs
