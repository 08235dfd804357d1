import hashlib

import duckdb
import pytest

from chartloom.llm import exact_dedup
from chartloom.llm.exact_dedup import DigestIndex, deduplicate, drop_exact_duplicates


def rows_of(df):
    return sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in df.collect()), key=str)


@pytest.mark.parametrize("steps", [1, 3, 10])
def test_largest_id_stays(spark, scratch, steps):
    docs = spark.createDataFrame(
        [(1, "a"), (2, "a"), (2, "a"), (3, None), (4, ""), (5, "A"), (None, "a"), (6, "x" * 300_000)], "doc_id long, text string"
    )
    got = rows_of(deduplicate(docs, DigestIndex(spark, f"{scratch}/index", 4), scratch, steps))
    assert got == sorted(
        [(1, 2, 3, False), (2, 2, 3, True), (None, 2, 3, False), (3, 4, 2, False), (4, 4, 2, True), (5, 5, 1, True), (6, 6, 1, True)], key=str
    )


def test_later_batches_meet_the_index(spark, scratch):
    index = DigestIndex(spark, f"{scratch}/index", 4)
    first = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    second = spark.createDataFrame([(3, "a"), (4, "c"), (5, "c")], "doc_id long, text string")
    deduplicate(first, index, f"{scratch}/1")
    assert rows_of(deduplicate(second, index, f"{scratch}/2")) == [(3, 1, 1, False), (4, 5, 2, False), (5, 5, 2, True)]
    assert rows_of(deduplicate(second, index, f"{scratch}/3")) == [(3, 1, 1, False), (4, 5, 2, False), (5, 5, 2, True)]
    assert index.rows().count() == 3


def test_reference_sql(spark, sf001):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{sf001}/documents.parquet')")
    got = exact_dedup.exact_duplicates(spark, sf001)
    assert sorted(map(tuple, got.collect())) == sorted(con.sql(exact_dedup.EXACT_DUPLICATES_SQL).fetchall())


def test_documents_keep_their_columns(spark):
    docs = spark.createDataFrame(
        [(1, "a", "x"), (2, "a", "y"), (2, "a", "y"), (3, None, "z")], "doc_id long, text string, Digest string"
    )
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(2, "a", "y"), (3, None, "z")]
    assert drop_exact_duplicates(docs.limit(0)).count() == 0
