import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, scratch):
    """Made-up documents, one kind for each decision of the stages."""
    pick = random.Random(8)
    said = lambda n, names="lomi tuka rane vode pilu sato".split(): " ".join(pick.choice(names) + pick.choice(names) for _ in range(n))
    plain = [said(80) for _ in range(30)]
    passage = said(20)
    near = plain[1].split()
    near[40] = "changed"
    rows = [(k, t) for k, t in enumerate(plain)]
    rows += [(100, plain[0]), (101, " ".join(near)), (102, f"{said(20)} {passage}"), (103, "12 34 !?"), (104, None), (105, said(9000))]
    docs = spark.createDataFrame([(i, t, "aa", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("1", passage)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")

    left = {}
    current = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        current = stage(spark, current, scratch)
        assert current.columns == docs.columns
        left[name] = {r["doc_id"] for r in current.select("doc_id").collect()}
    everything = {i for i, _ in rows}
    assert left["known_language"] == everything - {103, 104}
    assert left["exact_dedup"] == left["known_language"] - {0}
    assert left["near_dedup"] == left["exact_dedup"] - {101}
    assert left["decontaminate"] == left["near_dedup"] - {102}
    assert corpus_pipeline.run(spark, scratch).count() > 0
