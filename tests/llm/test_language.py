import random

from chartloom.llm.language import F, fit, keep_known_languages, predicted_languages

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["ström", "gård", "ås"], "cc": ["zhe", "quo", "vy", "xi"]}


def text_in(lang, pick, n):
    return " ".join("".join(pick.choice(SYLLABLES[lang]) for _ in range(pick.randint(1, 4))) for _ in range(n))


def test_held_out_accuracy(spark):
    pick = random.Random(1)
    rows = [(i, text_in(lang, pick, pick.randint(5, 80)), lang) for i in range(150) for lang in SYLLABLES]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit(docs.where("doc_id % 5 > 0"), per_language=50)
    tested = docs.where("doc_id % 5 = 0").select("lang", model.classify(F.col("text")).alias("c")).select("lang", "c.*").collect()
    assert all(r["lang_pred"] == r["lang"] and not r["rejected"] and 0 < r["score"] <= 1 for r in tested)


def test_one_common_language(spark):
    pick = random.Random(3)
    rows = [(i, text_in("aa", pick, 20), "aa") for i in range(3000)] + [(i, text_in("bb", pick, 20), "bb") for i in range(5000, 5030)]
    model = fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), per_language=100)
    assert set(model.languages) == {"aa", "bb"}
    tested = spark.createDataFrame([(text_in(lang, pick, 30), lang) for lang in ("aa", "bb") * 20], "text string, lang string")
    assert all(r["lang"] == r["c"]["lang_pred"] for r in tested.select("lang", model.classify(F.col("text")).alias("c")).collect())


def test_odd_texts(spark):
    pick = random.Random(2)
    rows = [(i, text_in("aa", pick, 40), "aa", "x") for i in range(20)]
    odd = [(None, None, None, None), (50, "", "aa", "x"), (51, "12 34 !?", "bb", "x"), (52, text_in("aa", pick, 30_000), None, None), (53, "k", None, None)]
    far = [(60, "Привет, как дела сегодня в городе? " * 9, None, None)]
    docs = spark.createDataFrame(rows + odd + far, "doc_id long, text string, lang string, Lang_pred string")
    found = {r["doc_id"]: r["c"] for r in docs.select("doc_id", fit(docs).classify(F.col("text")).alias("c")).collect()}
    for doc_id in (None, 50, 51):
        assert tuple(found[doc_id]) == ("und", 0.0, True)
    assert found[52]["lang_pred"] == "aa" and found[60]["rejected"] and not found[53]["rejected"]
    kept = keep_known_languages(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {*range(20), 52, 53}
    assert keep_known_languages(docs.limit(0)).count() == 0


def test_tables(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = predicted_languages(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in got) > 0.95 * len(got) > 0
