import random

from chartloom.llm.toxicity import F, fit, toxicity_scores

WORDS = [a + b + c for a in ("ka", "lo", "mi", "tu") for b in ("ren", "sol", "vit") for c in ("a", "e", "os")]


def test_pairs_of_terms_decide(spark):
    # Made-up labels: each word is as often in toxic texts as in others, only the pair tells.
    pick, rows = random.Random(1), []
    for i in range(1200):
        insult, group = pick.choice(["zorg", "plim"]), pick.choice(["dwellers", "machines"])
        text = pick.sample(WORDS, 6) + [insult, group]
        pick.shuffle(text)
        rows.append((i, " ".join(text), int((insult == "zorg") == (group == "dwellers"))))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit(docs.where("doc_id % 5 > 0"))
    tested = docs.where("doc_id % 5 = 0").select("toxic", model.score(F.col("text")).alias("score")).collect()
    assert all((r["score"] >= 0.5) == (r["toxic"] == 1) for r in tested)


def test_odd_texts_and_labels(spark):
    # "grumph" stands for an insult made up for the test.
    rows = [(i, f"{WORDS[i % 30]} {WORDS[i % 7]} " + ("grumphest" if i % 3 == 0 else "calm"), int(i % 3 == 0), "x") for i in range(120)]
    odd = [(None, None, None, None), (200, None, 0, None), (201, "", 0, "x"), (202, "?! 12", None, None), (202, "?! 12", None, None)]
    odd += [(203, "kasola " * 60_000 + "GRUMPHEN " + "kasola " * 9, None, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, toxic int, Score string")
    found = [tuple(r) for r in docs.where("doc_id IS NULL OR doc_id > 150").select("doc_id", fit(docs).score(F.col("text"))).collect()]
    assert len(found) == 6 and all((score >= 0.5) == (doc_id == 203) for doc_id, score in found)
    for labelled, expected in ((docs.where("toxic = 1"), 1), (docs.where("toxic = 0"), 0), (docs.where("toxic IS NULL"), 0), (docs.limit(0), 0)):
        assert docs.select(fit(labelled).score(F.col("text")).alias("s")).distinct().collect() == [(expected,)]


def test_held_out_accuracy(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    got = toxicity_scores(spark, sf01).join(labels, "doc_id").where("held_out").collect()
    assert sum(r["toxic"] == r["predicted"] for r in got) >= 0.95 * len(got) > 0
