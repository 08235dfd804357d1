import hashlib
import random

from pyspark.sql import functions as F

from chartloom.llm.secrets import common_words, confirm, findings, fit


def made_up(n):
    """Credentials and order numbers invented for the test."""
    key = hashlib.sha1(str(n).encode()).hexdigest()
    number = str(int(key, 16))[:16]
    return (n, f'the key = "{key}" and more', "conf"), (1000 + n, f"the order {number} came", "shop")


def test_held_out_findings(spark):
    rows = [row for n in range(60) for row in made_up(n)]
    rows += [(5000, None, None), (5001, "", "x"), (5002, "plainwordswithoutanydigits", None), (5003, "w " * 30_000 + made_up(7)[0][1], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, path string")
    found = findings(docs).cache()
    assert found.count() == 60 * 5 + 60 * 4 + 1 + 30_005
    keys = found.where("length(candidate) >= 16 AND candidate RLIKE '[0-9]'")
    assert keys.count() == 121 and keys.where("doc_id = 5003").first()["place"] == 30_003
    labelled = found.where("doc_id % 3 > 0").withColumn("is_secret", F.expr("doc_id < 1000 AND length(candidate) = 40"))
    words = common_words(docs, 50)
    assert "the" in words
    judged = confirm(found, labelled, words).where("doc_id % 3 = 0 AND doc_id < 5000").collect()
    assert judged and all(r["is_secret"] == (r["doc_id"] < 1000 and len(r["candidate"]) == 40) for r in judged)
    assert confirm(found, labelled.where("is_secret"), words).where("NOT is_secret").count() == 0
    assert confirm(findings(docs.limit(0)), labelled.limit(0), []).count() == 0


def test_every_value_of_a_word(spark):
    # Passwords and keys are made up for the test.
    text = 'log {"user":"bob","password":"hunter"} x.test/reports/2024/summary?key=Zm9vYmFyMTIzNDU2Nzg5MA==&pin=77 end'
    found = findings(spark.createDataFrame([(1, text, "x")], "doc_id long, text string, path string")).orderBy("place", "part").collect()
    assert [(r["place"], r["part"], r["candidate"]) for r in found] == [
        (0, 0, "log"),
        *[(1, n, w) for n, w in enumerate(["user", "bob", "password", "hunter"])],
        *[(2, n, w) for n, w in enumerate(["x", "test/reports/2024/summary", "key=", "Zm9vYmFyMTIzNDU2Nzg5MA==", "pin=", "77"])],
        (3, 0, "end"),
    ]
    near = {r["candidate"]: r["near"] for r in found}
    assert near["hunter"] == ["bob", "password", "x.test/reports/2024/summary?key=Zm9vYmFyMTIzNDU2Nzg5MA==&pin=77"]
    assert near["bob"] == ["log", "user", "password"]


def test_secrets_of_unlabelled_documents(spark):
    """Labels say which values were put in as secrets, whatever stands around them.
    The scan finds nine tenths of those in other documents, with few false ones, and
    agrees with the forest's verdict on every single finding."""
    pick, rows, planted = random.Random(3), [], {}
    common = ["report", "order", "please", "Meeting", "notes", "for", "the", "team"]
    for n in range(400):
        key = hashlib.sha1(str(n).encode()).hexdigest()[: pick.choice([20, 32, 40])].replace("a", "Q").replace("b", "x")
        form = pick.choice(['password: {}', 'api_key="{}"', "export SECRET={}", '{{"auth":"{}"}}', "use {} to log in"])
        words = pick.choices(common, k=12) + [str(pick.randrange(10**6)), f"item-{n}"]
        pick.shuffle(words)
        if n % 2:
            words.insert(pick.randrange(12), form.format(key))
            planted[n] = key
        rows.append((n, " ".join(words), f"src{n % 3}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, path string")
    secrets = spark.createDataFrame(list(planted.items()), "doc_id long, secret string")
    found = findings(docs).join(secrets, "doc_id", "left").withColumn("is_secret", F.coalesce(F.col("candidate") == F.col("secret"), F.lit(False))).drop("secret")
    model = fit(found.where("doc_id % 4 < 2"), common_words(docs, 20))
    others = docs.where("doc_id % 4 >= 2")
    got = {(r["doc_id"], r["place"], r["part"], r["candidate"]) for r in model.secrets(others).collect()}
    hidden = {(n, key) for n, key in planted.items() if n % 4 >= 2}
    assert len(hidden & {(r[0], r[3]) for r in got}) >= 0.9 * len(hidden) and len(got) <= 1.1 * len(hidden)
    judged = model.judge(findings(others)).where("is_secret").collect()
    assert got == {(r["doc_id"], r["place"], r["part"], r["candidate"]) for r in judged}
