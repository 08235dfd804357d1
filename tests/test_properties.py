"""Randomised agreement of the text parsers with plain-Python versions of
the same rules, a few thousand generated strings per parser in one job."""

import datetime as dt
import random
import re
from decimal import Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from chartloom import functions as X

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def sample(alphabet, n=3000, max_len=10, seed=7):
    rnd = random.Random(seed)
    return [None, ""] + ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, max_len))) for _ in range(n)]


def spark_values(spark, texts, expr):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    return [r["r"] for r in df.select("i", expr(F.col("v")).alias("r")).orderBy("i").collect()]


def py_strict_int(t):
    if t is None or not re.fullmatch(r"-?[0-9]+", t):
        return None
    v = int(t)
    return v if INT_MIN <= v <= INT_MAX else None


def py_listeners(t):
    if t is None:
        return 0
    t = re.sub(r"^\s+|\s+$", "", t)
    scale, body = 1, t.replace(",", "")
    if t.endswith("K") or t.endswith("M"):
        scale, body = (1000 if t.endswith("K") else 1000000), t[:-1]
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", body):
        return 0
    try:
        return int(Decimal(body) * scale)
    except InvalidOperation:
        return 0


def py_length(t):
    if t is None:
        return None
    t = re.sub(r"^\s+|\s+$", "", t)
    m = re.fullmatch(r"([0-9]{1,2}):([0-5][0-9])", t)
    if m:
        return int(m[1]) * 60 + int(m[2])
    m = re.fullmatch(r"([0-9]+):([0-5][0-9]):([0-5][0-9])", t)
    return int(m[1]) * 3600 + int(m[2]) * 60 + int(m[3]) if m else None


def py_likes(t):
    if t is None:
        return 0
    last = re.sub(r"^\s+|\s+$", "", re.sub(r"^\s+|\s+$", "", t).split("\n")[-1])
    m = re.match(r"[0-9][0-9,]*", last)
    return int(m[0].replace(",", "")) if m else 0


def py_release(t):
    if t is None or t[:4] == "0000":
        return None
    for pattern, pad in ((r"[0-9]{4}", "-01-01"), (r"[0-9]{4}-[0-9]{2}", "-01"), (r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "")):
        if re.fullmatch(pattern, t):
            try:
                return dt.date.fromisoformat(t + pad)
            except ValueError:
                return None
    return None


def py_clean(t):
    if t is None:
        return ""
    return re.sub(r"^\s+|\s+$", "", t).replace("\r", " ").replace("\n", " ")


@pytest.mark.parametrize(
    "name,alphabet,expr,reference",
    [
        ("strict_int", "0123456789-+ ,", lambda c: X.strict_int(c, "int"), py_strict_int),
        ("listeners", "0123456789.,KMk- ", X.parse_listeners, py_listeners),
        ("length", "0123456789:: n/a", X.parse_length, py_length),
        ("likes", "0123456789,\n Like", X.parse_likes, py_likes),
        ("release_date", "0123456789--", X.coerce_release_date, py_release),
        ("review_text", "ab \r\n\t 　x", X.clean_review_text, py_clean),
    ],
)
def test_parser_agrees_with_python(spark, name, alphabet, expr, reference):
    texts = sample(alphabet)
    got = spark_values(spark, texts, expr)
    mismatches = [(t, g, reference(t)) for t, g in zip(texts, got) if g != reference(t)]
    assert not mismatches, mismatches[:5]


MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()


def py_review_time(text, fetched):
    t = re.sub(r"^\s+|\s+$", "", text or "")
    for pattern, has_year in ((r"(\d{1,2}) ([A-Za-z]{3}) (\d{4}), (\d{1,2}):(\d{2})([AaPp][Mm])", True), (r"(\d{1,2}) ([A-Za-z]{3}) (\d{1,2}):(\d{2})([AaPp][Mm])", False)):
        m = re.fullmatch(pattern, t, re.ASCII)
        if not m:
            continue
        if has_year:
            day, mon, year, h, mi, ap = m.groups()
        else:
            (day, mon, h, mi, ap), year = m.groups(), fetched.year
        h = int(h)
        if mon.lower() not in MONTHS or not 1 <= h <= 12:
            continue
        try:
            return dt.datetime(int(year), MONTHS.index(mon.lower()) + 1, int(day), h % 12 + (12 if ap.lower() == "pm" else 0), int(mi))
        except ValueError:
            continue
    return fetched.replace(second=0, microsecond=0)


def test_review_time_agrees_with_python(spark):
    rnd = random.Random(11)
    months = ["Jan", "feb", "MAR", "Apr", "Foo", "Sept", "Dec"]
    texts, fetched = [], []
    for _ in range(3000):
        day, mon, year = rnd.randint(0, 32), rnd.choice(months), rnd.choice([2020, 2023, 2024, 0, 999])
        h, mi, ap = rnd.randint(0, 13), rnd.choice(["00", "07", "59", "60", "7"]), rnd.choice(["am", "pm", "PM", "Am", "xm"])
        shape = rnd.randint(0, 3)
        if shape == 0:
            texts.append(f"{day} {mon} {year:04d}, {h}:{mi}{ap}")
        elif shape == 1:
            texts.append(f"{day} {mon} {h}:{mi}{ap}")
        elif shape == 2:
            texts.append(f" {day} {mon} {h}:{mi}{ap}\n")
        else:
            texts.append(rnd.choice(["yesterday", "2 hours ago", "", None]))
        fetched.append(dt.datetime(rnd.choice([2023, 2024]), rnd.randint(1, 12), rnd.randint(1, 28), rnd.randint(0, 23), rnd.randint(0, 59), rnd.randint(0, 59)))
    df = spark.createDataFrame([(i, t, f) for i, (t, f) in enumerate(zip(texts, fetched))], "i int, v string, f timestamp_ntz")
    got = [r["r"] for r in df.select("i", X.parse_review_time("v", "f").alias("r")).orderBy("i").collect()]
    mismatches = [(t, f, g, py_review_time(t, f)) for t, f, g in zip(texts, fetched, got) if g != py_review_time(t, f)]
    assert not mismatches, mismatches[:5]
