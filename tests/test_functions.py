"""Edge cases of the column expressions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chartloom import functions as X


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("uri,expected", [("music:track:abc", "abc"), ("abc", "abc"), ("music:track:", "")])
def test_id_from_uri(spark, uri, expected):
    assert one(spark, X.id_from_uri, uri) == expected


@pytest.mark.parametrize(
    "path,expected",
    [
        ("charts/2024-03-14/regional-kr-daily-2024-03-14.csv", "kr"),
        ("charts/2024-03-14/regional-KR-daily-2024-03-14.csv", "KR"),
        ("charts/2024-03-14/chart.csv", None),
        ("charts/2024-03-14/chart_export_0af3.csv", None),
    ],
)
def test_region_from_path(spark, path, expected):
    assert one(spark, X.region_from_path, path) == expected


def test_chart_date_from_path(spark):
    assert one(spark, X.chart_date_from_path, "charts/2024-03-14/x.csv") == dt.date(2024, 3, 14)
    assert one(spark, X.chart_date_from_path, "charts/notadate/x.csv") is None


@pytest.mark.parametrize(
    "text,expected",
    [("12", 12), ("-1", -1), ("0012", 12), ("1,234", None), (" 12", None), ("12\n", None), ("+3", None), ("", None), ("99999999999", None)],
)
def test_strict_int(spark, text, expected):
    assert one(spark, lambda c: X.strict_int(c, "int"), text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("12.5K", 12500), ("1,234", 1234), ("2k", 0), (None, 0), ("4.1M", 4100000), ("abc", 0), ("  942 ", 942), ("1,2K", 0)],
)
def test_parse_listeners(spark, text, expected):
    assert one(spark, X.parse_listeners, text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("3:35", 215), ("n/a", None), ("10:05", 605), ("1:02:03", 3723), ("3:75", None), (None, None), ("\n    2:57\n", 177)],
)
def test_parse_length(spark, text, expected):
    assert one(spark, X.parse_length, text) == expected


FETCHED = dt.datetime(2024, 6, 1, 12, 0, 30)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("5 Mar 2024, 3:07pm", dt.datetime(2024, 3, 5, 15, 7)),
        ("5 Mar 2024, 3:07PM", dt.datetime(2024, 3, 5, 15, 7)),
        ("5 mar 2024, 12:07am", dt.datetime(2024, 3, 5, 0, 7)),
        ("5 Mar 12:07am", dt.datetime(2024, 3, 5, 0, 7)),
        ("29 Feb 1:00am", dt.datetime(2024, 2, 29, 1, 0)),
        ("yesterday", dt.datetime(2024, 6, 1, 12, 0)),
        ("2 hours ago", dt.datetime(2024, 6, 1, 12, 0)),
        ("31 Apr 2023, 1:00pm", dt.datetime(2024, 6, 1, 12, 0)),
        ("5 Mar 2024, 13:07pm", dt.datetime(2024, 6, 1, 12, 0)),
        (None, dt.datetime(2024, 6, 1, 12, 0)),
    ],
)
def test_parse_review_time(spark, text, expected):
    df = spark.createDataFrame([(text, FETCHED)], "v string, f timestamp_ntz")
    assert df.select(X.parse_review_time("v", "f").alias("r")).first()["r"] == expected


def test_yearless_leap_day_in_common_year_falls_back(spark):
    fetched = dt.datetime(2023, 6, 1, 8, 9, 59)
    df = spark.createDataFrame([("29 Feb 1:00am", fetched)], "v string, f timestamp_ntz")
    assert df.select(X.parse_review_time("v", "f").alias("r")).first()["r"] == dt.datetime(2023, 6, 1, 8, 9)


@pytest.mark.parametrize(
    "text,expected",
    [("Like\n 12 likes", 12), ("Like", 0), ("1 like", 1), ("Like\n          1,204 likes", 1204), (None, 0), ("Like\n 3 likes\n", 3)],
)
def test_parse_likes(spark, text, expected):
    assert one(spark, X.parse_likes, text) == expected


def test_clean_review_text(spark):
    assert one(spark, X.clean_review_text, "\n a\r\nb ") == "a  b"
    assert one(spark, X.clean_review_text, None) == ""
    assert one(spark, X.clean_review_text, "　x ") == "x"


@pytest.mark.parametrize(
    "text,expected",
    [("2024", dt.date(2024, 1, 1)), ("2024-03", dt.date(2024, 3, 1)), ("2024-03-09", dt.date(2024, 3, 9)), ("0000", None), ("2024-02-30", None), ("soon", None)],
)
def test_coerce_release_date(spark, text, expected):
    assert one(spark, X.coerce_release_date, text) == expected


def test_fansite_encode(spark):
    assert one(spark, X.fansite_encode, "AC/DC") == "AC/DC"
    assert one(spark, X.fansite_encode, "a b*~é") == "a%20b%2A~%C3%A9"
    assert one(spark, X.fansite_encode, "x+y#z") == "x%2By%23z"


def test_fansite_encode_matches_percent_encoding(spark):
    from urllib.parse import quote

    names = ["Rock & Roll", "Ünïcødé ワゲ", "a/b c", "#1 hit!", "tilde~dash-dot._", "quote\"s'", "100%"]
    df = spark.createDataFrame([(n,) for n in names], "v string")
    got = {r["v"]: r["e"] for r in df.select("v", X.fansite_encode("v").alias("e")).collect()}
    assert got == {n: quote(n, safe="/-._~") for n in names}


def test_refresh_encode(spark):
    assert one(spark, X.refresh_encode, "A B c&d") == "A+B+c&d"


def test_format_and_truncate_minute(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 4, 59, 999),)], "t timestamp_ntz")
    row = df.select(X.format_minute("t").alias("f"), X.truncate_to_minute("t").alias("m")).first()
    assert row["f"] == "2024-01-02 03:04"
    assert row["m"] == dt.datetime(2024, 1, 2, 3, 4)
    assert dict(df.select(X.truncate_to_minute("t").alias("m")).dtypes)["m"] == "timestamp_ntz"


def test_key_from_object_key(spark):
    assert one(spark, X.key_from_object_key, "raw/fansite/information/abc.json") == "abc"
    assert one(spark, X.key_from_object_key, "raw/x/abc.json.tmp") == "abc.json.tmp"
