"""Reading landed files: chart CSVs by header name, JSON document files."""

import datetime as dt
import os

import pytest

from chartloom.operators.charts import normalize_chart
from chartloom.plans import jobs
from chartloom.sources.catalogue import parse_documents, read_document_files
from chartloom.sources.charts import read_chart_csv_files

HEADER_A = "rank,uri,artist_names,track_name,source,peak_rank,previous_rank,days_on_chart,streams"
HEADER_B = "uri,streams,rank,extra,track_name,peak_rank,previous_rank,days_on_chart,artist_names,source"


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_chart_files_bind_columns_by_header_name(spark, scratch):
    # Made-up chart files; the second date uses another column order and an extra column.
    _write(f"{scratch}/charts/2024-03-01/regional-kr-daily-2024-03-01.csv",
           HEADER_A + '\n1,music:track:A,"X, Y","Song ""One""",Lbl,1,-1,1,"1,234"\n2,music:track:B,Z,Two,Lbl,2,3,4,900\n')
    _write(f"{scratch}/charts/2024-03-02/regional-jp-daily-2024-03-02.csv",
           HEADER_B + "\nmusic:track:C,777,1,junk,Three,1,-1,1,W,Lbl\n")
    first = read_chart_csv_files(spark, f"{scratch}/charts/2024-03-01/*.csv", fetched_at=dt.datetime(2024, 3, 2))
    second = read_chart_csv_files(spark, f"{scratch}/charts/2024-03-02/*.csv", fetched_at=dt.datetime(2024, 3, 3))
    rows = normalize_chart(first.unionByName(second)).collect()
    got = {r["track_id"]: (r["now_rank"], r["stream_count"], r["track_name"], r["region"], r["chart_date"], r["line_no"]) for r in rows}
    assert got == {
        "A": (1, None, 'Song "One"', "kr", dt.date(2024, 3, 1), 1),
        "B": (2, 900, "Two", "kr", dt.date(2024, 3, 1), 2),
        "C": (1, 777, "Three", "jp", dt.date(2024, 3, 2), 1),
    }


def test_chart_file_without_a_required_column_fails(spark, scratch):
    _write(f"{scratch}/charts/2024-03-01/regional-kr-daily-2024-03-01.csv", "rank,uri,track_name\n1,music:track:A,x\n")
    with pytest.raises(ValueError):
        read_chart_csv_files(spark, f"{scratch}/charts/2024-03-01/*.csv")


def test_chart_files_with_differing_headers_bind_each_by_name(spark, scratch):
    # Made-up files of one date in two layouts, one with a byte-order mark.
    _write(f"{scratch}/charts/d/regional-a-daily-d.csv", "\ufeff" + HEADER_A + "\n1,music:track:A,x,y,z,1,1,1,5\n")
    _write(f"{scratch}/charts/d/regional-b-daily-d.csv", HEADER_B + "\nmusic:track:C,7,2,j,t,1,1,1,w,l\n")
    rows = {r["uri"]: (r["rank"], r["streams"], r["track_name"]) for r in read_chart_csv_files(spark, f"{scratch}/charts/d/*.csv").collect()}
    assert rows == {"music:track:A": ("1", "5", "y"), "music:track:C": ("2", "7", "t")}


def test_document_files_parse_like_the_table(spark, scratch):
    # Made-up indented documents, one per file.
    _write(f"{scratch}/raw/catalogue/tracks/T1.json", '{\n  "id": "T1",\n  "name": "Caf\\u00e9",\n  "duration_ms": 1000,\n  "album": {"id": "L1"},\n  "artists": [{"id": "A1"}, {"id": "A2"}]\n}')
    _write(f"{scratch}/raw/catalogue/tracks/T2.json", '{\n  "id": "T2b",\n  "name": "x",\n  "duration_ms": "unknown",\n  "album": null,\n  "artists": []\n}')
    rows = {r["requested_id"]: r for r in parse_documents(read_document_files(spark, f"{scratch}/raw/catalogue/tracks", "track")).collect()}
    assert rows["T1"]["name"] == "Café" and rows["T1"]["artist_ids"] == ["A1", "A2"] and rows["T1"]["album_id"] == "L1"
    assert rows["T2"]["id"] == "T2b" and rows["T2"]["duration_ms"] is None and rows["T2"]["album_id"] is None and rows["T2"]["artist_ids"] == []


def test_run_date_cursor_is_stored(spark, sf001):
    cursor = jobs.advance_run_date(spark, sf001).first()
    assert cursor["next_date"] == cursor["last_date"] + dt.timedelta(days=1)
    assert jobs.stored_run_date(spark, sf001) == cursor["next_date"]
