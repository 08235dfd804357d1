"""Chart movement on made-up facts with a missing day."""

import datetime as dt

from chartloom.operators.history import chart_entries_of

D = [dt.date(2024, 3, d) for d in range(1, 6)]


def test_entries_exits_and_re_entries(spark):
    # Made-up facts: region r charts on days 1, 2, 4 and 5 (day 3 missing).
    present = {D[0]: ["a", "b"], D[1]: ["b", "c"], D[3]: ["a", "c"], D[4]: ["a"]}
    rows = [(t, 1, 1, -1, 1, 10, "r", d) for d, ts in present.items() for t in ts]
    facts = spark.createDataFrame(
        rows, "track_id string, now_rank int, peak_rank int, previous_rank int, total_days_on_chart int, stream_count long, region string, chart_date date"
    )
    got = {r["chart_date"]: (r["tracks"], r["entries"], r["re_entries"], r["exits"]) for r in chart_entries_of(facts).collect()}
    assert got == {D[0]: (2, 2, 0, 0), D[1]: (2, 1, 0, 1), D[3]: (2, 1, 1, 1), D[4]: (1, 0, 0, 1)}
