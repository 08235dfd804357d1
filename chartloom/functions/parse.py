"""Typed values from scraped page texts and staged text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.functions.text import _c, strip_ws, truncate_to_minute

# English month abbreviations and their numbers, matched case-insensitively.
MONTHS = {
    "jan": "01", "feb": "02", "mar": "03", "apr": "04", "may": "05", "jun": "06",
    "jul": "07", "aug": "08", "sep": "09", "oct": "10", "nov": "11", "dec": "12",
}
# Hours of the 12-hour clock, with and without a leading zero, to those of the 24-hour clock.
HOURS = {f"{h:{width}}{half}": f"{h % 12 + 12 * (half == 'pm'):02d}" for half in ("am", "pm") for h in range(1, 13) for width in ("d", "02d")}

DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# 'd MMM yyyy, h:mma', e.g. '5 Mar 2023, 3:07pm', within white space; there is no year 0000
FULL_TIME = r"(?U)^\s*([0-9]{1,2}) ([A-Za-z]{3}) (?!0000)([0-9]{4}), ([0-9]{1,2}):([0-9]{2})([AaPp][Mm])\s*\z"
# 'd MMM h:mma', e.g. '5 Mar 12:07am', read in a given year
YEARLESS_TIME = r"(?U)^\s*([0-9]{1,2}) ([A-Za-z]{3}) ([0-9]{1,2}):([0-9]{2})([AaPp][Mm])\s*\z"
STAGED_MINUTE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"


def parse_listeners(text) -> Column:
    """Listener count text to an integer.  A trailing upper-case 'K' scales the
    number before it by 1,000 and 'M' by 1,000,000; otherwise commas are
    removed.  Exact decimal arithmetic, truncated toward zero; anything
    unparsable or missing is 0."""
    t = strip_ws(text)
    scaled_suffix = t.endswith("K") | t.endswith("M")
    body = F.when(scaled_suffix, t.substr(F.lit(1), F.length(t) - 1)).otherwise(F.regexp_replace(t, ",", ""))
    number = F.when(body.rlike(DECIMAL_TEXT), body.try_cast("decimal(38,6)"))
    scaled = (
        F.when(t.endswith("K"), number * F.lit(1000))
        .when(t.endswith("M"), number * F.lit(1000000))
        .otherwise(number)
    )
    return F.coalesce(scaled.try_cast("bigint"), F.lit(0).cast("bigint"))


def parse_length(text) -> Column:
    """'m:ss', 'mm:ss' or 'h:mm:ss' (seconds 00-59) to seconds; otherwise null."""
    t = strip_ws(text)
    ms = r"^([0-9]{1,2}):([0-5][0-9])\z"
    hms = r"^([0-9]+):([0-5][0-9]):([0-5][0-9])\z"
    minutes_seconds = F.regexp_extract(t, ms, 1).cast("bigint") * 60 + F.regexp_extract(t, ms, 2).cast("bigint")
    hours = (
        F.regexp_extract(t, hms, 1).try_cast("bigint") * 3600
        + F.regexp_extract(t, hms, 2).cast("bigint") * 60
        + F.regexp_extract(t, hms, 3).cast("bigint")
    )
    return F.when(t.rlike(ms), minutes_seconds).when(t.rlike(hms), hours)


def parse_likes(text) -> Column:
    """Votes text to a like count: the last line of the stripped text,
    stripped, read as its leading integer (commas allowed); otherwise 0."""
    last_line = strip_ws(F.substring_index(strip_ws(text), "\n", -1))
    digits = F.regexp_replace(F.regexp_extract(last_line, r"^([0-9][0-9,]*)", 1), ",", "")
    return F.coalesce(F.nullif(digits, F.lit("")).try_cast("bigint"), F.lit(0).cast("bigint"))


def _named(names: dict[str, str], text: Column) -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for item in names.items() for x in item]), F.lower(text))


def _minute_timestamp(year, month, day, hour12, minute, meridiem) -> Column:
    """Each part is used once, as Spark would extract it anew for every use; an
    unknown month or hour makes the whole text null."""
    date = F.concat(year, F.lit("-"), _named(MONTHS, month), F.lit("-"), F.lpad(day, 2, "0"))
    return F.concat(date, F.lit(" "), _named(HOURS, F.concat(hour12, meridiem)), F.lit(":"), minute).try_cast("timestamp_ntz")


def parse_review_time(text, fetched_at) -> Column:
    """Review time text to a minute-precision TIMESTAMP_NTZ.  Tries
    'd MMM yyyy, h:mma', then 'd MMM h:mma' in the year of `fetched_at`, and
    falls back to `fetched_at` cut to the minute ('yesterday', '2 hours ago',
    impossible dates such as a yearless 29 Feb in a common year)."""
    t = _c(text)
    fetched = _c(fetched_at)

    def g(pattern, i):
        return F.regexp_extract(t, pattern, i)

    full = F.when(
        t.rlike(FULL_TIME),
        _minute_timestamp(g(FULL_TIME, 3), g(FULL_TIME, 2), g(FULL_TIME, 1), g(FULL_TIME, 4), g(FULL_TIME, 5), g(FULL_TIME, 6)),
    )
    yearless = F.when(
        t.rlike(YEARLESS_TIME),
        _minute_timestamp(F.lpad(F.year(fetched).cast("string"), 4, "0"), g(YEARLESS_TIME, 2), g(YEARLESS_TIME, 1), g(YEARLESS_TIME, 3), g(YEARLESS_TIME, 4), g(YEARLESS_TIME, 5)),
    )
    return F.coalesce(full, yearless, truncate_to_minute(fetched))


def parse_staged_minute(text) -> Column:
    """Staged review date 'yyyy-MM-dd HH:mm' to TIMESTAMP_NTZ; null when the
    text has another shape or names an impossible date (year 0000 included)."""
    t = _c(text)
    return F.when(t.rlike(STAGED_MINUTE) & (t.substr(1, 4) != "0000"), t.try_cast("timestamp_ntz"))


def coerce_release_date(text) -> Column:
    """Release date text to a date: 'YYYY-MM-DD' as is, 'YYYY-MM' as the first
    of the month, 'YYYY' as 1 January.  Other text and year 0000 give null."""
    t = _c(text)
    padded = (
        F.when(t.rlike(r"^[0-9]{4}\z"), F.concat(t, F.lit("-01-01")))
        .when(t.rlike(r"^[0-9]{4}-[0-9]{2}\z"), F.concat(t, F.lit("-01")))
        .when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), t)
    )
    return F.when(t.substr(1, 4) != "0000", padded.try_cast("date"))
