"""Text and key expressions: ids from URIs and object keys, path parts,
strict integer conversion and white-space handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign followed by ASCII digits, nothing else.
INTEGER_TEXT = r"^-?[0-9]+\z"
# Leading or trailing Unicode white space.
OUTER_WHITE_SPACE = r"(?U)^\s+|\s+\z"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_from_uri(uri) -> Column:
    """Text after the last ':' of a catalogue URI; the whole text if it has none."""
    return F.substring_index(_c(uri), ":", -1)


def base_name(path) -> Column:
    """Last '/'-separated segment of a path or object key."""
    return F.substring_index(_c(path), "/", -1)


def region_from_path(path) -> Column:
    """Second '-'-separated token of a chart file's base name, case kept;
    null when the name has no such token (e.g. an export without a region)."""
    return F.try_element_at(F.split(base_name(path), "-"), F.lit(2))


def chart_date_from_path(path) -> Column:
    """The date directory, i.e. the second segment of `charts/<date>/<file>`."""
    return F.try_element_at(F.split(_c(path), "/"), F.lit(2)).try_cast("date")


def key_from_object_key(key) -> Column:
    """Base name of an object key without its '.json' suffix."""
    return F.regexp_replace(base_name(key), r"\.json\z", "")


def strict_int(text, data_type: str = "int") -> Column:
    """Integer from text only when the text is an optional '-' then ASCII
    digits and the value fits `data_type`; null otherwise."""
    t = _c(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast(data_type))


def empty_to_null(c) -> Column:
    """The empty string as null."""
    return F.nullif(_c(c), F.lit(""))


def strip_ws(c) -> Column:
    """Remove outer Unicode white space (Spark's trim only removes spaces)."""
    return F.regexp_replace(_c(c), OUTER_WHITE_SPACE, "")


def clean_review_text(c) -> Column:
    """Strip outer white space, then turn each CR and each LF into one space;
    a missing body becomes ''."""
    return F.coalesce(F.translate(strip_ws(c), "\r\n", "  "), F.lit(""))


def format_minute(ts) -> Column:
    """Timestamp as 'yyyy-MM-dd HH:mm' text (24-hour clock, zero-padded)."""
    return F.date_format(_c(ts), "yyyy-MM-dd HH:mm")


def truncate_to_minute(ts) -> Column:
    """Zone-free timestamp cut to the minute, staying TIMESTAMP_NTZ."""
    return format_minute(ts).try_cast("timestamp_ntz")
