"""Column expressions shared by the jobs.  All of them are built-in Spark
functions, so they stay inside whole-stage code generation."""

from chartloom.functions.text import (
    base_name,
    chart_date_from_path,
    clean_review_text,
    empty_to_null,
    format_minute,
    id_from_uri,
    key_from_object_key,
    region_from_path,
    strict_int,
    strip_ws,
    truncate_to_minute,
)
from chartloom.functions.parse import (
    coerce_release_date,
    parse_length,
    parse_likes,
    parse_listeners,
    parse_review_time,
    parse_staged_minute,
)
from chartloom.functions.urls import fansite_encode, refresh_encode

__all__ = [
    "base_name",
    "chart_date_from_path",
    "clean_review_text",
    "coerce_release_date",
    "empty_to_null",
    "fansite_encode",
    "format_minute",
    "id_from_uri",
    "key_from_object_key",
    "parse_length",
    "parse_likes",
    "parse_listeners",
    "parse_review_time",
    "parse_staged_minute",
    "refresh_encode",
    "region_from_path",
    "strict_int",
    "strip_ws",
    "truncate_to_minute",
]
