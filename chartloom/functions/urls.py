"""Fan-site address encodings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.functions.text import _c


def fansite_encode(name) -> Column:
    """Percent-encode the UTF-8 bytes of a name, keeping ASCII letters, digits,
    '-', '.', '_', '~' and '/'; everything else becomes upper-case %XX, so a
    space is %20.  `url_encode` is form encoding (space as '+', '*' kept,
    '~' and '/' escaped), so four fix-ups turn it into path encoding; a
    literal '+' is already %2B at that point."""
    e = F.url_encode(_c(name))
    e = F.replace(e, F.lit("+"), F.lit("%20"))
    e = F.replace(e, F.lit("*"), F.lit("%2A"))
    e = F.replace(e, F.lit("%7E"), F.lit("~"))
    return F.replace(e, F.lit("%2F"), F.lit("/"))


def refresh_encode(name) -> Column:
    """Review-refresh addresses only turn spaces into '+'; nothing else is escaped."""
    return F.replace(_c(name), F.lit(" "), F.lit("+"))
