"""Date parsing that gives null rather than failing on bad text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_mdy(c) -> Column:
    """``MM/dd/yyyy`` to a date; empty or invalid text gives null."""
    return F.try_to_date(F.trim(_col(c)), "MM/dd/yyyy")


def parse_sale_date(c) -> Column:
    """A sale date written ``yyyy-MM-ddT..`` or ``MM/dd/yyyy``; null if neither."""
    t = F.trim(_col(c))
    return F.when(
        t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T"), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd")
    ).otherwise(parse_mdy(t))


parse_date_any = parse_sale_date

#: English month names in order.
MONTHS = ("january", "february", "march", "april", "may", "june", "july", "august", "september", "october", "november", "december")
_BETWEEN = r"[ ,./-]+"
_PARTS = {"m": r"(\d{1,2}|[A-Za-z]+)", "d": r"(\d{1,2})", "y": r"(\d{4})"}


def parse_date(c, order: str = "mdy") -> Column:
    """A date whose month, day and four-digit year stand in ``order``, however they are written.

    Blanks, commas, full stops, hyphens or slashes part them. The month is a number, an
    English name or its first three letters, in any case. Anything else, and a day that
    the month lacks, gives null.
    """
    text = F.trim(_col(c))
    pattern = "^" + _BETWEEN.join(_PARTS[p] for p in order) + "$"
    year, month, day = (F.regexp_extract(text, pattern, order.index(p) + 1) for p in "ymd")
    name = F.lower(month)
    number = F.coalesce(*[F.nullif(F.array_position(F.array(*[F.lit(m) for m in names]), name), F.lit(0)).cast("string")
                          for names in (MONTHS, [m[:3] for m in MONTHS])], month)
    written = F.concat_ws("-", year, F.lpad(number, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(text.rlike(pattern), F.try_to_date(written, "yyyy-MM-dd"))


def utc_date(c) -> Column:
    """Calendar date (UTC) of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(86_400_000_000)).cast("int"))
