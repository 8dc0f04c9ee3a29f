"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Month abbreviations in calendar order, as console banners print them.
MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def banner_time(text: Column) -> Column:
    """Parse ``Www Mmm DD HH:MM:SS YYYY`` as a UTC timestamp; null when malformed.

    The weekday is ignored.  The explicit ``+0000`` offset makes the result
    independent of the session time zone.
    """
    m = r"^\s*[A-Za-z]{3}\s+([A-Za-z]{3})\s+(\d{1,2})\s+(\d{2}:\d{2}:\d{2})\s+(\d{4})\s*$"
    ok = text.rlike(m)
    iso = F.concat_ws(
        " ",
        F.regexp_extract(text, m, 1),
        F.lpad(F.regexp_extract(text, m, 2), 2, "0"),
        F.regexp_extract(text, m, 3),
        F.regexp_extract(text, m, 4),
        F.lit("+0000"),
    )
    return F.when(ok, F.try_to_timestamp(iso, F.lit("MMM dd HH:mm:ss yyyy xx")))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, as a double."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)
