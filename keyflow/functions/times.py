"""Instant arithmetic and ISO-8601 text, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of an instant, as a DATE."""
    us = F.unix_micros(_c(ts))
    return F.date_from_unix_date(F.floor(us / F.lit(_MICROS_PER_DAY)).cast("int"))


def iso_instant(ts: Column | str) -> Column:
    """An instant as UTC ISO-8601 text in the JVM's style.

    ``2026-03-02T00:07:20.386Z``; the fraction is left out when zero and
    written with 3 digits for whole milliseconds, else 6.
    """
    us = F.unix_micros(_c(ts))
    day = F.floor(us / F.lit(_MICROS_PER_DAY))
    tod = us - day * F.lit(_MICROS_PER_DAY)
    hh = F.floor(tod / F.lit(3_600_000_000))
    mm = F.pmod(F.floor(tod / F.lit(60_000_000)), F.lit(60))
    ss = F.pmod(F.floor(tod / F.lit(1_000_000)), F.lit(60))
    frac = F.pmod(tod, F.lit(1_000_000))
    frac_text = (
        F.when(frac == 0, F.lit(""))
        .when(F.pmod(frac, F.lit(1000)) == 0, F.concat(F.lit("."), F.lpad((frac / 1000).cast("long").cast("string"), 3, "0")))
        .otherwise(F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0")))
    )
    return F.when(
        us.isNotNull(),
        F.concat(
            F.date_from_unix_date(day.cast("int")).cast("string"),
            F.lit("T"), _two(hh), F.lit(":"), _two(mm), F.lit(":"), _two(ss),
            frac_text, F.lit("Z"),
        ),
    )


def _two(c: Column) -> Column:
    return F.lpad(c.cast("long").cast("string"), 2, "0")
