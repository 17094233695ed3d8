"""``user,colour`` vote lines.

A line is split at every comma and trailing empty fields are dropped; field 1
is the user and field 2 the colour, further fields are ignored. No trimming or
case folding: ``,red`` is a vote by the empty user name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The colours a vote may count for.
ALLOWED_COLOURS = ("blue", "green", "red")

NULL_VALUE = "null value"
MISSING_COLOUR = "missing colour"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def bad_vote(value: Column | str) -> Column:
    """Why a line is not a vote (null, or fewer than two fields), else null."""
    v = _c(value)
    comma = F.instr(v, ",")
    rest = F.substring(v, comma + 1, 1 << 30)
    has_colour_field = (comma > 0) & (F.length(F.translate(rest, ",", "")) > 0)
    return F.when(v.isNull(), F.lit(NULL_VALUE)).when(~has_colour_field, F.lit(MISSING_COLOUR))


def vote_user(value: Column | str) -> Column:
    return F.substring_index(_c(value), ",", 1)


def vote_colour(value: Column | str) -> Column:
    return F.get(F.split(_c(value), ",", 3), 1)


def accepted_colour(colour: Column | str, allowed: tuple[str, ...] = ALLOWED_COLOURS) -> Column:
    return _c(colour).isin(*allowed)
