"""Lower-casing and tokenising text lines into words.

Two word alphabets are supported. The ASCII one treats only ``A-Z``, ``a-z``,
``0-9`` and ``_`` as word characters, so accented, Greek and Cyrillic letters
separate words. The Unicode one uses Java's Unicode ``\\w``: alphabetic
characters, combining marks, decimal digits, connector punctuation and join
controls.

Token rules (the behaviour of a regex split that drops trailing empty strings):
an empty line gives one empty token; a line made only of separators gives no
token; otherwise the non-empty pieces, plus one leading empty token when the
line starts with a separator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of characters outside [A-Za-z0-9_]. Without the Unicode flag,
# Java's \W is exactly that class, and it splits far faster than the
# equivalent negated bracket expression.
ASCII_SEPARATOR = "\\W+"
# Maximal runs of non-word characters, with Unicode character classes.
UNICODE_SEPARATOR = "(?U)\\W+"


def lowercase_text(col: Column | str) -> Column:
    """Unicode lower-casing without locale rules (Spark's ``lower``)."""
    return F.lower(F.col(col) if isinstance(col, str) else col)


def _tokens(text: Column, separator: str, drop_empty: bool) -> Column:
    pieces = F.split(text, separator, -1)
    non_empty = F.array_remove(pieces, "")
    if drop_empty:
        return non_empty
    only_separators = text.rlike("\\A(?:" + separator + ")\\z") & (F.length(text) > 0)
    starts_with_separator = F.get(pieces, 0) == ""
    return (
        F.when(only_separators, F.array().cast("array<string>"))
        .when(starts_with_separator, F.concat(F.array(F.lit("")), non_empty))
        .otherwise(non_empty)
    )


def tokenize_ascii(text: Column | str, drop_empty: bool = False) -> Column:
    """Array of ASCII-word tokens of an (already lower-cased) text column."""
    return _tokens(F.col(text) if isinstance(text, str) else text, ASCII_SEPARATOR, drop_empty)


def tokenize_unicode(text: Column | str, drop_empty: bool = False) -> Column:
    """Array of Unicode-word tokens of an (already lower-cased) text column."""
    return _tokens(F.col(text) if isinstance(text, str) else text, UNICODE_SEPARATOR, drop_empty)


def words(text: Column | str, alphabet: str = "ascii", drop_empty: bool = False) -> Column:
    """Lower-case then tokenise; ``alphabet`` is ``"ascii"`` or ``"unicode"``."""
    lowered = lowercase_text(text)
    if alphabet == "ascii":
        return tokenize_ascii(lowered, drop_empty)
    if alphabet == "unicode":
        return tokenize_unicode(lowered, drop_empty)
    raise ValueError(f"unknown alphabet {alphabet!r}")
