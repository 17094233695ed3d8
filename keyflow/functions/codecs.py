"""Record encodings: UTF-8 text and 8-byte big-endian signed integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utf8_text(col: Column | str) -> Column:
    """Decode bytes as UTF-8 text (text records)."""
    return _c(col).cast("string")


def utf8_bytes(col: Column | str) -> Column:
    """Encode text as UTF-8 bytes (text records)."""
    return _c(col).cast("binary")


def decimal_text(col: Column | str) -> Column:
    """A count as decimal text: sign only when negative, no leading zeros."""
    return _c(col).cast("string")


def long_bytes(col: Column | str) -> Column:
    """A 64-bit integer as 8 big-endian bytes (two's complement)."""
    return F.unhex(F.lpad(F.hex(_c(col).cast("long")), 16, "0"))


def bytes_long(col: Column | str) -> Column:
    """8 big-endian bytes as a signed 64-bit integer; null unless exactly 8 bytes."""
    b = _c(col)
    return F.when(F.octet_length(b) == 8, F.conv(F.hex(b), 16, -10).cast("long"))
