"""Vectorised hashing of the words and bytes of Arrow text columns.

Texts are handled as the UTF-8 buffer that Arrow already holds, in blocks of
a quarter of a megabyte, so the arrays derived from a block stay in the CPU cache
and memory does not grow with the batch. All hashes are 64 bits wide and depend
on the content alone; two different words, windows or texts are taken as equal
only if their 64-bit hashes collide.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Block(NamedTuple):
    """Consecutive texts of a column: row ``first + i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a block: row ``i`` holds words ``rows[i]`` to ``rows[i + 1]``; bounds are byte positions."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray


class Alphabet(NamedTuple):
    """Which bytes belong to words, and the number that each byte adds to a hash."""

    in_word: np.ndarray
    value: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def alphabet(separators: bytes, fold_case: bool = False) -> Alphabet:
    """Words are runs of bytes outside ``separators``; ``fold_case`` equates A-Z with a-z."""
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[65:91] += np.uint64(32)
    in_word = np.ones(256, dtype=bool)
    in_word[list(separators)] = False
    return Alphabet(in_word, mix(codes + np.uint64(_BASE)))


WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Words between white space, letters as they are and with A-Z lower-cased.
SPACED = alphabet(WHITE_SPACE)
SPACED_FOLDED = alphabet(WHITE_SPACE, fold_case=True)

class _Scratch(dict):
    """A cache that stays behind when the functions using it are sent to tasks."""

    def __reduce__(self):
        return dict, ()


_scratch = _Scratch()


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, ``n`` of each."""
    if len(_scratch.get("powers", ())) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, base in (("powers", _BASE), ("inverses", _INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _scratch[name] = np.cumprod(steps)
    return _scratch["powers"][:n], _scratch["inverses"][:n]


def prefix_sums(symbols: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` takes the hash of any run of symbols."""
    sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
    np.cumsum(symbols * _tables(len(symbols))[0], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the symbols from each start to each end; equal runs have equal hashes wherever they lie."""
    inverse = _tables(len(sums))[1]
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def window_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` symbols, by start (also runs that cross rows)."""
    n = len(symbols) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    sums = prefix_sums(symbols)
    return mix((sums[length:] - sums[:n]) * _tables(n)[1])


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The column in blocks of whole rows: ``limit`` bytes at most, or one longer text. Null is an empty text."""
    column = column.fill_null("") if column.null_count else column
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, bounds, data = column.buffers()
    offsets = np.frombuffer(bounds, dtype=width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        last = min(last, len(column))
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def words(block: Block, letters: Alphabet) -> Words:
    """Find and hash the words of a block."""
    inside = np.zeros(len(block.data) + 2, dtype=bool)
    inside[1:-1] = letters.in_word[block.data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = np.unique(block.offsets[1:-1])
    edges = edges[(edges > 0) & (edges < len(block.data))]
    opens[edges] = inside[1:-1][edges]
    closes[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = span_hashes(prefix_sums(letters.value[block.data]), starts, ends)
    return Words(starts, ends, np.searchsorted(starts, block.offsets), hashes)
