"""Find and cut benchmark passages in training documents with an FM-index per shard.

Every shard (one Arrow batch of documents) is indexed once and searched for all
benchmark windows at the same time: backward search narrows suffix ranges with
wavelet-matrix ranks, sampled suffix positions locate the occurrences, and
overlapping occurrences merge into removal spans. Documents never leave their
partition, so there is no shuffle and no group of copies to skew it.

Only runs of words that occur in the benchmark are indexed, because a window
cannot lie anywhere else; the index of a shard is therefore a small part of it.
The benchmark reaches the tasks in blocks of bounded size. Each block is one pass
over the documents, written before the next one starts, so the memory of a task
does not grow with the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.llm.hashing import alphabet, blocks, prefix_sums, span_hashes, words
from keyflow.session import materialize

WINDOW_WORDS = 10
#: Benchmark text that one pass over the documents carries to every task.
BENCHMARK_BLOCK_BYTES = 16 << 20
SAMPLE_EVERY = 16
#: Phrases that are searched for together; bounds the memory of a search.
PHRASES_AT_ONCE = 1 << 17

#: Words are runs of ASCII letters, digits and non-ASCII characters; A-Z equal a-z.
ITEM_WORDS = alphabet(bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True)

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


class Phrases(NamedTuple):
    """The distinct windows of some benchmark items. Every word is stored once, however many windows it is in."""

    vocabulary: np.ndarray
    #: The words of all items, one item after the other, as numbers of the sorted vocabulary from 1.
    words: np.ndarray
    #: For each phrase length: where every distinct phrase starts in ``words``, the bounds of its owners, and their items.
    by_length: list
    ids: list


def phrases_of(items: pa.Table, length: int) -> Phrases:
    """Windows of ``length`` words of every item; a shorter item is one phrase."""
    found = [words(block, ITEM_WORDS) for block in blocks(items["text"].combine_chunks())]
    hashes = np.concatenate([np.zeros(0, dtype=np.uint64), *(w.hashes for w in found)])
    counts = np.concatenate([np.zeros(0, dtype=np.int64), *(np.diff(w.rows) for w in found)])
    ends, item = np.cumsum(counts), np.repeat(np.arange(len(counts)), counts)
    vocabulary, codes = np.unique(hashes, return_inverse=True)
    sums, at = prefix_sums(hashes), np.arange(len(hashes))
    by_length = []
    for size in np.unique(np.minimum(counts[counts > 0], length)).tolist():
        starts = at[at + length <= ends[item]] if size == length else (ends - counts)[counts == size]
        _, first, phrase = np.unique(span_hashes(sums, starts, starts + size), return_index=True, return_inverse=True)
        phrase, owner = np.divmod(np.unique(phrase * len(counts) + item[starts]), len(counts))
        bounds = np.searchsorted(phrase, np.arange(len(first) + 1))
        by_length.append((size, *(x.astype(np.int32) for x in (starts[first], bounds, owner))))
    return Phrases(vocabulary, (codes + 1).astype(np.int32), by_length, items["item_id"].to_pylist())


class FMIndex:
    """Full-text index of a sequence of numbers from 1 to ``symbols``; zeros separate texts."""

    def __init__(self, text: np.ndarray, symbols: int):
        n, walls = len(text), np.flatnonzero(text == 0)
        rank = text + len(walls)
        rank[walls] = np.arange(len(walls))  # every separator is unique, so no match runs over it
        step = 1
        while True:
            after = np.zeros(n, dtype=np.int64)
            after[: max(0, n - step)] = rank[step:] + 1
            key = rank * (int(after.max(initial=0)) + 1) + after
            suffixes = np.argsort(key, kind="stable")
            ordered = key[suffixes]
            rank[suffixes] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
            if n == 0 or rank[suffixes[-1]] == n - 1:
                break
            step *= 2
        last = text[suffixes - 1]
        self.below = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols + 1))])
        # A row is sampled at regular text positions and at the first word of each text.
        first = np.concatenate([[True], text[:-1] == 0])
        self.sampled = (suffixes % SAMPLE_EVERY == 0) | first[suffixes]
        self.position = np.where(self.sampled, suffixes, -1)
        self.last, self.levels = last, []
        for bit in reversed(range(symbols.bit_length())):
            ones = (last >> bit) & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), n - int(ones.sum())))
            last = np.concatenate([last[ones == 0], last[ones == 1]])

    def occurrences_before(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol is among the first ``row`` symbols of the transformed text."""
        start = np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            up = (symbol >> bit) & 1 == 1
            row = np.where(up, zeros + ones[row], row - ones[row])
            start = np.where(up, zeros + ones[start], start - ones[start])
        return row - start

    def search(self, symbols: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Phrase number and text position of every occurrence of the runs of ``size`` symbols from ``starts``."""
        low = np.zeros(len(starts), dtype=np.int64)
        high = np.full(len(starts), len(self.last), dtype=np.int64)
        live = np.arange(len(starts))
        for place in reversed(range(size)):
            symbol = symbols[starts[live] + place].astype(np.int64)
            low = self.below[symbol] + self.occurrences_before(symbol, low)
            high = self.below[symbol] + self.occurrences_before(symbol, high)
            kept = low < high
            live, low, high = live[kept], low[kept], high[kept]
        counts = high - low
        which = np.repeat(live, counts)
        row = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(int(counts.sum()))
        steps = np.zeros(len(row), dtype=np.int64)
        while len(todo := np.flatnonzero(~self.sampled[row])):
            symbol = self.last[row[todo]]
            row[todo] = self.below[symbol] + self.occurrences_before(symbol, row[todo])
            steps[todo] += 1
        return which, self.position[row] + steps


def _shard(texts: pa.Array, phrases: Phrases) -> tuple[np.ndarray, dict[int, list], dict[int, set]]:
    """Words in each text, its (first byte, end byte, words) spans, and the items found in it."""
    counts = np.zeros(len(texts), dtype=np.int64)
    runs, at = [], []
    for block in blocks(texts):
        w = words(block, ITEM_WORDS)
        counts[block.first : block.first + len(w.rows) - 1] = np.diff(w.rows)
        if not len(phrases.vocabulary) or not len(w.hashes):
            continue
        code = np.minimum(np.searchsorted(phrases.vocabulary, w.hashes), len(phrases.vocabulary) - 1)
        known = phrases.vocabulary[code] == w.hashes
        row = np.repeat(np.arange(len(w.rows) - 1), np.diff(w.rows))
        cut = np.flatnonzero(np.concatenate([[True], (known[1:] != known[:-1]) | (row[1:] != row[:-1])]))
        long = np.repeat(np.diff(np.append(cut, len(known))) >= phrases.by_length[0][0], np.diff(np.append(cut, len(known))))
        kept = np.flatnonzero(known & long)
        if len(kept):
            # A separator goes before every run.
            fresh = np.concatenate([[True], (np.diff(kept) > 1) | (np.diff(row[kept]) > 0)])
            place = np.arange(len(kept)) + np.cumsum(fresh)
            run = np.zeros(place[-1] + 1, dtype=np.int64)
            run[place] = code[kept] + 1
            where = np.full((3, len(run)), -1, dtype=np.int64)
            where[:, place] = row[kept] + block.first, w.starts[kept], w.ends[kept]
            where[1:, place] -= block.offsets[row[kept]]
            runs.append(run)
            at.append(where)
    spans: dict[int, list] = {}
    items: dict[int, set] = {}
    if not runs:
        return counts, spans, items
    text, (row, start, end) = np.concatenate([*runs, [0]]), np.concatenate([*at, np.full((3, 1), -1)], axis=1)
    index, change = FMIndex(text, len(phrases.vocabulary)), np.zeros(len(text) + 1, dtype=np.int64)
    for size, starts, bounds, owners in phrases.by_length:
        for part in range(0, len(starts), PHRASES_AT_ONCE):
            which, position = index.search(phrases.words, starts[part : part + PHRASES_AT_ONCE], size)
            np.add.at(change, position, 1)
            np.add.at(change, position + size, -1)
            for doc, phrase in set(zip(row[position].tolist(), (which + part).tolist())):
                items.setdefault(doc, set()).update(owners[bounds[phrase] : bounds[phrase + 1]].tolist())
    covered = np.concatenate([[False], np.cumsum(change)[:-1] > 0, [False]])
    first, after = np.flatnonzero(covered[1:] & ~covered[:-1]), np.flatnonzero(~covered[1:] & covered[:-1])
    for a, b in zip(first.tolist(), after.tolist()):
        spans.setdefault(int(row[a]), []).append((int(start[a]), int(end[b - 1]), b - a))
    return counts, spans, {doc: {phrases.ids[i] for i in own} - {None} for doc, own in items.items()}


def benchmark_blocks(benchmark: DataFrame) -> Iterator[pa.Table]:
    """The benchmark in blocks of about ``BENCHMARK_BLOCK_BYTES``; the driver holds one at a time."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // BENCHMARK_BLOCK_BYTES + 1
    for part in range(parts):
        chosen = items if parts == 1 else items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part)
        yield chosen.toArrow()


def merged_spans(text: pa.Scalar, spans: list[dict]) -> tuple[int, list[dict]]:
    """How many words of a text lie in the spans, and the spans of these words, each run of them once."""
    if not spans:
        return 0, []
    (block,) = blocks(pa.array([text.as_py()], pa.string()))
    w = words(block, ITEM_WORDS)
    change = np.zeros(len(w.starts) + 1, dtype=np.int64)
    np.add.at(change, np.searchsorted(w.starts, [x["start"] for x in spans]), 1)
    np.add.at(change, np.searchsorted(w.starts, [x["end"] for x in spans]), -1)
    inside = np.concatenate([[False], np.cumsum(change)[:-1] > 0, [False]])
    bounds = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)
    return int(inside.sum()), [{"start": int(w.starts[a]), "end": int(w.ends[b - 1])} for a, b in bounds]


def find_leaks(docs: DataFrame, benchmark: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Each row of ``docs`` (columns ``row``, ``text``) with the benchmark passages found in its text.

    Adds ``n_words``, ``n_hit`` (words inside a passage), ``spans`` (byte ranges
    of merged passages) and ``items`` (ids found). A passage is ``length``
    consecutive words of an item, or a whole shorter item. Null and empty texts
    have no words; items without an id mark words but are not listed.
    """
    schema = T.StructType([
        *docs.select("row", "text").schema,
        T.StructField("n_words", T.LongType()),
        T.StructField("n_hit", T.LongType()),
        T.StructField("spans", SPANS),
        T.StructField("items", T.ArrayType(T.StringType())),
    ])
    found = docs.select(
        "row", "text", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
        F.array().cast(SPANS).alias("spans"), F.array().cast("array<string>").alias("items"))
    passes = 0
    for part in benchmark_blocks(benchmark):
        found = materialize(found, "benchmark-pass") if passes else found
        passes += 1
        phrases = docs.sparkSession.sparkContext.broadcast(tuple(phrases_of(part, length)))

        def scan(batches: Iterator[pa.RecordBatch], phrases=phrases) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts, spans, items = _shard(batch.column(1), Phrases(*phrases.value))
                hit = batch.column(3).to_numpy(zero_copy_only=False).copy()
                for row, own in spans.items():
                    hit[row] += sum(n for *_, n in own)
                old_spans, old_items = batch.column(4), batch.column(5)
                new_spans = [
                    old_spans[i].as_py() + [{"start": a, "end": b} for a, b, _ in spans.get(i, ())]
                    for i in range(len(counts))
                ]
                new_items = [sorted({*old_items[i].as_py(), *items.get(i, ())}) for i in range(len(counts))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(counts), pa.array(hit),
                     pa.array(new_spans, batch.schema.field(4).type), pa.array(new_items, pa.list_(pa.string()))],
                    names=schema.names)

        found = found.mapInArrow(scan, schema)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = [merged_spans(*x) for x in zip(batch.column(1), batch.column(4).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([n for n, _ in merged], pa.int64()),
                 pa.array([spans for _, spans in merged], batch.schema.field(4).type), batch.column(5)], names=schema.names)

    # Passages from different blocks may overlap.
    return found.mapInArrow(settle, schema) if passes > 1 else found


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the given byte ranges, which may overlap."""
    raw = text.cast("binary")
    between = lambda a, b: F.substr(raw, (a + 1).cast("int"), F.greatest(b - a, F.lit(0)).cast("int"))
    cut = F.aggregate(
        F.array_sort(spans), F.struct(F.lit(b"").alias("kept"), F.lit(0).cast("long").alias("at")),
        lambda done, x: F.struct(F.concat(done["kept"], between(done["at"], x["start"])).alias("kept"), F.greatest(done["at"], x["end"]).alias("at")),
        lambda done: F.concat(done["kept"], between(done["at"], F.octet_length(text).cast("long"))))
    return F.when(F.size(spans) == 0, text).otherwise(cut.cast("string"))
