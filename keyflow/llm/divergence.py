"""Measure how far the vocabularies of sources lie apart, language by language.

Texts are counted once. The vocabulary of a language is then put in an order that
brings terms with equal counts together, and every source becomes a column of runs:
a share and the number of neighbouring terms that have it. To compare two sources, the
ends of their runs are merged, and the distance of each stretch is taken once and
multiplied by its length.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm import hashing
from keyflow.session import materialize

# Shipped by value: executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Terms are runs of letters A-Z and characters beyond ASCII; only A-Z are lower-cased.
TERMS = hashing.alphabet(bytes([*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), fold_case=True)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: A term counts in a language if at least so many of its documents have it.
LEAST_DOCUMENTS = 10
TOP_TERMS = 10
#: Shares are whole numbers of this unit, so that sums are exact in any order.
UNIT = 1_000_000_000
#: Counts (source and term) that one task compares at once.
BLOCK_COUNTS = 250_000

_COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The lower-cased words between byte positions, as one Arrow column."""
    offsets = np.zeros(len(starts) + 1, dtype=np.int64)
    np.cumsum(ends - starts, out=offsets[1:])
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    text = _LOWER[data[places]]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(text)).cast(pa.string())


def _terms_of(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Distinct terms of some texts, with their occurrences and the number of texts that have them."""
    for block in hashing.blocks(texts, 8 << 20):
        words = hashing.words(block, TERMS)
        if not len(words.hashes):
            continue
        row = np.repeat(np.arange(len(words.rows) - 1), np.diff(words.rows))
        # A stable sort leaves the texts of a term in order.
        order = np.argsort(words.hashes, kind="stable")
        hashes, row = words.hashes[order], row[order]
        new_term = np.concatenate(([True], hashes[1:] != hashes[:-1]))
        new_text = new_term | np.concatenate(([True], row[1:] != row[:-1]))
        first = np.flatnonzero(new_term)
        yield (_strings(block.data, words.starts[order[first]], words.ends[order[first]]),
               np.diff(np.append(first, len(hashes))), np.add.reduceat(new_text.astype(np.int64), first))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Term counts of each group in a batch of (lang, source, text); an empty term marks the group itself."""
    for batch in batches:
        if not len(batch):
            continue
        group = pc.rank(pc.binary_join_element_wise(
            pc.cast(pc.binary_length(batch["lang"]), pa.string()), batch["lang"], batch["source"], " "), tiebreaker="min").to_numpy()
        order = np.argsort(group, kind="stable")
        bounds = np.flatnonzero(np.diff(group[order], prepend=-1, append=-1))
        batch = batch.take(pa.array(order))
        for start, end in zip(bounds[:-1], bounds[1:]):
            lang, source = batch["lang"][start], batch["source"][start]
            marker = (pa.array([""]), np.zeros(1, np.int64), np.zeros(1, np.int64))
            for terms, n, docs in (marker, *_terms_of(batch["text"].slice(start, end - start))):
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)), terms, pa.array(n), pa.array(docs)], schema=_COUNTS)


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` of every term that its language keeps, by source.

    One row per ``lang``, ``source`` and ``term``; a row with an empty term stands for
    every group, also one without terms. Null language, source or text is empty.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    # Tasks have added up their batches; one exchange by language and term serves both sums.
    by_source = (
        texts.mapInArrow(_count, "lang string, source string, term string, n long, docs long")
        .repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    )
    held = by_source.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("counts"))
    return held.where((F.col("docs") >= LEAST_DOCUMENTS) | (F.col("term") == "")).select("lang", "term", "counts")


def share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in units, rounded down, and one more; exact for any count."""
    wide = lambda c: c.cast("decimal(19,0)")
    return F.call_function("div", wide(n + 2) * F.lit(UNIT).cast("decimal(10,0)"), wide(total + 2 * terms)) + 1


def _runs(rows: np.ndarray, shares: np.ndarray, ends: np.ndarray, absent: int) -> tuple[np.ndarray, np.ndarray]:
    """A source's column: the ends of its runs, in terms, and the share of each."""
    column = np.full(len(ends), absent, dtype=np.int64)
    column[rows] = shares
    last = np.flatnonzero(np.append(column[1:] != column[:-1], True)) if len(ends) else np.zeros(0, np.int64)
    return ends[last], column[last]


def distance(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> int:
    """Sum of the squared difference over the sum of two sources' shares, from their runs."""
    ends = np.union1d(a[0], b[0])
    p, q = a[1][np.searchsorted(a[0], ends)], b[1][np.searchsorted(b[0], ends)]
    return int((((p - q) ** 2 // (p + q)) * np.diff(ends, prepend=0)).sum())


def _compare(vocabulary: pa.Table, sources: pa.Table) -> pa.Table:
    """Distances of all pairs of sources over one block of a language's vocabulary."""
    names = sources["source"].to_pylist()
    vocabulary = vocabulary.take(pc.sort_indices(vocabulary, [("place", "ascending")])) if len(vocabulary) else vocabulary
    ends = np.cumsum(vocabulary["terms"].to_numpy()) if len(vocabulary) else np.zeros(0, np.int64)
    counts = vocabulary["shares"].combine_chunks()
    rows, flat = pc.list_parent_indices(counts).to_numpy(), counts.flatten()
    source, value = pc.index_in(flat.field("source"), sources["source"].combine_chunks()).to_numpy(), flat.field("share").to_numpy()
    order = np.argsort(source, kind="stable")
    cuts = np.searchsorted(source[order], np.arange(len(names) + 1))
    absent = sources["absent"].to_numpy()
    columns = [_runs(rows[order[i:j]], value[order[i:j]], ends, absent[s]) for s, (i, j) in enumerate(zip(cuts[:-1], cuts[1:]))]
    pairs = [(a, b, distance(columns[a], columns[b])) for a in range(len(names)) for b in range(a)]
    both = [(names[a], names[b], d) for a, b, d in pairs] + [(names[b], names[a], d) for a, b, d in pairs]
    one, other, apart = zip(*both) if both else ((), (), ())
    return pa.table({"lang": pa.array([sources["lang"][0].as_py()] * len(both), pa.string()), "source": pa.array(one, pa.string()),
                     "item": pa.array(other, pa.string()), "value": pa.array(apart, pa.int64())})


def audit(docs: DataFrame) -> DataFrame:
    """How far each source (``lang``, ``source``) is from the others of its language, and by which terms.

    ``docs`` has ``lang``, ``source`` and ``text``. Part ``pair`` ranks all other sources
    by distance; part ``term`` names the terms that a source uses more than its language
    does, at most ``TOP_TERMS``. Returns ``lang``, ``source``, ``part``, ``item``,
    ``value`` and ``rank``. A language without kept terms has distances of 0; no
    documents give no rows.
    """
    held = materialize(count_terms(docs), "term-counts")
    marked = held.where("term = ''").select("lang", F.explode("counts.source").alias("source"))
    kept = held.where("term <> ''")
    long = kept.select("lang", "term", F.inline("counts"), F.expr("aggregate(counts, 0L, (a, c) -> a + c.n)").alias("all_n"))
    size = kept.groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum(F.expr("aggregate(counts, 0L, (a, c) -> a + c.n)")).alias("lang_total"),
        F.sum(F.size("counts")).alias("held"))
    totals = long.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    sources = materialize(
        marked.join(totals, ["lang", "source"], "left").join(size, "lang", "left").select(
            "lang", "source", zero("total"), zero("terms"), zero("lang_total"), zero("held")), "source-totals")

    shares = long.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        share(F.col("all_n"), F.col("lang_total"), F.col("terms")).alias("q"))
    p, q = F.col("p"), F.col("q")
    terms = shares.where(p > q).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))

    # Terms with equal counts in all sources become one stretch of the vocabulary.
    blocks = F.floor(F.col("held") / BLOCK_COUNTS).cast("int") + 1
    stretches = shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("source", F.col("p").alias("share")))).alias("shares"))
    stretches = stretches.groupBy("lang", "shares").agg(F.count("*").alias("terms"))
    placed = stretches.join(F.broadcast(sources.groupBy("lang").agg(F.max(blocks).alias("blocks"))), "lang").select(
        "lang", F.pmod(F.xxhash64("shares"), "blocks").cast("int").alias("block"), "shares", "terms",
        F.to_json("shares").alias("place"))
    everywhere = sources.select(
        "lang", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), "source",
        F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(1).alias("absent"))
    parts = placed.groupBy("lang", "block").cogroup(everywhere.groupBy("lang", "block")).applyInArrow(
        _compare, "lang string, source string, item string, value long")
    pairs = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(
        terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS))
