"""Find every window of a corpus that also starts at an earlier place.

Texts are sequences of symbols (words or bytes). Sliding a window over a text and
watching the lowest hash of the short seeds inside it cuts the window starts into
phrases: a phrase is a run of windows that share one seed occurrence. The cuts
depend on content alone, so equal passages have equal phrases wherever they lie,
and there is one phrase for every few dozen windows.

1. Phrases are grouped by seed. One that occurred earlier as a whole is repeated,
   window by window. One whose seed occurs elsewhere in other phrases only may be
   repeated in part. All others, most of a corpus, are new and need nothing more.
2. Only the phrases that may be repeated in part are compared window by window.

The results are those of comparing all windows, up to collisions of 64-bit hashes.
Rows that a task can settle among its own texts take no part in the grouping, so
a passage that a third of all texts share reaches a group a few times per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from keyflow.llm.hashing import Block, blocks, mix, prefix_sums, span_hashes, window_hashes

#: Runs of window starts, packed into five numbers because there is one for every few dozen windows:
#: the seed, the hash of the run's symbols, the text's id and key, and the first start beside the
#: length (negative if the run is settled).
RUNS = "a long, u long, doc long, key long, place long"
LENGTH_BITS = 16
#: Stretches of symbols whose windows are to be compared one by one.
STRETCHES = "a long, doc long, key long, start long, length long, symbols binary"


class Repeats(NamedTuple):
    """What counts as a repeated window."""

    window: int
    seed: int
    #: Symbols of a block and where each row begins among them.
    symbols: Callable[[Block], tuple[np.ndarray, np.ndarray]]
    #: The same symbols as bytes, each of the same width.
    raw: Callable[[Block, np.ndarray], np.ndarray]
    #: Whether an earlier start in the same text counts, too.
    within_text: bool


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def phrases(symbols: np.ndarray, rows: np.ndarray, window: int, seed: int) -> tuple[np.ndarray, ...]:
    """First and last window start of every phrase, its seed, and the hash of all its symbols."""
    n = len(symbols) - window + 1
    change = np.zeros(max(n, 0) + 2, dtype=np.int64)
    long = np.diff(rows) >= window
    change[rows[:-1][long]] += 1
    change[rows[1:][long] - window + 1] -= 1
    inside = np.cumsum(change)[: max(n, 0) + 1] > 0
    if not inside.any():
        return (np.zeros(0, dtype=np.int64),) * 2 + (np.zeros(0, dtype=np.uint64),) * 2
    seeds = window_hashes(symbols, seed)
    lowest = sliding_min(seeds, window - seed + 1)
    # A phrase ends where the lowest seed changes, leaves the window, or the text ends.
    ends = inside[:-1] & (np.append(lowest[1:] != lowest[:-1], True) | (seeds[:n] == lowest) | ~inside[1:])
    last = np.flatnonzero(ends)
    first = np.flatnonzero(inside[:-1] & np.concatenate([[True], ends[:-1] | ~inside[: n - 1]]))
    return first, last, lowest[first], span_hashes(prefix_sums(symbols), first, last + window)


def pack(runs: list[np.ndarray], within_text: bool) -> pa.RecordBatch:
    """The runs of one batch, those marked as settled that have an earlier copy in the batch itself."""
    a, u, doc, key, start, length = runs
    order = np.lexsort((start, key, doc, u, a))
    a, u, doc, key, start, length = (x[order] for x in runs)
    fresh = np.concatenate([[True], (a[1:] != a[:-1]) | (u[1:] != u[:-1])])
    first = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
    settled = doc[first] < doc
    if within_text:
        settled |= (key[first] != key) | (start[first] < start)
    # Settled runs get a group of their own.
    a = np.where(settled, mix(doc.astype(np.uint64) * np.uint64(31) + start.astype(np.uint64)), a)
    place = start << LENGTH_BITS | length
    columns = a.view(np.int64), u.view(np.int64), doc, key, np.where(settled, -place, place)
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["a", "u", "doc", "key", "place"])


def _earlier(runs: DataFrame, rule: Repeats) -> DataFrame:
    """Runs with an earlier copy (``settled``), and runs whose seed also occurs in other runs."""
    place = F.abs("place")
    runs = runs.repartition("a").select(
        "a", "u", "doc", "key",
        F.shiftright(place, LENGTH_BITS).alias("start"), place.bitwiseAND((1 << LENGTH_BITS) - 1).alias("length"),
        (F.col("place") < 0).alias("settled"))
    order = F.struct("doc", "key", "start") if rule.within_text else F.struct("doc")
    copies, others = W.partitionBy("a", "u"), W.partitionBy("a")
    return (
        runs.withColumn("first", F.min(order).over(copies))
        .withColumn("mixed", F.min("u").over(others) != F.max("u").over(others))
        .withColumn("settled", F.col("settled") | (F.col("first") < order))
        .where("settled or mixed")
    )


def _repeated_in_part(stretches: DataFrame, rule: Repeats) -> DataFrame:
    """The single windows of some stretches that occur in an earlier one with the same seed."""
    width = F.length("symbols") / (F.col("length") + rule.window - 1)
    window = F.substr("symbols", (F.col("i") * width + 1).cast("int"), (width * rule.window).cast("int"))
    windows = stretches.repartition("a").withColumn("i", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1))).select(
        "a", F.xxhash64(window).alias("u"), "doc", "key", (F.col("start") + F.col("i")).alias("start"))
    order = F.struct("doc", "key", "start") if rule.within_text else F.struct("doc")
    return windows.withColumn("first", F.min(order).over(W.partitionBy("a", "u"))).where(F.col("first") < order).select(
        "doc", "key", "start", F.lit(1).cast("long").alias("length"), F.lit(True).alias("settled"))


def _by_text(runs: DataFrame) -> DataFrame:
    """The runs of each text in one row; a text bounds their number."""
    return runs.groupBy(F.col("doc").alias("of_doc"), F.col("key").alias("of_key")).agg(
        F.collect_list(F.struct("start", "length", "settled", "a") if "a" in runs.columns else F.struct("start", "length", "settled")).alias("runs"))


def repeated_windows(docs: DataFrame, rule: Repeats) -> DataFrame:
    """Each row of ``docs`` (``row``, ``doc_id``, ``text``) with its repeated windows.

    Adds ``repeated``: runs of window starts (``start``, ``length``), in no order,
    null or empty if there are none. A null doc_id sorts last; rows that are equal
    in id and text are one text; texts that share an id sort by hash.
    """
    keyed = docs.select(
        "row", "text", F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc"), F.xxhash64("text").alias("key"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, key = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            found = []
            for block in blocks(batch.column(2)):
                symbols, rows = rule.symbols(block)
                first, last, seed, content = phrases(symbols, rows, rule.window, rule.seed)
                row = np.searchsorted(rows, first, side="right") - 1
                at = row + block.first
                found.append((seed, content, doc[at], key[at], first - rows[row], last - first + 1))
            if found:
                yield pack([np.concatenate(x) for x in zip(*found)], rule.within_text)

    def stretch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column(4)
            bounds = runs.offsets.to_numpy() - runs.offsets[0].as_py()
            starts, lengths, settled, seeds = (x.to_numpy(zero_copy_only=False) for x in runs.flatten().flatten())
            owner = np.repeat(np.arange(len(batch)), np.diff(bounds))
            for block in blocks(batch.column(1)):
                symbols, rows = rule.symbols(block)
                data = rule.raw(block, symbols)
                width = len(data) // max(len(symbols), 1)
                low, high = bounds[block.first], bounds[block.first + len(block.offsets) - 1]
                todo = np.arange(low, high)[~settled[low:high]]
                first = starts[todo] + rows[owner[todo] - block.first]
                cuts = zip((first * width).tolist(), ((first + lengths[todo] + rule.window - 1) * width).tolist())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seeds[todo]), batch.column(2).take(pa.array(owner[todo])), batch.column(3).take(pa.array(owner[todo])),
                     pa.array(starts[todo]), pa.array(lengths[todo]), pa.array([data[x:y].tobytes() for x, y in cuts], pa.binary())],
                    names=["a", "doc", "key", "start", "length", "symbols"])

    whole = _by_text(_earlier(keyed.select("doc", "key", "text").mapInArrow(parse, RUNS), rule))
    same_text = (F.col("doc") == F.col("of_doc")) & (F.col("key") == F.col("of_key"))
    # Both joins read the same columns of texts and runs, so Spark shuffles them once.
    doubtful = keyed.join(whole, same_text).select("row", "text", "doc", "key", "runs")
    parts = _by_text(_repeated_in_part(doubtful.mapInArrow(stretch, STRETCHES), rule)).select(
        F.col("of_doc").alias("part_doc"), F.col("of_key").alias("part_key"), F.col("runs").alias("parts"))
    bare = lambda runs: F.transform(F.filter(F.coalesce(runs, F.array()), lambda x: x["settled"]), lambda x: F.struct(x["start"].alias("start"), x["length"].alias("length")))
    return (
        keyed.join(whole, same_text, "left").join(parts, (F.col("doc") == F.col("part_doc")) & (F.col("key") == F.col("part_key")), "left")
        .select("row", "text", F.concat(bare(F.col("runs")), bare(F.col("parts"))).alias("repeated"))
    )


def covered(repeated: pa.Array, row: int, size: int, window: int) -> np.ndarray:
    """Bounds (first, after) of the maximal runs of symbols that the repeated windows of a text cover."""
    change = np.zeros(size + 1, dtype=np.int64)
    runs = repeated[row].values if repeated[row].is_valid else None
    if runs is None or size == 0:
        return np.zeros((0, 2), dtype=np.int64)
    start, length = runs.field(0).to_numpy(), runs.field(1).to_numpy()
    np.add.at(change, start, 1)
    np.add.at(change, start + length - 1 + window, -1)
    inside = np.concatenate([[False], np.cumsum(change)[:-1] > 0, [False]])
    return np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)
