"""Group near-duplicate texts by the Jaccard similarity of their word shingles.

1. Texts with equal shingle sets are one node. Min-hash bands deal the nodes into
   buckets; two sets with a similarity of 0.8 miss each other in all 32 bands with
   a probability of 1e-10, less than the collisions of 64-bit hashes.
2. In each bucket all sets are compared with its first set. That joins large
   groups of near copies with one comparison for each member.
3. Only sets that still lie in different components are compared further. They
   are arranged in signature trees: a node has the OR of the token bitmaps and the
   size range of what lies below it. Pairs of nodes are traversed together, and
   dropped when their largest possible overlap is too small for any pair in them.

Every link counts only after an exact comparison of the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.components import connected_components, merged_components
from keyflow.llm.hashing import SPACED_FOLDED, blocks, mix, prefix_sums, span_hashes, words
from keyflow.session import materialize

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
BANDS, BAND_ROWS = 32, 3
SIGNATURE_BITS = 4096
#: Sets in a block of a bucket; pairs of blocks are the units of work.
BLOCK_SETS = 256
#: Children of a tree node.
FANOUT = 16


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of every text; a shorter text is one shingle, a text without words none."""
    for block in blocks(texts):
        w = words(block, SPACED_FOLDED)
        sums = prefix_sums(w.hashes)
        for low, high in zip(w.rows[:-1].tolist(), w.rows[1:].tolist()):
            first = np.arange(low, max(high - length + 1, low + (high > low)))
            yield np.unique(span_hashes(sums, first, np.minimum(first + length, high)))


def _bands(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    lowest = np.full(len(factors), np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(shingles), 1024):
        lowest = np.minimum(lowest, (factors[:, None] * shingles[None, i : i + 1024]).min(axis=1))
    bands = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in lowest.reshape(BAND_ROWS, BANDS):
        bands = mix(bands * np.uint64(31) + row)
    return bands


def _signature(shingles: np.ndarray) -> bytes:
    bits = np.zeros(SIGNATURE_BITS, dtype=np.uint8)
    bits[(shingles % np.uint64(SIGNATURE_BITS)).astype(np.int64)] = 1
    return np.packbits(bits).tobytes()


def similar(shared: np.ndarray | int, sizes: np.ndarray | int, percent: int) -> np.ndarray | bool:
    """Whether sets with ``sizes`` elements in sum and ``shared`` common ones are similar."""
    return 100 * shared >= percent * (sizes - shared)


class _Tree:
    """A signature tree over some sets, similar sizes side by side."""

    def __init__(self, sets: list[dict]):
        sets = sorted(sets, key=lambda x: x["n"])
        self.sets = np.array([x["set"] for x in sets])
        self.component = np.array([x["component"] for x in sets])
        self.bands = np.array([x["bands"] for x in sets])
        n, bits = np.array([x["n"] for x in sets]), np.array([np.frombuffer(x["signature"], dtype=np.uint64) for x in sets])
        # Elements that share a bit with another: so many more than bits may overlap.
        hidden = n - np.bitwise_count(bits).sum(axis=1)
        self.levels = [(bits, n, n, hidden)]
        while len(self.levels[-1][0]) > 1:
            bits, least, most, hidden = self.levels[-1]
            at = np.arange(0, len(bits), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(least, at),
                                np.maximum.reduceat(most, at), np.maximum.reduceat(hidden, at)))


def traverse(left: _Tree, right: _Tree, percent: int, bucket: int) -> np.ndarray:
    """Pairs of sets (positions in both trees) that may be similar and meet in this bucket first."""
    depth = max(len(left.levels), len(right.levels))
    pairs = np.zeros((1, 2), dtype=np.int64)
    for level in reversed(range(depth)):
        tiers = [tree.levels[min(level, len(tree.levels) - 1)] for tree in (left, right)]
        if level < depth - 1:
            for side, tree in enumerate((left, right)):
                if level < len(tree.levels) - 1:
                    wide = np.repeat(pairs, FANOUT, axis=0)
                    wide[:, side] = wide[:, side] * FANOUT + np.tile(np.arange(FANOUT), len(pairs))
                    pairs = wide[wide[:, side] < len(tiers[side][0])]
        (bits_a, least_a, most_a, hidden_a), (bits_b, least_b, most_b, hidden_b) = tiers
        a, b = pairs.T
        # The sizes decide first: the smaller set bounds the overlap.
        fits = similar(np.minimum(most_a[a], most_b[b]), np.maximum(least_a[a], least_b[b]) + np.minimum(most_a[a], most_b[b]), percent)
        pairs = pairs[fits]
        kept = []
        for part in np.array_split(pairs, len(pairs) // 4096 + 1):
            a, b = part.T
            overlap = np.bitwise_count(bits_a[a] & bits_b[b]).sum(axis=1) + np.minimum(hidden_a[a], hidden_b[b])
            kept.append(part[similar(overlap, least_a[a] + least_b[b], percent)])
        pairs = np.concatenate(kept)
    pairs = pairs[left.component[pairs[:, 0]] != right.component[pairs[:, 1]]]
    # Sets that share several buckets are a pair in the first one only.
    alike = left.bands[pairs[:, 0]] == right.bands[pairs[:, 1]]
    return pairs[left.bands[pairs[:, 0], alike.argmax(axis=1)] == bucket]


def _verified(pairs: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of sets that are similar, by whole texts."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = [
                bool(similar(len(np.intersect1d(x, y, assume_unique=True)), len(x) + len(y), percent))
                for x, y in zip(shingle_sets(batch.column(2), length), shingle_sets(batch.column(3), length))
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))

    of_a = texts.select(F.col("set").alias("a"), F.col("text").alias("text_a"))
    of_b = texts.select(F.col("set").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(of_a, "a").join(of_b, "b").select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def _remaining_pairs(members: DataFrame, components: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets from different components that share a bucket and may be similar.

    What later steps read more than once is written first. As one query, these joins
    would be planned and broadcast many times over, all in the driver at once.
    """
    placed = members.join(components, F.col("set") == F.col("node"), "left").select(
        "bucket", "set", F.coalesce("component", "set").alias("component"))
    split = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("bucket")
    open_ = materialize(placed.join(split, "bucket"), "open-buckets")
    # A component that fills blocks gets blocks of its own, which need no comparison with each other.
    sizes = open_.groupBy("bucket", "component").agg(F.count("*").alias("of_component"))
    large = F.col("of_component") >= BLOCK_SETS
    rest = sizes.groupBy("bucket").agg(F.sum(F.when(~large, F.col("of_component"))).alias("of_rest"))
    spread = lambda key, n: F.pmod(F.xxhash64(key), F.floor(n / BLOCK_SETS) + 1)
    dealt = materialize(open_.join(sizes, ["bucket", "component"]).join(rest, "bucket").select(
        "bucket", "set", "component", F.when(large, F.col("component")).alias("own"),
        F.when(large, spread("set", F.col("of_component"))).otherwise(spread("component", F.coalesce("of_rest", F.lit(0)))).alias("block")), "blocks")
    trees = dealt.join(texts.select("set", "n", "signature", "bands"), "set").groupBy("bucket", "own", "block").agg(
        F.collect_list(F.struct("set", "component", "n", "signature", "bands")).alias("sets"))
    name = F.struct(F.coalesce("own", F.lit(0)), F.col("own").isNull(), "block")
    trees = trees.select("bucket", "own", name.alias("name"), "sets")
    left = trees.select("bucket", F.col("own").alias("own_a"), F.col("name").alias("name_a"), F.col("sets").alias("sets_a"))
    right = trees.select("bucket", F.col("own").alias("own_b"), F.col("name").alias("name_b"), F.col("sets").alias("sets_b"))
    met = left.join(right, "bucket").where("name_a <= name_b and (own_a is null or own_b is null or own_a != own_b)")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                a, b = (_Tree(batch.column(i)[row].as_py()) for i in (0, 1))
                found = traverse(a, b, percent, batch.column(2)[row].as_py())
                x, y = a.sets[found[:, 0]], b.sets[found[:, 1]]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], names=["a", "b"])

    return met.select("sets_a", "sets_b", "bucket").mapInArrow(meet, "a long, b long")


def near_duplicates(docs: DataFrame, length: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Each row of ``docs`` (``row``, ``doc_id``, ``text``) with ``n_shingles``, ``component_id`` and ``component``.

    ``component_id`` is the smallest id that a document reaches over links between
    texts with a similarity of at least ``percent``. A text without words links
    with nothing and keeps its own id. Ids may repeat; null ids sort last.
    ``component`` tells groups apart whose ids are null or equal; it is null for
    a text without words.
    """
    keyed = docs.select("row", "text", "doc_id", F.xxhash64("text").alias("key"))
    factors = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    schema = f"row {docs.schema['row'].dataType.simpleString()}, doc_id long, key long, n long, set long, bands array<long>"

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, bands = [], [], []
            for found in shingle_sets(batch.column(3), length):
                sizes.append(len(found))
                name = mix(np.array([np.bitwise_xor.reduce(mix(found)) + np.uint64(len(found))], dtype=np.uint64)) if len(found) else None
                names.append(None if name is None else int(name.view(np.int64)[0]))
                bands.append(_bands(found, factors).view(np.int64) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                names=["row", "doc_id", "key", "n", "set", "bands"])

    described = materialize(keyed.select("row", "doc_id", "key", "text").mapInArrow(describe, schema), "shingle-sets")
    sets = described.where("set is not null").groupBy("set").agg(F.min(F.struct("doc_id", "key", "bands")).alias("of"))
    members = materialize(sets.select("set", "of.doc_id", "of.key", F.explode("of.bands").alias("bucket")), "buckets")
    shared = members.groupBy("bucket").agg(F.min("set").alias("first"), F.max("set").alias("last")).where("first != last")
    members = materialize(members.join(shared.select("bucket", "first"), "bucket"), "shared-buckets")
    needed = members.groupBy("set").agg(F.first("doc_id").alias("of_doc"), F.first("key").alias("of_key"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(batch.column(1), length))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([len(x) for x in found], pa.int64()), pa.array([_signature(x) for x in found], pa.binary()),
                 pa.array([_bands(x, factors).view(np.int64) for x in found], pa.list_(pa.int64()))],
                names=["set", "text", "n", "signature", "bands"])

    same_text = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("key") == F.col("of_key"))
    texts = materialize(
        keyed.join(needed, same_text).dropDuplicates(["set"]).select("set", "text")
        .mapInArrow(sign, "set long, text string, n long, signature binary, bands array<long>"), "candidate-texts")
    stars = members.where("set != first").select(F.col("first").alias("a"), F.col("set").alias("b")).distinct()
    components = connected_components(materialize(_verified(stars, texts, length, percent), "links"))
    further = _remaining_pairs(members, components, texts, percent).join(stars, ["a", "b"], "left_anti")
    components = merged_components(components, materialize(_verified(further, texts, length, percent), "links"))

    groups = described.where("set is not null").join(components, F.col("set") == F.col("node"), "left").select(
        F.col("set").alias("of_set"), F.coalesce("component", "set").alias("component"), "doc_id")
    lowest = materialize(groups.groupBy("of_set", "component").agg(F.min("doc_id").alias("doc_id")), "groups")
    least = lowest.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = lowest.select("of_set", "component").join(least, "component").select("of_set", "component_id", "component")
    return described.join(named, F.col("set") == F.col("of_set"), "left").select(
        "row", F.col("n").alias("n_shingles"), F.when(F.col("set").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        "component")
