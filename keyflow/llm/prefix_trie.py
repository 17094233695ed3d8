"""Find the beginnings that conversations share, as a trie of turns.

Distinct turns get numbers from a dictionary, and conversations become sequences of
them. Equal sequences are combined, the others sorted and cut into ranges. A task holds
one range as a ternary search tree: each node has the nodes of smaller and greater turns
beside it and that of the next turn below it. Inserting medians first keeps it shallow.
One pass over the nodes, last ones first, adds up what lies below each. Only beginnings
that cross from one range into the next are left to merge.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.operators.joins import replicated
from keyflow.session import materialize, shuffle_partitions

# Shipped by value: executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Turns of distinct conversations that one task holds as a tree.
RANGE_TURNS = 1_000_000

_PARTS = ("key binary, parent_key binary, conversation long, parent long, depth long, n_convs long, n_children long, "
          "n_leaves long, saved long, ending string")


class PrefixTrie(NamedTuple):
    """Nodes of a trie, and the conversations (``conversation``) that end at a node (``ending``)."""

    nodes: DataFrame
    ends: DataFrame


class _Tree:
    """A ternary search tree of turn sequences; node 0 is the empty beginning."""

    def __init__(self) -> None:
        self.turn, self.low, self.high, self.below, self.parent = [-1], [0], [0], [0], [-1]

    def child(self, node: int, turn: int, add: bool = False) -> int:
        """The node of ``turn`` after ``node``; 0 if there is none and it isn't to be added."""
        side, last, at = self.below, node, self.below[node]
        while at and self.turn[at] != turn:
            side, last = (self.low, at) if turn < self.turn[at] else (self.high, at)
            at = side[last]
        if not at and add:
            at = side[last] = len(self.turn)
            self.turn.append(turn)
            self.parent.append(node)
            for links in (self.low, self.high, self.below):
                links.append(0)
        return at

    def insert(self, turns: list[int]) -> int:
        node = 0
        for turn in turns:
            node = self.child(node, turn, add=True)
        return node

    def path(self, turns: list[int]) -> list[int]:
        """The nodes that ``turns`` passes, as far as the tree goes."""
        nodes = [0]
        for turn in turns:
            node = self.child(nodes[-1], turn)
            if not node:
                break
            nodes.append(node)
        return nodes


def _medians_first(n: int):
    """The numbers below ``n``, the middle one of every stretch before the rest of it."""
    stretches = [(0, n)]
    while stretches:
        start, end = stretches.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            stretches += [(start, middle), (middle + 1, end)]


def _range_nodes(table: pa.Table) -> pa.Table:
    """All nodes of one range of sequences; ``side`` marks its neighbours in the next ranges (-1, 1)."""
    rows = sorted(table.to_pylist(), key=lambda r: r["turns"])
    own = [r for r in rows if r["side"] == 0]
    tree = _Tree()
    ended = {}
    for i in _medians_first(len(own)):
        node = tree.insert(own[i]["turns"])
        ended[node] = own[i]
    size = [0] * len(tree.turn)
    for node, row in ended.items():
        for turn_size in reversed(row["sizes"]):
            size[node] = turn_size
            node = tree.parent[node]
    before = {node for r in rows if r["side"] < 0 for node in tree.path(r["turns"])}
    after = {node for r in rows if r["side"] > 0 for node in tree.path(r["turns"])}

    count = len(tree.turn)
    n, children, leaves, saved, depth = ([0] * count for _ in range(5))
    first = [None] * count
    for node, row in ended.items():
        n[node], first[node] = row["n"], row["conversation"]
    for node in range(1, count):
        depth[node] = depth[tree.parent[node]] + 1
    for node in range(count - 1, -1, -1):
        # A node that several ranges have is counted in the first of them.
        new = node not in before
        if not tree.below[node] and node not in after:
            leaves[node] = 1
        saved[node] += (n[node] - new) * size[node]
        if node:
            up = tree.parent[node]
            n[up] += n[node]
            children[up] += new
            leaves[up] += leaves[node]
            saved[up] += saved[node]
            first[up] = first[node] if first[up] is None else min(first[up], first[node])

    shared = {}
    for node in sorted(before | after):
        above = shared[tree.parent[node]] if node else b""
        shared[node] = hashlib.blake2b(above + tree.turn[node].to_bytes(8, "big", signed=True), digest_size=16).digest()
    parents = tree.parent
    columns = [
        [shared.get(i) for i in range(count)], [shared.get(p) for p in parents], first,
        [None if p < 0 or p in shared else first[p] for p in parents], depth, n, children, leaves, saved,
        [ended[i]["ending"] if i in ended else None for i in range(count)],
    ]
    types = [pa.binary(), pa.binary(), *[pa.int64()] * 7, pa.string()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=[x.split()[0] for x in _PARTS.split(", ")])


def encode_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its number ``id``: equal role and text, equal number. Texts stay where they are."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.select(
        "conversation", "turn", F.coalesce("size", F.lit(0)).cast("long").alias("size"),
        F.xxhash64(role, text).alias("h1"), F.xxhash64(F.lit(1), text, role).alias("h2"))
    numbered = materialize(
        hashed.groupBy("h1", "h2").agg(F.max("size").alias("size")).withColumn("id", F.monotonically_increasing_id()), "turn-dictionary")
    return hashed.drop("size").join(replicated(numbered), ["h1", "h2"])


def build_trie(turns: DataFrame, conversations: DataFrame) -> PrefixTrie:
    """The trie of all ``conversations`` by their ``turns``.

    ``turns`` has ``conversation`` (long), ``turn`` (the order, null first; ties by
    content), ``role``, ``text`` (null is empty) and ``size``, the tokens of a turn, which
    follow from its content. ``conversations`` lists the ids (``conversation``) that
    count even without turns; null ids are left out.

    Nodes have ``conversation`` (the smallest id below, which with ``depth`` names the
    node), ``depth``, ``parent`` (the smallest id of the node above), ``n_convs``,
    ``n_children``, ``n_leaves``, ``saved`` (tokens saved below and here if each node's
    turn is kept once) and ``ending``. Without conversations there are no nodes. The
    turn numbers of one conversation must fit in a task's memory.
    """
    spark = turns.sparkSession
    turn = F.struct("turn", "h1", "h2", "id", "size")
    said = encode_turns(turns).select("conversation", turn.alias("t"))
    silent = conversations.select("conversation", F.lit(None).cast(said.schema["t"].dataType).alias("t"))
    sequences = said.unionByName(silent).where("conversation is not null").groupBy("conversation").agg(
        F.sort_array(F.collect_list("t")).alias("t"))
    whole = materialize(
        sequences.select("conversation", F.col("t.id").alias("turns"), F.col("t.size").alias("sizes"),
                         F.md5(F.array_join("t.id", ",")).alias("ending")), "turn-sequences")

    distinct = whole.groupBy("ending").agg(
        F.first("turns").alias("turns"), F.first("sizes").alias("sizes"), F.count("*").alias("n"),
        F.min("conversation").alias("conversation"))
    total = whole.agg(F.sum(F.size("turns"))).first()[0] or 0
    ranges = max(shuffle_partitions(spark), total // RANGE_TURNS + 1)
    ranged = materialize(
        distinct.repartitionByRange(int(ranges), "turns").withColumn("range", F.spark_partition_id()).withColumn("side", F.lit(0)),
        "turn-ranges")
    # One row for each range: the last sequence before it and the first one after it.
    limits = ranged.groupBy("range").agg(F.min("turns").alias("least"), F.max("turns").alias("most"))
    beside = Window.orderBy("range")
    neighbours = limits.select("range", F.array(
        F.struct(F.lag("most").over(beside).alias("turns"), F.lit(-1).alias("side")),
        F.struct(F.lead("least").over(beside).alias("turns"), F.lit(1).alias("side"))).alias("both"),
    ).select("range", F.inline("both")).where("turns is not null")
    parts = materialize(
        ranged.unionByName(neighbours, allowMissingColumns=True).groupBy("range").applyInArrow(_range_nodes, _PARTS), "trie-parts")

    add = lambda name: F.sum(name).alias(name)
    merged = parts.where("key is not null").groupBy("key", "parent_key", "depth").agg(
        F.min("conversation").alias("conversation"), *map(add, ("n_convs", "n_children", "n_leaves", "saved")), F.max("ending").alias("ending"))
    names = merged.select(F.col("key").alias("parent_key"), F.col("conversation").alias("parent_name"))
    nodes = parts.where("key is null").unionByName(merged, allowMissingColumns=True).join(replicated(names), "parent_key", "left").select(
        "conversation", "depth", F.coalesce("parent", "parent_name").alias("parent"), "n_convs", "n_children", "n_leaves", "saved", "ending")
    return PrefixTrie(nodes, whole.select("conversation", "ending"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each ``ending`` of sorted rows, open until the next one starts."""
    ending, digest = None, None

    def closed(done: list[tuple[str, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*done)], names=["ending", "ends_sha256"])

    for batch in batches:
        done = []
        for group, conversation in zip(batch["ending"].to_pylist(), batch["conversation"].to_pylist()):
            if group == ending:
                digest.update(b",%d" % conversation)
                continue
            if ending is not None:
                done.append((ending, digest.hexdigest()))
            ending, digest = group, hashlib.sha256(b"%d" % conversation)
        if done:
            yield closed(done)
    if ending is not None:
        yield closed([(ending, digest.hexdigest())])


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 (``ends_sha256``) of the conversations of each ``ending``: sorted ids, joined by commas.

    Ids pass one at a time, so an ending that very many conversations share needs no more memory.
    """
    return ends.repartition("ending").sortWithinPartitions("ending", "conversation").mapInArrow(
        _digests, "ending string, ends_sha256 string")
