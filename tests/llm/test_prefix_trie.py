"""Shared beginnings of conversations against a plain dictionary of all prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from keyflow.llm import prefix_trie

TURNS = "conversation long, turn long, role string, text string, size long, depth string, id long"


def expected(rows, ids):
    said = defaultdict(list)
    for conversation, turn, role, text, *_ in rows:
        said[conversation].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: tuple(t[2:] for t in sorted(said.get(c, []))) for c in set(ids) | set(said) if c is not None}
    members = defaultdict(list)
    for c, turns in whole.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(c)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, below in members.items():
        spared = (len(below) - 1) * len(node[-1][1].encode()) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += spared
    return sorted((
        min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), children[node], leaves[node], saved[node],
        ",".join(str(c) for c in sorted(m) if whole[c] == node)) for node, m in members.items())


def built(spark, rows, ids):
    turns = spark.createDataFrame(rows, TURNS)
    trie = prefix_trie.build_trie(turns, spark.createDataFrame([(i,) for i in ids], "conversation long"))
    digests = {r["ending"]: r["ends_sha256"] for r in prefix_trie.end_digests(trie.ends).collect()}
    ends = {r["ending"]: ",".join(map(str, sorted(r["ids"]))) for r in trie.ends.groupBy("ending").agg(F.collect_list("conversation").alias("ids")).collect()}
    assert digests == {e: hashlib.sha256(ids.encode()).hexdigest() for e, ids in ends.items()}
    return sorted(
        (r["conversation"], r["depth"], -1 if r["parent"] is None else r["parent"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved"],
         ends.get(r["ending"], "")) for r in trie.nodes.collect())


def _turn(conversation, turn, role, text):
    return (conversation, turn, role, text, len((text or "").encode()), "clash", 1)


def test_equals_all_prefixes(spark):
    draw = random.Random(2)
    # Made-up turns, drawn from few texts so that many conversations begin alike.
    texts = ["hello", "hé", "", None, "a longer answer", "bye"]
    rows = [_turn(c, t, draw.choice(["user", None]), draw.choice(texts[: 2 + t])) for c in range(300) for t in range(draw.randrange(7))]
    rows += [_turn(400 + c, t, "user", "hello") for c in range(200) for t in range(3)]
    rows += [_turn(700, None, "user", "early"), _turn(700, 0, "user", "late"), _turn(None, 0, "user", "nobody")]
    rows += [_turn(701, t, "user", f"step {t % 3}") for t in range(900)] + rows[:20]
    ids = [*range(-2, 310), None]
    assert built(spark, rows, ids) == expected([r for r in rows if r[0] is not None], ids)


def test_conversations_without_turns_and_no_conversations(spark):
    assert built(spark, [], [5, 3]) == [(3, 0, -1, 2, 0, 1, 0, "3,5")]
    assert built(spark, [], []) == []


def test_medians_come_first():
    order = list(prefix_trie._medians_first(7))
    assert order[0] == 3 and sorted(order) == list(range(7))
