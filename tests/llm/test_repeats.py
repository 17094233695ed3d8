"""Repeated passages, strings, near duplicates and benchmark passages against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from keyflow.llm import components, decontamination, phrase_parsing, reference_factors, repeats, signature_join
from keyflow.session import materialize

PACKED = ("struct(doc_id) as row", "doc_id", "text")


def _texts() -> list[tuple]:
    """Random prose made up for the test, with copies, shared passages, periodic and odd texts."""
    rng = random.Random(7)
    words = ["wolf", "Été", "tin", "rain", "on", "the", "roof", "a", "b", "x1", "straße"]
    prose = lambda n: " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(n))
    shared, texts = prose(70), [prose(120) for _ in range(12)]
    texts += [texts[0], f"{prose(30)} {shared}\n{prose(9)}", f"{shared} {prose(40)}", "go " * 130, "", None, " \t\n", "one two", "ONE two"]
    near = texts[1].split()
    near[60] = "changed"
    texts.append(" ".join(near))
    return [*enumerate(texts), (3, texts[3]), (None, texts[2]), (5, None)]


def _docs(spark):
    return spark.createDataFrame(_texts(), "doc_id long, text string")


def _windows_removed(texts, length, within):
    """Removed symbols of each text by comparing all windows, smallest id first."""
    first, removed = {}, {}
    for doc, text in sorted(set(texts), key=lambda x: (x[0] is None, x[0] or 0, x[1] is not None)):
        seq = (text or "").encode() if within else tuple((text or "").encode().split())
        gone = [False] * len(seq)
        for i in range(len(seq) - length + 1):
            if first.setdefault(seq[i : i + length], (doc, text)) != (doc, text) or (within and (seq[i : i + length], "again") in first):
                gone[i : i + length] = [True] * length
            first[seq[i : i + length], "again"] = True
        removed[doc, len(seq)] = sum(gone)
    return removed


def test_passages_of_earlier_documents_go(spark):
    done = reference_factors.remove_repeated_passages(_docs(spark).selectExpr(*PACKED)).collect()
    expected = _windows_removed(_texts(), 50, within=False)
    assert len(done) == len(_texts())
    assert {(r.row.doc_id, r.n_words): r.n_removed for r in done} == expected and sum(expected.values()) > 300


def test_runs_are_equal_only_if_all_of_their_hash_is(spark):
    column = lambda x, kind=np.int64: np.array([x], dtype=kind)
    runs = [repeats.pack([column(7, np.uint64), column(5 << 32 | low, np.uint64), column(doc), column(doc), column(0), column(1)], False)
            for doc, low in enumerate([1, 2, 2])]
    rule = repeats.Repeats(50, 16, None, None, within_text=False)
    found = repeats._earlier(spark.createDataFrame(pa.Table.from_batches(runs)), rule).collect()
    assert {r.doc: r.settled for r in found} == {0: False, 1: False, 2: True}


def test_repeated_strings_go_also_within_a_text(spark):
    done = phrase_parsing.remove_repeated_strings(_docs(spark).selectExpr(*PACKED)).collect()
    expected = _windows_removed(_texts(), 100, within=True)
    assert {(r.row.doc_id, r.n_bytes): r.n_removed for r in done} == expected
    assert all(len(r.kept) == r.n_bytes - r.n_removed for r in done)


def test_near_duplicates_share_a_component(spark):
    found = {(r.row.doc_id, r.n_shingles): r.component_id for r in signature_join.near_duplicates(_docs(spark).selectExpr(*PACKED)).collect()}
    by_id = {doc: component for (doc, _), component in found.items()}
    assert by_id[12] == 0 and by_id[21] == 1 and by_id[None] == 2
    assert by_id[19] == by_id[20] == 19
    assert by_id[16] == 16 and by_id[18] == 18 and found[5, 0] == 5


def test_near_duplicates_join_few_tables_in_one_query(spark, monkeypatch):
    joins = {}

    def counted(df, name):
        joins[name] = max(joins.get(name, 0), df._jdf.queryExecution().optimizedPlan().toString().count("Join "))
        return materialize(df, name)

    monkeypatch.setattr(signature_join, "materialize", counted)
    counted(signature_join.near_duplicates(_docs(spark).selectExpr(*PACKED)), "result")
    assert max(joins.values()) <= 8, joins


def test_one_document_of_each_group_stays_also_without_distinct_ids(spark):
    a, b, c, d = (text for _, text in _texts()[:4])
    docs = spark.createDataFrame([(None, a), (None, b), (None, a), (7, c), (7, d), (8, d), (None, c)], "doc_id long, text string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([(None, a), (None, b), (7, c), (7, d)], key=repr)


def test_further_links_join_components(spark):
    link = lambda *pairs: spark.createDataFrame(list(pairs), "a long, b long")
    first = components.connected_components(link((5, 4), (4, 3), (3, 9), (7, 8), (20, 21), (5, 4)))
    assert {tuple(r) for r in first.collect()} == {(3, 3), (4, 3), (5, 3), (9, 3), (7, 7), (8, 7), (20, 20), (21, 20)}
    merged = {tuple(r) for r in components.merged_components(first, link((9, 8), (8, 1), (30, 31), (5, 9))).collect()}
    assert merged == {(x, 1) for x in (1, 3, 4, 5, 7, 8, 9)} | {(20, 20), (21, 20), (30, 30), (31, 30)}
    assert components.merged_components(first, link((1, 2)).where("false")).count() == 8


def test_signature_trees_drop_only_dissimilar_pairs():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 400).astype(np.uint64)
    sets = [np.unique(np.concatenate([base[: 400 - 12 * i], rng.integers(0, 1 << 63, 12 * i).astype(np.uint64)])) for i in range(40)]
    rows = [{"set": i, "component": i, "n": len(s), "signature": signature_join._signature(s), "bands": [9]} for i, s in enumerate(sets)]
    tree = signature_join._Tree(rows)
    pairs = {tuple(sorted((int(tree.sets[a]), int(tree.sets[b])))) for a, b in signature_join.traverse(tree, tree, 80, 9)}
    similar = {(i, j) for i in range(40) for j in range(i + 1, 40) if signature_join.similar(
        len(np.intersect1d(sets[i], sets[j])), len(sets[i]) + len(sets[j]), 80)}
    assert similar and similar <= pairs and len(pairs) < 40 * 39 // 2


def test_benchmark_passages_are_found_and_cut(spark):
    texts = _texts()
    loud = re.sub("[a-z]+", lambda m: m[0].upper(), texts[0][1])
    items = [(1, " ".join(loud.split()[5:30])), (2, "two"), (3, None), (None, "rain"), (2, "two")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_leaks(_docs(spark).selectExpr(*PACKED), benchmark).select(
        "row.doc_id", "text", "n_hit", "items", decontamination.without_spans(F.col("text"), F.col("spans")).alias("clean")).collect()
    by_id = Counter({r.doc_id: r.n_hit for r in found})
    assert by_id[0] == by_id[12] and by_id[0] >= 20 and by_id[19] == by_id[20] == 1 and by_id[6] == 0
    assert {r.doc_id: r["items"] for r in found}[19] == ["2"]
    for r in found:
        assert r.clean == r.text if not r.n_hit else re.search(r"\btwo\b", r.clean) is None


def test_a_benchmark_in_several_blocks_gives_the_same_passages(spark, monkeypatch):
    own = _texts()[0][1].split()
    items = [(i, " ".join(own[a:b])) for i, (a, b) in enumerate([(5, 60), (20, 32), (50, 70), (70, 85), (90, 101), (21, 33), (95, 110)])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    results = []
    for size in (decontamination.BENCHMARK_BLOCK_BYTES, 100):
        monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", size)
        found = decontamination.find_leaks(_docs(spark).selectExpr(*PACKED), benchmark)
        results.append(sorted(map(repr, found.withColumn("clean", decontamination.without_spans(F.col("text"), F.col("spans"))).collect())))
    assert results[0] == results[1] and "n_hit=100" in results[0][0]


def test_byte_ranges_may_lie_in_each_other(spark):
    spans = F.expr("array(named_struct('start', 0L, 'end', 6L), named_struct('start', 1L, 'end', 3L), named_struct('start', 8L, 'end', 9L))")
    assert spark.range(1).select(decontamination.without_spans(F.lit("abcdefghij"), spans)).first()[0] == "ghj"


def test_empty_tables_give_empty_results(spark):
    none = _docs(spark).where("false").selectExpr(*PACKED)
    for operator in (reference_factors.remove_repeated_passages, phrase_parsing.remove_repeated_strings, signature_join.near_duplicates):
        assert operator(none).count() == 0
