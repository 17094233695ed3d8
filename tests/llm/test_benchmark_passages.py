"""Benchmark passages in documents, compared with a search for every window; the texts are made up for the test."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from keyflow.llm import decontamination


def _words(text):
    return [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(
        "[A-Z]", lambda m: m[0].lower(), text or ""))]


def _expected(docs, items, length):
    rows = []
    for doc_id, text in docs:
        own, hit, found = _words(text), set(), set()
        for item_id, phrase in items:
            of_item = _words(phrase)
            size = min(length, len(of_item))
            windows = {tuple(of_item[i : i + size]) for i in range(len(of_item) - size + 1)} if size else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(item_id)
        rows.append((doc_id, len(own), len(hit), sorted(found - {None})))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("block_bytes", [decontamination.BENCHMARK_BLOCK_BYTES, 900])
def test_passages_equal_a_search_for_every_window(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(decontamination, "PHRASES_AT_ONCE", 7)
    draw = random.Random(5)
    # Few different words, so that windows repeat within and between items.
    some = lambda n: draw.choice([" ", ", ", "\n"]).join(draw.choice(["rain", "Roof", "wolf", "tin", "é"]) for _ in range(n))
    items = [(f"i{i}", some(draw.choice([3, 4, 5, 6, 9]))) for i in range(60)]
    items += [(None, some(5)), ("none", None), ("blank", " ,"), ("i3", some(4)), items[0]]
    docs = [(i, some(draw.choice([0, 1, 4, 30, 80]))) for i in range(80)] + [(None, None), (7, items[2][1]), (99, some(60_000))]
    docs += [(100, "snow " * 50 + items[5][1] + " snow")]
    table = spark.createDataFrame([(*x, "clash") for x in docs], "doc_id long, text string, items string")
    found = decontamination.find_leaks(
        table.select(F.struct("*").alias("row"), "text"), spark.createDataFrame(items, "item_id string, text string"), length=5).collect()
    assert sorted(((r.row.doc_id, r.n_words, r.n_hit, r["items"]) for r in found), key=repr) == _expected(docs, items, 5)


def test_no_documents_or_no_benchmark(spark):
    docs = spark.createDataFrame([(1, "rain")], "row long, text string")
    items = spark.createDataFrame([("a", "rain")], "item_id string, text string")
    assert decontamination.find_leaks(docs.where("false"), items).count() == 0
    assert [(r.n_words, r.n_hit) for r in decontamination.find_leaks(docs, items.where("false")).collect()] == [(1, 0)]
