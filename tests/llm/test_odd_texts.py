"""Languages, source mixes and archives on odd rows and empty tables, made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from keyflow.llm import langid, mixing, warc

LABELLED = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    said = {"en": "the rain falls on the old tin roof", "de": "der regen fällt auf das alte dach"}
    return langid.train(spark.createDataFrame([(i, said[x], x) for i, x in enumerate(["en", "de"] * 20)], LABELLED))


@pytest.mark.parametrize("texts", [["a"], ["ü"], ["½ ²", "① ③", "12 ٣"], ["x²"], []])
def test_language_of_tiny_texts_alone_in_their_batch(spark, model, texts):
    docs = spark.createDataFrame([(x,) for x in texts], "text string").coalesce(1).select(F.struct("text").alias("row"), "text")
    found = {r.row.text: (r.lang_pred, r.score) for r in langid.identify(docs, model).collect()}
    assert set(found) == set(texts)
    for text, (lang, score) in found.items():
        assert (lang == "und") == (not any(map(str.isalpha, text))) and 0 <= score <= 1 and (score == 0) == (lang == "und")


def test_language_stage_keeps_a_letter_and_drops_signs(spark):
    rows = [(1, "a", "en"), (2, "½ ②", "en"), (3, None, None)]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, LABELLED), "").collect()
    assert [r.doc_id for r in kept] == [1]
    assert corpus_pipeline.known_language(spark, spark.createDataFrame([], LABELLED), "").count() == 0


DOCS = "doc_id long, source string, text string, target string, draw int"


def test_every_source_meets_its_target_to_within_a_document(spark):
    draw = random.Random(3)
    sources = ["a"] * 400 + ["b"] * 9 + ["c"] * 40 + [None] * 25 + ["dry"] * 3
    rows = [(i, s, None if s == "dry" else "w " * draw.choice([1, 5, 30, 200]), "clash", 1) for i, s in enumerate(sources)]
    rows += [(None, "a", "w " * 3000, "clash", 1), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    plan = mixing.plan_mix(docs.select("doc_id", "source", "text", F.struct("*").alias("row"))).collect()
    assert len(plan) == len(rows)
    taken, largest, target = Counter(), Counter(), {}
    for r in plan:
        taken[r.source] += r["size"] * r.copies
        largest[r.source] = max(largest[r.source], r["size"])
        target[r.source] = r.target
        assert r.copies <= 2
    for source in target:
        assert abs(taken[source] - target[source]) <= largest[source] / 2 + 1e-6
    assert target["dry"] == 0 and sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in plan))
    again = mixing.plan_mix(docs.repartition(5).select("doc_id", "source", "text", F.struct("*").alias("row"))).collect()
    key = lambda r: (repr(r.doc_id), repr(r.source), r.copies)
    assert sorted(map(key, again)) == sorted(map(key, plan))


def test_mix_of_no_documents(spark):
    docs = spark.createDataFrame([], DOCS).select("doc_id", "source", "text", F.struct("*").alias("row"))
    assert mixing.plan_mix(docs).count() == 0


def _expected(pages):
    ids = defaultdict(list)
    for page_id, _, html in pages:
        ids[html or ""].append(page_id)
    rows = []
    for page_id, _, html in pages:
        payload, same = (html or "").encode(), [i for i in ids[html or ""] if i is not None]
        revisit = len(payload) >= 100 and len(ids[html or ""]) > 1 and same and page_id != min(same)
        rows.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response", min(same) if revisit else None))
    return sorted(map(repr, rows))


def test_archives_hold_every_page_once(spark, tmp_path):
    draw = random.Random(9)
    texts = ["ä" * 49 + "b", "ä" * 50, "long " * 50, "short", "", None, "x" * 300_000]
    pages = [(i * 7, f"http://example.org/{i}", draw.choice(texts[:-1])) for i in range(300)]
    pages += [(None, None, texts[2]), (None, "http://example.org/n", "new " * 60), (5, "http://example.org/5", texts[-1]), pages[4]]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    manifest = warc.write_archives(table, str(tmp_path / "w"), file_bytes=2000, shard_bytes=9000)
    records = warc.read_archives(manifest, str(tmp_path / "w"))
    assert records.rdd.getNumPartitions() == manifest.count() > 10
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in records.collect()]
    assert sorted(map(repr, got)) == _expected(pages)


def test_archives_of_no_pages(spark, tmp_path):
    table = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(table, str(tmp_path / "w")), str(tmp_path / "w")).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 7, 8, 5000])
def test_shard_of_counts_the_bounds_reached(spark, n):
    bounds = [10 * i for i in range(n)]
    ids = [None, -1, 0, 5, 10, 69, 70, 49_990, 10**9]
    found = spark.createDataFrame([(i,) for i in ids], "id long").select(warc.shard_of(F.col("id"), bounds)).collect()
    assert [r[0] for r in found] == [0 if i is None else sum(b <= i for b in bounds) for i in ids]
