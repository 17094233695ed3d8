"""The whole corpus pipeline on small tables made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

# Columns of documents, and others with the names of columns that the stages use.
DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string, component long, copies int, draw double"
WORDS = {
    "en": "rain falls on the old tin roof while grey wolves sleep under dark pines near silent water and morning comes late",
    "de": "regen fällt auf das alte dach während graue wölfe unter dunklen kiefern schlafen und der morgen kommt sehr spät heute",
}


def _text(draw, lang, n=60):
    return " ".join(f"{draw.choice(WORDS[lang].split())}" for _ in range(n))


@pytest.fixture(scope="module")
def mixed(spark, tmp_path_factory):
    draw, folder = random.Random(7), str(tmp_path_factory.mktemp("tables"))
    passage = "seven quiet engineers measured every copper bridge across northern valleys before winter snow arrived again"
    texts = [(i, _text(draw, lang), lang) for i, lang in enumerate(["en", "de"] * 40)]
    texts += [(100, texts[3][1], "de"), (101, texts[4][1] + " indeed", "en"), (102, f"{_text(draw, 'en')} {passage} {_text(draw, 'en')}", "en")]
    # An invented address.
    texts += [(103, f"{_text(draw, 'en')} write to nora.quill@example.org {_text(draw, 'en')}", "en"), (104, "12 !? 34", None), (105, None, None), (106, "", "en")]
    rows = [(i, t, lang, draw.choice("ab") if i else None, len(t or ""), "clash", 1, 2, 0.5) for i, t, lang in texts]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("b1", passage), ("b2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return {i: t for i, t, _ in texts}, corpus_pipeline.run(spark, folder).toPandas()


def test_every_stage_takes_effect(mixed):
    texts, out = mixed
    assert list(out.columns) == [*(c.split()[0] for c in DOCS.split(", ")), "mix_copy"]
    kept = dict(zip(out["doc_id"], out["text"]))
    assert not {100, 101, 104, 105, 106} & set(kept)
    assert all("copper bridge" not in t and "nora.quill" not in t for t in kept.values())
    clean = [i for i in kept if i < 100]
    assert len(clean) > 60 and all(kept[i] == texts[i] for i in clean)
    assert (out["n_chars"] == out["text"].str.len()).all() and out.groupby("doc_id").size().max() <= 2


def test_stages_take_empty_tables(spark, tmp_path):
    empty = spark.createDataFrame([], DOCS)
    spark.createDataFrame([], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0
