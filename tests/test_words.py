"""Tokenising and counting words, on small made-up lines."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logrows import log_rows, make_log
from keyflow.functions.codecs import bytes_long, long_bytes
from keyflow.functions.text import words
from keyflow.plans import words as W

EDGE_CASES = [
    ("a b.", ["a", "b"], ["a", "b"]),
    (" a", ["", "a"], ["", "a"]),
    ("", [""], [""]),
    ("!!!", [], []),
    ("It's a_b 42", ["it", "s", "a_b", "42"], ["it", "s", "a_b", "42"]),
    ("Café Über", ["caf", "ber"], ["café", "über"]),
]


def test_token_edge_cases(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in EDGE_CASES], "t string")
    got = df.select(words("t", "ascii").alias("a"), words("t", "unicode").alias("u")).collect()
    for (text, ascii_expected, unicode_expected), row in zip(EDGE_CASES, got):
        assert row.a == ascii_expected, text
        assert row.u == unicode_expected, text


def _brute_tokens(text: str) -> list[str]:
    """Split semantics of a regex split that drops trailing empty strings."""
    lowered = text.lower()
    if lowered == "":
        return [""]
    pieces = re.split(r"[^A-Za-z0-9_]+", lowered)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return [p for i, p in enumerate(pieces) if p != "" or i == 0]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="ab_1 .,!'\t\n-é", max_size=12), min_size=1, max_size=20))
def test_ascii_tokens_match_brute_force(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "t string")
    got = [r.w for r in df.select(words("t", "ascii").alias("w")).collect()]
    assert got == [_brute_tokens(line) for line in lines]


def test_word_count_sample_lines(spark):
    log = make_log(spark, log_rows(["Rain on tin", "tin, tin; RAIN", "no rain2"]))
    got = {r.word: r["count"] for r in W.word_count(log).collect()}
    assert got == {"rain": "2", "on": "1", "tin": "3", "no": "1", "rain2": "1"}


def test_copies_count_once_and_null_lines_quarantined(spark):
    rows = log_rows(["b a", None, " A"])
    log = make_log(spark, rows + [rows[0]])
    counts = {r.word: r["count"] for r in W.word_count(log).collect()}
    assert counts == {"a": "2", "b": "1", "": "1"}
    assert {r.word for r in W.word_count(log, drop_empty=True).collect()} == {"a", "b"}
    q = W.line_quarantine(log).collect()
    assert [(r.offset, r.reason) for r in q] == [(1, "null value")]


def test_unicode_updates_run_one_to_n(spark):
    log = make_log(spark, log_rows(["x y x", "Y", "x"]))
    got = [(r.offset, r.position, r.word, r["count"]) for r in W.word_count_updates(log).orderBy("offset", "position").collect()]
    assert got == [(0, 0, "x", 1), (0, 1, "y", 1), (0, 2, "x", 2), (1, 0, "y", 2), (2, 0, "x", 3)]


def test_top_words_ranks_by_count_then_word(spark):
    log = make_log(spark, log_rows(["b a c b", "c a"]))
    got = [(r.rank, r.word, r["count"]) for r in W.top_words(log, n=2).collect()]
    assert got == [(1, "a", 2), (2, "b", 2)]


def test_long_bytes_round_trip(spark):
    values = [0, 1, -1, 2**63 - 1, -(2**63), 258]
    df = spark.createDataFrame([(v,) for v in values], "n long")
    out = df.select(long_bytes("n").alias("b")).select(F.octet_length("b").alias("len"), bytes_long("b").alias("n")).collect()
    assert [r.len for r in out] == [8] * len(values)
    assert [r.n for r in out] == values


def test_counts_sum_to_tokens_and_ignore_case(spark):
    lines = ["Spark spark SPARK", "ab,AB;aB", " x", "", "!!"]
    log = make_log(spark, log_rows(lines))
    counts = {r.word: int(r["count"]) for r in W.word_count(log).collect()}
    assert sum(counts.values()) == sum(len(_brute_tokens(line)) for line in lines)
    assert counts["spark"] == 3 and counts["ab"] == 3


def test_surplus_copies_are_subtracted_where_lines_are_counted_in_the_scan(spark, tmp_path):
    from keyflow.sources.logs import few_tasks

    rows = log_rows([f"word{i % 5} rain" if i % 11 else None for i in range(90)] + ["", " x"])
    log = make_log(spark, rows + rows[3:9] + rows[5:7] + rows[-1:])
    for i in range(12):
        log.where(f"offset % 12 = {i}").coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
    many = spark.read.parquet(str(tmp_path / "log"))
    assert not few_tasks(many) and few_tasks(log.coalesce(1))
    for alphabet in ("ascii", "unicode"):
        got = {tuple(r) for r in W.word_totals(many, alphabet).collect()}
        assert got == {tuple(r) for r in W.word_totals(log.coalesce(1), alphabet).collect()}
