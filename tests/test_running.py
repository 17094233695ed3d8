"""Chunked running aggregates against a plain in-memory walk, with a hot key."""

from __future__ import annotations

import contextlib
import io
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyflow.operators.aggregates import running_aggregate


def _walk(rows, inclusive, descending):
    out = {}
    state = {}
    for k, seq, v in sorted(rows, key=lambda r: r[1], reverse=descending):
        s = state.setdefault(k, {"count": 0, "sum": None, "max": None, "last": None})
        if not inclusive:
            out[seq] = dict(s)
        if v is not None:
            s["count"] += 1
            s["sum"] = v if s["sum"] is None else s["sum"] + v
            s["max"] = v if s["max"] is None else max(s["max"], v)
            s["last"] = v
        if inclusive:
            out[seq] = dict(s)
    return out


@settings(max_examples=8, deadline=None)
@given(st.integers(0, 10_000), st.booleans(), st.booleans())
def test_matches_walk(spark, seed, inclusive, descending):
    rnd = random.Random(seed)
    # One hot key holds about a third of the rows; values include nulls.
    rows = [
        ("hot" if rnd.random() < 0.35 else f"k{rnd.randint(0, 6)}", seq, rnd.choice([None, rnd.randint(-5, 9)]))
        for seq in rnd.sample(range(1000), 120)
    ]
    df = spark.createDataFrame(rows, "k string, seq long, v long")
    got = running_aggregate(
        df, ["k"], ["seq"],
        [("count", "count", "v"), ("sum", "sum", "v"), ("max", "max", "v"), ("last", "last", "v")],
        inclusive=inclusive, descending=descending, chunks=5,
        key_totals=[("n_key", "count", "v"), ("max_key", "max", "v")],
    ).collect()
    want = _walk(rows, inclusive, descending)
    assert len(got) == len(rows)
    for r in got:
        assert {"count": r["count"], "sum": r["sum"], "max": r["max"], "last": r["last"]} == want[r.seq]
        values = [v for k, _, v in rows if k == r.k and v is not None]
        assert r.n_key == len(values)
        assert r.max_key == (max(values) if values else None)


def test_plan_spreads_a_key_over_chunks(spark):
    df = spark.range(0, 400).select(F.lit("hot").alias("k"), F.col("id").alias("seq"), F.lit(1).alias("v"))
    out = running_aggregate(df, ["k"], ["seq"], [("n", "count", "v")], chunks=4)
    assert sorted(r.n for r in out.collect()) == list(range(1, 401))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        out.explain()
    plan = buf.getvalue()
    # The per-key window is partitioned by chunk as well as key, never by the key alone.
    assert "hashpartitioning(_chunk" in plan
