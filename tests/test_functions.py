"""Column functions on edge cases: day boundaries, odd vote lines, event-time text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from keyflow.functions.times import utc_day
from keyflow.functions.transactions import event_time, json_fields
from keyflow.functions.votes import bad_vote, vote_colour, vote_user


def test_utc_day_edges(spark):
    utc = dt.timezone.utc
    stamps = [dt.datetime(2026, 3, 1, 23, 59, 59, 999999, tzinfo=utc), dt.datetime(2026, 3, 2, 0, 0, tzinfo=utc)]
    df = spark.createDataFrame([(s,) for s in stamps], "t timestamp")
    assert [r.d for r in df.select(utc_day("t").alias("d")).collect()] == [dt.date(2026, 3, 1), dt.date(2026, 3, 2)]


def test_vote_lines(spark):
    # Made-up vote lines, including broken ones.
    lines = ["u,red", "u,red,", "u,,red", ",red", "u", "u,", ",", "", "a\nb,red", "u, red", "u,red,x,y"]
    df = spark.createDataFrame([(v,) for v in lines], "v string")
    got = df.select(vote_user("v").alias("u"), vote_colour("v").alias("c"), bad_vote("v").alias("b")).collect()
    parsed = [(r.u, r.c) if r.b is None else r.b for r in got]
    assert parsed == [
        ("u", "red"), ("u", "red"), ("u", ""), ("", "red"), "missing colour", "missing colour", "missing colour",
        "missing colour", ("a\nb", "red"), ("u", " red"), ("u", "red"),
    ]


def test_event_time_text(spark):
    texts = [
        '{"time":"2026-03-02T00:07:20Z"}', '{"time":"2026-03-02T00:07:20.5+01:00"}', '{"time":"2026-03-02 00:07:20Z"}',
        '{"time":"2026-03-02T00:07:20"}', '{"time":12}', '{"time":"2026-02-30T00:00:00Z"}',
        '{"time":"2026-03-02T00:07:20Z\\n"}',
    ]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r.t for r in df.select(event_time(json_fields("v")["time"]).alias("t")).collect()]
    assert got[0] == dt.datetime(2026, 3, 2, 0, 7, 20)
    assert got[1] == dt.datetime(2026, 3, 1, 23, 7, 20, 500000)
    assert got[2:] == [None] * 5


def test_only_one_whole_json_object_counts(spark):
    from keyflow.functions.transactions import bad_transaction, json_fields, lenient_amount

    # Corrupted on purpose for the test.
    expected = {
        '{"amount":5} x': ("not json", 0), '{"amount":5}{"amount":6}': ("not json", 0), "{'amount':5}": ("not json", 0),
        '{"amount":NaN}': ("not json", 0), '{"amount":5}]': ("not json", 0), "[1]": ("not an object", 0), "{}": ("no amount", 0),
        '{"amount":"12d"}': (None, 0), '{"amount":"9007199254740993.5"}': (None, 9007199254740993), '{"amount":1,"amount":7}': (None, 7),
    }
    df = spark.createDataFrame([(x,) for x in expected], "value string").withColumn("j", json_fields("value"))
    got = df.select("value", bad_transaction("value", F.col("j")).alias("bad"), lenient_amount(F.col("j.amount")).alias("n")).collect()
    assert {r.value: (r.bad, r.n) for r in got} == expected
