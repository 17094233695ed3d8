"""Account balances on small made-up transactions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from logrows import log_rows, make_log
from keyflow.functions.times import iso_instant
from keyflow.plans import balances as B

TX = [
    ("john", '{"name":"john","amount":46,"time":"2024-01-01T00:00:00.100Z"}'),
    ("alice", '{"name":"alice","amount":0,"time":"2024-01-01T00:00:00.200Z"}'),
    ("john", '{"name":"john","amount":99,"time":"2024-01-01T00:00:00.900Z"}'),
    ("john", '{"name":"alice","amount":5,"time":"2024-01-01T00:00:00.300Z"}'),
]


def test_balances_event_time(spark):
    got = {r.key: r.value for r in B.account_balances(make_log(spark, log_rows(TX))).collect()}
    assert got == {
        "alice": '{"count":1,"balance":0,"time":"2024-01-01T00:00:00.200Z"}',
        "john": '{"count":3,"balance":150,"time":"2024-01-01T00:00:00.900Z"}',
    }


AMOUNTS = [
    ('{"amount":-7}', -7), ('{"amount":"12"}', 12), ('{"amount":12.9}', 12), ('{"amount":"12.9"}', 12),
    ('{"amount":true}', 1), ('{"amount":null}', 0), ('{"amount":"x"}', 0), ('{"amount":1,"amount":2}', 2),
]
# Deliberately broken payloads, made up for the test.
BAD = [("{}", "no amount"), ("[1]", "not an object"), ("{oops", "not json"), ("", "not json")]


def test_amount_coercion_and_bad_records(spark):
    rows = [("k", v) for v, _ in AMOUNTS] + [("k", v) for v, _ in BAD]
    log = make_log(spark, log_rows(rows))
    decoded = {r.offset: (r.amount, r.bad) for r in B.decode_transactions(log).collect()}
    for i, (_, amount) in enumerate(AMOUNTS):
        assert decoded[i] == (amount, None)
    for j, (_, reason) in enumerate(BAD):
        assert decoded[len(AMOUNTS) + j] == (None, reason)
    zero = {r.offset: r.amount for r in B.amount_or_zero(log).collect()}
    assert zero[len(AMOUNTS) + 2] == 0 and zero[len(AMOUNTS) + 3] == 0
    assert len(AMOUNTS) + 0 not in zero and len(AMOUNTS) + 1 not in zero


def test_null_key_or_value_skipped_and_time_optional(spark):
    rows = [(None, '{"amount":5}'), ("a", None), ("a", '{"amount":5,"time":"2024-01-01 00:00:00Z"}')]
    log = make_log(spark, log_rows(rows))
    assert [(r.key, r.value) for r in B.account_balances(log).collect()] == [("a", '{"count":1,"balance":5}')]
    assert B.transaction_quarantine(log).count() == 0


def test_updates_and_late_records(spark):
    log = make_log(spark, log_rows(TX))
    ups = [(r.offset, r["count"], r.balance) for r in B.balance_updates(log).where("key = 'john'").orderBy("offset").collect()]
    assert ups == [(0, 1, 46), (2, 2, 145), (3, 3, 150)]
    late = [(r.offset, r.late_ms) for r in B.late_transactions(log).collect()]
    assert late == [(3, 600)]


def test_iso_instant_fractions(spark):
    base = dt.datetime(2026, 3, 2, 0, 7, 20, tzinfo=dt.timezone.utc)
    stamps = [base, base.replace(microsecond=386000), base.replace(microsecond=386123)]
    df = spark.createDataFrame([(s,) for s in stamps], "t timestamp")
    got = [r.s for r in df.select(iso_instant(F.col("t")).alias("s")).collect()]
    assert got == ["2026-03-02T00:07:20Z", "2026-03-02T00:07:20.386Z", "2026-03-02T00:07:20.386123Z"]


def test_overflow_wraps_like_int32(spark):
    rows = [("a", '{"amount":2147483647}'), ("a", '{"amount":1}')]
    got = B.balance_overflow_accounts(make_log(spark, log_rows(rows))).collect()
    assert [(r.key, r.balance, r.wrapped) for r in got] == [("a", 2147483648, -2147483648)]


def test_wall_clock_time_falls_within_the_run(spark):
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(seconds=1)
    rows = B.account_balances_wall_clock(make_log(spark, log_rows(TX))).collect()
    end = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(seconds=1)
    assert {(r.key, r["count"], r.balance) for r in rows} == {("alice", 1, 0), ("john", 3, 150)}
    assert all(start <= r.time <= end for r in rows)


def test_strict_mode_stops_at_a_bad_record(spark, tmp_path):
    import pytest

    src = str(tmp_path / "in")
    make_log(spark, log_rows(TX + [("k", "{oops")])).write.parquet(src)
    with pytest.raises(Exception, match="not json"):
        B.run_account_balances(spark, "strict", src, str(tmp_path / "out"), str(tmp_path / "ck"), on_error="fail")
    B.run_account_balances(spark, "lenient", src, str(tmp_path / "out2"), str(tmp_path / "ck"))
    assert [r.reason for r in spark.read.parquet(str(tmp_path / "out2" / "quarantine")).collect()] == ["not json"]
