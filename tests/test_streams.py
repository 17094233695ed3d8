"""Streaming forms on small made-up logs cut into several files."""

from __future__ import annotations

import datetime as dt
import json
import random

import pandas as pd
import pytest
from logrows import T0, log_rows, make_log
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from keyflow.operators.records import observe_records
from keyflow.sources.logs import log_scan
from keyflow.streaming import queries as Q
from keyflow.streaming.sinks import latest_updates, merge_updates, update_log_writer
from keyflow.streaming.state import apply_votes, unseen


def _files(spark, rows, path, pieces):
    size = (len(rows) + pieces - 1) // pieces
    for i in range(pieces):
        make_log(spark, rows[i * size:(i + 1) * size]).coalesce(1).write.mode("append").parquet(path)


def test_log_scan_stream_delivers_each_record_once_across_restarts(spark, tmp_path):
    rows = log_rows([f"line {i}" if i % 7 else None for i in range(40)])
    rows = rows + rows[5:9]  # redelivered copies, in a later file
    src = str(tmp_path / "in")
    _files(spark, rows, src, 4)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    Q.start_log_scan_stream(spark, "scan", src, out, ck, max_files_per_trigger=1).awaitTermination()
    make_log(spark, log_rows(["late line"], start=40)).write.mode("append").parquet(src)
    Q.start_log_scan_stream(spark, "scan", src, out, ck, max_files_per_trigger=1).awaitTermination()
    got = sorted((tuple(r) for r in spark.read.parquet(f"{out}/scan").select("key", "value", "partition", "offset", "timestamp").collect()), key=repr)
    want = sorted((tuple(r) for r in log_scan(spark.read.parquet(src)).collect()), key=repr)
    assert got == want and len(got) == 41


def _colour_stream(spark, tmp_path):
    for q in Q.start_preference_stream(spark, "colours", *(str(tmp_path / x) for x in ("in", "out", "ck"))):
        q.awaitTermination()
    return all_batches(spark, str(tmp_path / "out/colours/updates"))


def all_batches(spark, path):
    """Rows of an update log by batch."""
    found = {}
    for r in spark.read.parquet(path).collect():
        found.setdefault(r["batch_id"], {})[r["colour"]] = r["count"]
    return found


def test_colour_stream_emits_only_counts_that_changed(spark, tmp_path):
    # Made-up votes. Five users start on two colours, then two of them trade places, and
    # at last green loses everyone while a rejected colour and bad lines change nothing.
    batches = [
        ["ann,green", "bo,green", "cy,green", "di,red", "ed,red"],
        ["cy,red", "di,green"],
        ["x,", "ann,mauve", "di,blue", "bo,blue", "di,red", None, "ann,red"],
    ]
    rows = log_rows(sum(batches, []))
    for votes in batches:
        make_log(spark, rows[:len(votes)]).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        rows = rows[len(votes):]
        emitted = _colour_stream(spark, tmp_path)
    assert emitted == {0: {"green": "3", "red": "2"}, 2: {"green": "0", "red": "4", "blue": "1"}}
    bad = {r.offset: r.reason for r in spark.read.parquet(str(tmp_path / "out/colours/quarantine")).collect()}
    assert bad == {7: "missing colour", 12: "null value"}


def test_observed_metrics_ride_along(spark):
    rows = log_rows([("a", "x"), (None, "y"), ("b", None), ("a", "x")])
    observed, observation = observe_records(make_log(spark, rows), "tx")
    assert observed.count() == 4
    assert observation.get == {"rows": 4, "null_keys": 1, "null_values": 1}


def test_word_updates_stream_equals_batch_updates(spark, tmp_path):
    from keyflow.plans import words as W
    from keyflow.streaming.sinks import all_updates

    lines = ["a b a", "B c", "", " a", None, "c c a"]
    rows = log_rows(lines)
    src = str(tmp_path / "in")
    _files(spark, rows + rows[:2], src, 3)
    Q.start_word_updates_stream(spark, "updates", src, str(tmp_path / "out"), str(tmp_path / "ck"), max_files_per_trigger=1).awaitTermination()
    got = sorted(tuple(r) for r in all_updates(spark, str(tmp_path / "out" / "updates" / "updates")).select(
        "partition", "offset", "position", "word", "count").collect())
    want = sorted(tuple(r) for r in W.word_count_updates(make_log(spark, rows)).collect())
    assert got == want


def test_observed_metrics_per_micro_batch(spark, tmp_path):
    from keyflow.sources.logs import read_log_stream

    rows = log_rows([("a", "x"), (None, "y"), ("b", None), ("c", "z")])
    src = str(tmp_path / "in")
    _files(spark, rows, src, 2)
    observed, _ = observe_records(read_log_stream(spark, src, max_files_per_trigger=1), "tx")
    q = (
        observed.writeStream.format("parquet").option("path", str(tmp_path / "out"))
        .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    batches = [p["observedMetrics"]["tx"] for p in q.recentProgress if p.get("observedMetrics")]
    assert sum(b["rows"] for b in batches) == 4
    assert sum(b["null_keys"] for b in batches) == 1 and sum(b["null_values"] for b in batches) == 1
    assert spark.read.parquet(str(tmp_path / "out")).count() == 4


class _State:
    """A stand-in for the group state handed to a state function."""

    def __init__(self, value=None):
        self.value = value

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = value


def test_balance_updates_carry_time_and_count_older_records(spark, tmp_path):
    # Made-up transactions of one account; the second file has an older record and no times.
    files = [[(2, 5, None), (1, 1, "2024-01-01T00:00:01Z")], [(0, 5, None), (3, 4, None)]]
    for rows in files:
        rows = [("k", json.dumps({"amount": a} | ({"time": t} if t else {})), 0, offset, T0) for offset, a, t in rows]
        make_log(spark, rows + rows[:1]).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        for q in Q.start_balance_updates_stream(spark, "b", *(str(tmp_path / x) for x in ("in", "out", "ck"))):
            q.awaitTermination()
    got = sorted((r["count"], r["offset"], r["balance"], r["time"].second) for r in spark.read.parquet(str(tmp_path / "out/b/updates")).collect())
    assert got == [(1, 1, 1, 1), (2, 2, 6, 1), (3, 0, 11, 1), (4, 3, 15, 1)]


def test_strict_balances_stop_at_a_bad_record_and_keep_earlier_batches(spark, tmp_path):
    folders = [str(tmp_path / x) for x in ("in", "out", "ck")]
    # Made-up transactions, one file for each batch; the second one has a record without an amount.
    for start, values in ((0, ['{"amount": 1}', '{"amount": 2}']), (5, ['{"amount": 4}', '{"sum": 1}']), (9, ['{"amount": 8}'])):
        make_log(spark, log_rows([("a", v) for v in values], start=start)).coalesce(1).write.mode("append").parquet(folders[0])
    for _ in range(2):
        (query,) = Q.start_balance_stream(spark, "strict", *folders, max_files_per_trigger=1, on_error="fail")
        with pytest.raises(StreamingQueryException, match="bad transaction at partition 0 offset 6: no amount"):
            query.awaitTermination()
        rows = latest_updates(spark, f"{folders[1]}/strict/updates", ["key"]).collect()
        assert [json.loads(r.value) for r in rows] == [{"count": 2, "balance": 3}]


def test_changelog_gets_one_record_per_batch_and_account(spark, tmp_path):
    folders = [str(tmp_path / x) for x in ("in", "out", "ck")]
    # Made-up transactions, one file for each batch, with a copy of an earlier record.
    files = [[("a", 1), ("b", 2), ("a", 3)], [("b", 10)], [("a", 5), ("a", 6)]]
    rows = log_rows([(k, json.dumps({"amount": n})) for part in files for k, n in part])
    for part in (rows[:3], rows[3:4] + rows[:1], rows[4:]):
        make_log(spark, part).coalesce(1).write.mode("append").parquet(folders[0])
        for q in Q.start_balance_changelog_stream(spark, "c", *folders):
            q.awaitTermination()
    got = spark.read.parquet(f"{folders[1]}/c/changelog").orderBy("batch_id", "key").collect()
    assert [(r.batch_id, r.key, r["count"], r.balance, r.time) for r in got] == [
        (0, "a", 2, 4, None), (0, "b", 1, 2, None), (1, "b", 2, 12, None), (2, "a", 4, 15, None)]
    assert {r.day for r in got} == {T0.date()}


def _add(name, old, new):
    return F.coalesce(old, F.lit(0)) + new


def test_merged_batches_count_once_in_any_crash(spark, tmp_path):
    path = str(tmp_path / "t")
    batches = [[("a", 1), ("b", 2)], [("a", 10), ("c", 5)], [("a", 100)]]

    def merge(i):
        merge_updates(path, ["k"], spark.createDataFrame(batches[i], "k string, n long"), i, _add)

    def table():
        return sorted(tuple(r) for r in latest_updates(spark, path, ["k"]).collect())

    merge(0)
    merge(1)
    merge(1)
    assert table() == [("a", 11), ("b", 2), ("c", 5)]
    # A write that stopped half-way leaves a folder without files; the batch comes again.
    (tmp_path / "t" / "batch_id=2" / "_temporary").mkdir(parents=True)
    merge(2)
    merge(0)
    assert table() == [("a", 111), ("b", 2), ("c", 5)]


def test_compacted_log_gives_the_same_table(spark, tmp_path):
    path = str(tmp_path / "log")
    write = update_log_writer(path, keys=["k"], compact_every=3)
    for i in range(8):
        rows = [(f"k{i % 3}", i, False), ("gone", i, i == 5), (f"only{i}", i, False)]
        write(spark.createDataFrame(rows, "k string, v int, deleted boolean").where(F.lit(i < 6) | (F.col("k") != "gone")), i)
    want = {("k0", 6), ("k1", 7), ("k2", 5), *((f"only{i}", i) for i in range(8))}
    assert {tuple(r) for r in latest_updates(spark, path, ["k"]).collect()} == want
    assert {tuple(r) for r in latest_updates(spark, path, ["k"], before=2).collect()} == {("k0", 0), ("k1", 1), ("gone", 1), ("only0", 0), ("only1", 1)}
    plan = latest_updates(spark, path, ["k"])._jdf.queryExecution().executedPlan().toString()
    assert "batch_id" in plan and "> 5" in plan


def test_enrichment_replay_restarts_after_a_crash_in_its_snapshot(spark, tmp_path, monkeypatch):
    users, folders = str(tmp_path / "users"), [str(tmp_path / x) for x in ("in", "out", "ck")]
    # Made-up profiles and purchases.
    make_log(spark, log_rows([("u", "First=Ada"), ("v", "First=Bo"), ("v", None)])).write.parquet(users)
    make_log(spark, log_rows([("u", "pen"), ("v", "ink")])).write.parquet(folders[0])

    def replay():
        Q.start_enrichment_replay(spark, "r", folders[0], users, *folders[1:]).awaitTermination()

    def fail(*args, **kwargs):
        raise RuntimeError("lost")

    # The rows of the snapshot are written, its marker isn't.
    monkeypatch.setattr(type(spark), "createDataFrame", fail)
    with pytest.raises(RuntimeError):
        replay()
    monkeypatch.undo()
    # Stopped while the rows or the marker were being written.
    for half in ("half/_temporary", "current/_temporary"):
        (tmp_path / "ck/r/users" / half).mkdir(parents=True)
    replay()
    make_log(spark, log_rows([("u", "cup")], start=7)).write.mode("append").parquet(folders[0])
    make_log(spark, log_rows([("u", "First=Late")], start=9)).write.mode("append").parquet(users)
    replay()
    got = sorted((r.output, r.offset, r.value) for r in Q.read_enriched(spark, f"{folders[1]}/r").collect())
    ada = [(0, "Purchase=pen,UserInfo=[First=Ada]"), (7, "Purchase=cup,UserInfo=[First=Ada]")]
    assert got == sorted([*(("inner", *x) for x in ada), *(("left", *x) for x in ada), ("left", 1, "Purchase=ink,UserInfo=null")])


def test_seen_offsets_are_kept_as_ranges():
    state, draw = _State(), random.Random(4)
    offsets, seen = [*range(0, 500), *range(600, 900, 3)], set()
    for _ in range(12):
        arrived = draw.choices(offsets, k=300)
        chunks = [pd.DataFrame({"offset": arrived[:100]}), pd.DataFrame({"offset": arrived[100:]})]
        new = [o for frame in unseen((0, 0), iter(chunks), state) for o in frame["offset"]]
        assert sorted(new) == sorted(set(arrived) - seen)
        seen |= set(arrived)
    assert list(unseen((0, 0), iter([pd.DataFrame({"offset": offsets})]), state)) or seen == set(offsets)
    assert len(state.value[0]) == 16 * 101


def test_fan_out_feeds_each_sink_the_same_rows(spark, tmp_path):
    from keyflow.operators.records import fan_out

    df = make_log(spark, log_rows(["a", "b", None]))
    fan_out(df, [
        lambda d: d.write.parquet(str(tmp_path / "all")),
        lambda d: d.where("value is not null").write.parquet(str(tmp_path / "some")),
    ])
    assert spark.read.parquet(str(tmp_path / "all")).count() == 3
    assert spark.read.parquet(str(tmp_path / "some")).count() == 2


def test_live_enrichment_equals_the_asof_join_in_any_order_of_arrival(spark, tmp_path):
    from keyflow.plans.enrichment import asof_enrichment, both_outputs

    draw = random.Random(8)
    # Made-up profile changes and purchases of a few users; times meet now and then.
    at = lambda: T0 + dt.timedelta(seconds=draw.randrange(40))
    users = [(draw.choice("uvw"), draw.choice(["A", "B", "", None]), 0, i, at()) for i in range(40)]
    bought = [(draw.choice(["u", "v", "w", "guest", None]), draw.choice(["pen", "", None]), i % 2, i, at()) for i in range(80)]
    folders = [str(tmp_path / x) for x in ("bought", "users", "out", "ck")]
    for log, rows in ((0, bought[40:]), (1, users[30:]), (0, bought[:45]), (1, users[:10] + users[25:35]), (1, users[10:30])):
        for other in (0, 1):
            make_log(spark, rows if other == log else []).coalesce(1).write.mode("append").parquet(folders[other])
        Q.start_enrichment_stream(spark, "live", *folders).awaitTermination()
    got = sorted(tuple(r) for r in Q.read_live_enrichment(spark, f"{folders[2]}/live").collect())
    want = sorted(tuple(r) for r in both_outputs(asof_enrichment(make_log(spark, bought), make_log(spark, users))).collect())
    assert got == want


def test_vote_state_emits_net_changes_and_skips_replays():
    state = _State(("red", 5, 0, 5))
    votes = pd.DataFrame({"colour": ["red", "blue", "blue", "green", "red"], "ts": [5, 6, 7, 8, 4],
                          "partition": [0] * 5, "offset": [5, 6, 7, 8, 4]})
    out = next(apply_votes(("u",), iter([votes[2:], votes[:2]]), state))
    assert sorted(zip(out["colour"], out["delta"])) == [("blue", 0), ("green", 1), ("red", -1)]
    assert state.value == ("green", 8, 0, 8)


def test_word_updates_lose_nothing_when_older_records_come_later(spark, tmp_path):
    from keyflow.streaming.sinks import all_updates

    src = str(tmp_path / "in")
    # The second file has another partition with older lines.
    make_log(spark, log_rows(["tin rain", "tin"], start=5)).coalesce(1).write.parquet(src)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    Q.start_word_updates_stream(spark, "w", src, out, ck).awaitTermination()
    make_log(spark, log_rows(["tin"], partition=1)).coalesce(1).write.mode("append").parquet(src)
    Q.start_word_updates_stream(spark, "w", src, out, ck).awaitTermination()
    got = sorted((r.word, r["count"]) for r in all_updates(spark, f"{out}/w/updates").collect())
    assert got == [("rain", 1), ("tin", 1), ("tin", 2), ("tin", 3)]


def test_a_new_name_replays_into_its_own_output(spark, tmp_path):
    src, out, ck = (str(tmp_path / x) for x in ("in", "out", "ck"))
    make_log(spark, log_rows(["a", None])).write.parquet(src)
    for name in ("first", "second"):
        for q in Q.start_word_count_stream(spark, name, src, out, ck):
            q.awaitTermination()
        make_log(spark, log_rows(["a"], start=9)).write.mode("append").parquet(src)
    assert [r["count"] for r in latest_updates(spark, f"{out}/second/updates", ["word"]).collect()] == ["2"]
    assert spark.read.parquet(f"{out}/second/quarantine").count() == 1


def test_wall_clock_balances_keep_their_time_over_restarts(spark, tmp_path):
    # Made-up transactions; only "a" gets another one before the restart.
    folder, found = str(tmp_path / "in"), []
    for offset, keys in ((0, ["a", "b"]), (10, ["a"])):
        rows = log_rows([(key, '{"amount": 5, "time": "2020-01-01T00:00:00Z"}') for key in keys], start=offset)
        make_log(spark, rows).write.mode("append").parquet(folder)
        for q in Q.start_balance_stream(spark, "clock", folder, str(tmp_path / "out"), str(tmp_path / "ck"), wall_clock=True):
            q.awaitTermination()
        found.append({r.key: json.loads(r.value) for r in latest_updates(spark, str(tmp_path / "out/clock/updates"), ["key"]).collect()})
    assert found[0]["b"] == found[1]["b"] and found[0]["a"]["time"] < found[1]["a"]["time"]
    assert found[1]["a"]["count"] == 2 and found[1]["a"]["balance"] == 10 and found[0]["a"]["time"] > "2026"


def test_history_of_arrivals_stays_whole_when_stretches_are_stored_together(spark, tmp_path):
    from keyflow.streaming.sinks import add_to_history

    for n in (0, 1, 2, 3, 4, 4, 5, 6, 6, 7):  # Some batches come twice, as after a crash.
        history = add_to_history(spark.range(n, n + 1), n, str(tmp_path / "h"), every=3)
        assert sorted(r.id for r in history.collect()) == list(range(n + 1))
    assert not any("/batches/5/" in f for f in history.inputFiles())


def test_live_enrichment_runs_no_python_for_each_user(spark, tmp_path):
    bought, users, out, ck = (str(tmp_path / x) for x in ("bought", "users", "out", "ck"))
    # Made-up purchase and profile.
    make_log(spark, [("u", "pen", 0, 0, T0)]).write.parquet(bought)
    make_log(spark, [("u", "A", 0, 0, T0)]).write.parquet(users)
    query = Q.start_enrichment_stream(spark, "live", bought, users, out, ck)
    query.awaitTermination()
    assert not query.lastProgress["stateOperators"]
    assert {r.value for r in Q.read_live_enrichment(spark, f"{out}/live").collect()} == {"Purchase=pen,UserInfo=[A]"}


def test_votes_of_many_users_change_counts_like_those_of_each():
    from keyflow.streaming.state import apply_votes_of_many

    draw = random.Random(5)
    # Made-up votes of a few users in three micro-batches; some arrive again.
    votes = pd.DataFrame([(draw.choice("abcdef"), draw.choice(["red", "green", "blue"]), i // 2, 0, i) for i in range(60)],
                         columns=["user", "colour", "ts", "partition", "offset"])
    together, each, found, want = _State(None), {u: _State(None) for u in "abcdef"}, {}, {}
    for batch in (votes[:15], votes[10:40], votes[40:]):
        for out in apply_votes_of_many((0,), iter([batch[5:], batch[:5]]), together):
            for colour, delta in zip(out["colour"], out["delta"]):
                found[colour] = found.get(colour, 0) + delta
        for user, state in each.items():
            for out in apply_votes((user,), iter([batch[batch["user"] == user]]), state):
                for colour, delta in zip(out["colour"], out["delta"]):
                    want[colour] = want.get(colour, 0) + delta
        assert found == want


def test_answers_that_no_change_can_touch_are_not_worked_out_again(spark, tmp_path, monkeypatch):
    from keyflow.operators import joins

    asked, asof_join = [], joins.asof_join

    def counted(records, *args, **options):
        asked.append(records.count())
        return asof_join(records, *args, **options)

    monkeypatch.setattr(joins, "asof_join", counted)
    folders = [str(tmp_path / x) for x in ("bought", "users", "out", "ck")]
    at = lambda minute: T0 + dt.timedelta(minutes=minute)
    # Made-up purchases and profiles of one user: first both, then a later purchase alone, then a change between the purchases.
    bought = [[("u", "pen", 0, i, at(i)) for i in range(5)], [("u", "cup", 0, 9, at(9))], []]
    users = [[("u", "A", 0, 0, at(0))], [], [("u", "B", 0, 1, at(4))]]
    for rows in zip(bought, users):
        for folder, log in zip(folders, rows):
            make_log(spark, log).coalesce(1).write.mode("append").parquet(folder)
        Q.start_enrichment_stream(spark, "live", *folders).awaitTermination()
    assert asked == [5, 1, 2]
    got = {(r.offset, r.value) for r in Q.read_live_enrichment(spark, f"{folders[2]}/live").collect()}
    assert got == {(i, f"Purchase=pen,UserInfo=[{'B' if i == 4 else 'A'}]") for i in range(5)} | {(9, "Purchase=cup,UserInfo=[B]")}


def test_payloads_are_decoded_before_copies_are_dropped(spark, tmp_path):
    folders = [str(tmp_path / x) for x in ("in", "out", "ck")]
    # Made-up transactions: a time far ahead, none, and a bad record; one comes twice.
    values = ['{"amount": 9007199254740993, "time": "9998-01-01T00:00:00.000001Z"}', '{"amount": 1}', "{"]
    rows = log_rows([("a", v) for v in values])
    make_log(spark, rows + rows[:1]).write.parquet(folders[0])
    changelog, quarantine = Q.start_balance_changelog_stream(spark, "c", *folders)
    changelog.awaitTermination()
    quarantine.awaitTermination()
    plan = changelog._jsq.explainInternal(False)
    assert plan.index("FlatMapGroupsInPandasWithState") < plan.index("from_json")
    got = spark.read.parquet(f"{folders[1]}/c/changelog").select("count", "balance", F.unix_micros("time"))
    assert [tuple(r) for r in got.collect()] == [(2, 9007199254740994, 253339228800000001)]
    assert spark.read.parquet(f"{folders[1]}/c/quarantine").count() == 1
