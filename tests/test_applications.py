"""All pipelines over one feed of topics: stream and batch give the same records, whoever writes them."""

from __future__ import annotations

import datetime as dt
import random

from logrows import T0

from keyflow.plans import applications as A
from keyflow.streaming.applications import current_records, start_applications

FEED = "topic string, key binary, value binary, partition int, offset long, timestamp timestamp"


def _feed():
    """Made-up records of five topics, bad ones, deletes and copies included."""
    draw = random.Random(6)
    values = {
        A.LINES: ["Rain, rain", "tin roof", "", " é", None],
        A.VOTES: ["ada,red", "ada,blue", "bo,green", "bo,red", "bo,pink", "cy,", None],
        A.PAYMENTS: ['{"amount": 3}', '{"amount": "4", "time": "2024-05-01T00:00:00Z"}', "{", None],
        A.PROFILES: ["First=Ada", "", None],
        A.ORDERS: ["pen", "cup", None],
    }
    rows = []
    for topic, texts in values.items():
        for i in range(60):
            text = draw.choice(texts)
            rows.append((topic, draw.choice([b"u", b"v", b"w", None]), None if text is None else text.encode(), 0, i,
                         T0 + dt.timedelta(seconds=draw.randrange(600))))
    return rows + rows[::9]


def _run(spark, tmp_path, parts, write=None):
    for part in parts:
        spark.createDataFrame(part, FEED).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        feed = spark.readStream.schema(FEED).parquet(str(tmp_path / "in"))
        start_applications(feed, "all", str(tmp_path / "out"), str(tmp_path / "ck"), write).awaitTermination()


def test_stream_in_any_order_equals_batch(spark, tmp_path):
    rows = _feed()
    mixed = random.Random(1).sample(rows, len(rows))
    _run(spark, tmp_path, [mixed[:150], mixed[150:], rows[:30]])
    feed = spark.createDataFrame(rows, FEED)
    want = sorted((r.topic, bytes(r.key), bytes(r.value)) for r in A.output_records(feed).collect())
    assert sorted((r.topic, bytes(r.key), bytes(r.value)) for r in current_records(spark, str(tmp_path / "out/all")).collect()) == want
    assert len({topic for topic, *_ in want}) == 7
    bad = sorted(tuple(r) for r in A.feed_quarantine(feed).collect())
    stored = spark.read.parquet(str(tmp_path / "out/all/quarantine")).select("topic", "partition", "offset", "reason")
    assert bad and sorted(tuple(r) for r in stored.collect()) == bad


def test_any_writer_gets_the_changed_records(spark, tmp_path):
    handed = {}

    def write(df, batch_id):
        handed[batch_id] = {(r.topic, bytes(r.key), r.value and bytes(r.value), r.deleted) for r in df.collect()}

    at = lambda topic, key, value, offset: (topic, key, value, 0, offset, T0)
    _run(spark, tmp_path, [
        [at(A.ORDERS, b"u", b"pen", 0), at(A.PROFILES, b"u", b"Ada", 0), at(A.LINES, None, b"a b", 0)],
        [at(A.PROFILES, b"u", None, 1), at(A.LINES, None, b"b", 1)],
    ], write)
    text = b"Purchase=pen,UserInfo=[Ada]"
    gone = b"Purchase=pen,UserInfo=null"
    one = (1).to_bytes(8, "big")
    assert handed[0] == {(A.ENRICHED, b"u", text, False), (A.ENRICHED_ALL, b"u", text, False),
                         *((A.WORDS, w, b"1", False) for w in (b"a", b"b")), *((A.WORDS_LONG, w, one, False) for w in (b"a", b"b"))}
    assert handed[1] == {(A.ENRICHED, b"u", gone, True), (A.ENRICHED_ALL, b"u", gone, False),
                         (A.WORDS, b"b", b"2", False), (A.WORDS_LONG, b"b", (2).to_bytes(8, "big"), False)}


def test_topics_are_read_apart_and_adaptively(spark, tmp_path):
    seen = []
    rows = _feed()
    _run(spark, tmp_path, [rows], lambda df, batch_id: seen.append(df.sparkSession.conf.get("spark.sql.adaptive.enabled")))
    assert seen == ["true"]
    kept = {p.name for p in (tmp_path / "out/all/feed/batch_id=0").iterdir() if p.is_dir()}
    assert kept == {f"topic={topic}" for topic in A.INPUT_TOPICS}
