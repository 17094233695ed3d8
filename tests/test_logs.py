"""Log jobs and bounded-memory summaries on small made-up logs and on the sample tables."""

from __future__ import annotations

import collections
import random

from pyspark.sql import functions as F

from logrows import log_rows, make_log
from keyflow.operators.sketches import approx_distinct, heavy_hitters
from keyflow.plans import logs as L


def test_publish_keeps_key_order_with_dense_offsets(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    out = L.log_publish_from(spark, folder).collect()
    by_partition = collections.defaultdict(list)
    for r in out:
        assert 0 <= r.partition < 4
        by_partition[r.partition].append(r.offset)
    for offsets in by_partition.values():
        assert sorted(offsets) == list(range(len(offsets)))
    partitions_of_key = collections.defaultdict(set)
    for r in out:
        partitions_of_key[r.key].add(r.partition)
    assert all(len(p) == 1 for p in partitions_of_key.values())
    from keyflow.sources.logs import log_table

    src = log_table(spark, folder, "user_changes").where("key is not null").select("key", "value", "offset").distinct()
    original = {(r.key, r.value, r.offset) for r in src.collect()}
    assert len(out) == len(original)


def test_count_log_decoding(spark):
    # Made-up binary count records: valid, negative, delete, bad length.
    rows = [
        (b"a", (5).to_bytes(8, "big", signed=True)), (b"b", (-2).to_bytes(8, "big", signed=True)),
        (b"a", None), (b"c", b"12"), (b"", (1).to_bytes(8, "big", signed=True)),
    ]
    log = make_log(spark, log_rows(rows), binary=True)
    assert {(r.word, r["count"]) for r in L.count_changelog_current(log).collect()} == {("b", -2), ("", 1)}
    text = {r.offset: (r.key, r.value) for r in L.count_log_to_text(log).collect()}
    assert text == {0: ("a", "5"), 1: ("b", "-2"), 2: ("a", None), 4: ("", "1")}
    inspect = {r.offset: (r["count"], r.value_bytes) for r in L.log_inspect(log).collect()}
    assert inspect[3] == (None, 2)


def test_heavy_hitters_guarantees(spark):
    rnd = random.Random(7)
    items = [f"w{int(rnd.paretovariate(0.5))}" for _ in range(60_000)]
    df = spark.createDataFrame([(w,) for w in items], "w string").repartition(6)
    true = collections.Counter(items)
    n, capacity = len(items), 1500
    assert len(true) > capacity
    got = {r.item: r.estimate for r in heavy_hitters(df, "w", support=0.004, capacity=capacity).collect()}
    assert {w for w, c in true.items() if c >= 0.004 * n} <= set(got)
    for w, est in got.items():
        assert true[w] <= est <= true[w] + 2.7 / capacity * n


def test_approx_distinct_within_two_percent(spark):
    df = spark.range(0, 50_000).select((F.col("id") % 20_000).cast("string").alias("w"))
    est = approx_distinct(df, "w").first()["distinct"]
    assert abs(est - 20_000) <= 0.02 * 20_000


def test_written_log_partitions_are_ordered_sequences(spark, tmp_path):
    import glob

    import pyarrow.parquet as pq

    from keyflow.sources.logs import write_log

    # Made-up changelog: one hot key and a few others.
    rows = [("hot" if i % 3 else f"k{i % 7}", f"v{i}") for i in range(300)]
    published = L.publish_log(make_log(spark, log_rows(rows)).repartition(5), 2, order=["offset", "partition"])
    write_log(published, str(tmp_path / "log"), "overwrite")
    for folder in sorted(glob.glob(str(tmp_path / "log" / "partition=*"))):
        offsets = []
        for f in sorted(glob.glob(f"{folder}/*.parquet")):
            offsets += pq.read_table(f, columns=["offset"]).column("offset").to_pylist()
        assert offsets == list(range(len(offsets)))
