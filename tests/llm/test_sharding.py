"""Virtual slots: even shards, gapless places, and maps whose edits move little."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from keyflow.llm import sharding

RECORDS = "id long, size long, shard string"


def _records(df):
    """Records whose own columns have the names of the result's columns."""
    return df.select(F.struct("*").alias("row"), F.struct("id", "shard").alias("key"), "size")


def _sizes(rows):
    loads = Counter()
    for r in rows:
        loads[r["shard"]] += r["size"]
    return loads


def test_shards_are_even_and_places_gapless(spark, tmp_path):
    rows = [(i, 10 + i * i % 5000, "x") for i in range(4000)]
    rows += [(None, None, None), (7, 59, "x"), (7, 59, "x"), (5000, 40_000, None)]
    got = sharding.deal(_records(spark.createDataFrame(rows, RECORDS)), 12, str(tmp_path / "map")).collect()
    assert sorted(map(repr, (tuple(r["row"]) for r in got))) == sorted(map(repr, rows))
    places = defaultdict(list)
    for r in got:
        places[r["shard"]].append(r["place"])
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    loads = _sizes(got)
    mean = sum(loads.values()) / 12
    assert len(loads) == 12 and all(abs(load - mean) < mean / 100 for load in loads.values())


def test_new_shard_takes_slots_and_others_exchange_few(spark, tmp_path):
    records = _records(spark.range(3000).select("id", (F.col("id") % 97 + 3).alias("size"), F.lit("").alias("shard")))
    folder = str(tmp_path / "map")
    before = {r["row"]["id"]: r["shard"] for r in sharding.deal(records, 5, folder).collect()}
    again = {r["row"]["id"]: r["shard"] for r in sharding.deal(records, 5, folder).collect()}
    assert again == before and sharding.read_map(spark, folder)[0] == 1
    after = {r["row"]["id"]: r["shard"] for r in sharding.deal(records, 6, folder).collect()}
    moved = [i for i in before if before[i] != after[i]]
    assert sum(after[i] == 5 for i in moved) > 0.95 * len(moved) and len(moved) < 3000 / 6 * 1.2
    number, latest = sharding.read_map(spark, folder)
    assert number == 2 and set(latest) == set(range(6))
    assert set(sharding.read_map(spark, folder, version=1)[1]) == set(range(5))


def test_removed_shards_hand_over_their_slots():
    current = sharding.even_map(4, 64)
    edited = sharding.rebalance(current, [1] * 64, 3)
    assert set(edited) == {0, 1, 2} and max(Counter(edited).values()) <= 22
    assert all(new == old for new, old in zip(edited, current) if old < 3)


def test_no_records(spark, tmp_path):
    empty = _records(spark.createDataFrame([], RECORDS))
    assert sharding.deal(empty, 3, str(tmp_path / "map")).count() == 0


def test_written_shards_hold_all_rows_in_order(spark, tmp_path):
    records = _records(spark.range(500).select("id", F.lit(9).cast("long").alias("size"), F.lit("a").alias("shard")))
    placed = sharding.deal(records, 4, str(tmp_path / "map"))
    sharding.write_shards(placed, str(tmp_path / "shards"))
    read = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted((r["row"]["id"], r["shard"], r["place"]) for r in read.collect()) == sorted(
        (r["row"]["id"], r["shard"], r["place"]) for r in placed.collect())
