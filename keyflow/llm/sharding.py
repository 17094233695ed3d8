"""Deal records into shards of near equal size through fixed virtual slots.

The hash of a record's key names one of a few thousand slots, for good. A small map
sends slots to shards. It is the only thing that changes: to rebalance, or to add or
remove shards, some slots get another shard and the edited map is stored as a new
version, so only the records of those slots move. Older versions stay readable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.session import materialize

#: Far more than shards, so that single slots are small; the map has one row for each.
SLOTS = 4096
_VERSION = "version"


def slot_of(key: Column | str, slots: int = SLOTS) -> Column:
    """The virtual slot of a key (null is a key like any other)."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def even_map(shards: int, slots: int = SLOTS) -> list[int]:
    """A first map, made without knowing any sizes: the shard of every slot."""
    return [slot % shards for slot in range(slots)]


def rebalance(shard_of: list[int], sizes: list[int], shards: int) -> list[int]:
    """Edit a map until the fullest shard has no slot left whose move to the emptiest one helps.

    Slots of shards that no longer exist move first. Of the slots that could move, the
    one closest to half of the difference goes, so few have to.
    """
    slots_in: list[set[int]] = [set() for _ in range(shards)]
    loads = [0] * shards
    homeless = []
    for slot, shard in enumerate(shard_of):
        if shard < shards:
            slots_in[shard].add(slot)
            loads[shard] += sizes[slot]
        else:
            homeless.append(slot)
    edited = list(shard_of)

    def move(slot: int, target: int) -> None:
        slots_in[target].add(slot)
        loads[target] += sizes[slot]
        edited[slot] = target

    for slot in sorted(homeless, key=lambda s: (-sizes[s], s)):
        move(slot, loads.index(min(loads)))
    while True:
        full, empty = loads.index(max(loads)), loads.index(min(loads))
        gap = loads[full] - loads[empty]
        helpful = [s for s in slots_in[full] if 0 < sizes[s] < gap]
        if not helpful:
            return edited
        slot = min(helpful, key=lambda s: (abs(2 * sizes[s] - gap), s))
        slots_in[full].remove(slot)
        loads[full] -= sizes[slot]
        move(slot, empty)


def map_versions(spark: SparkSession, folder: str) -> DataFrame | None:
    """All stored versions of a map (``version``, ``slot``, ``shard``), or None before the first."""
    try:
        return spark.read.schema("slot int, shard int, version int").parquet(folder)
    except Exception as error:
        if getattr(error, "getCondition", lambda: None)() == "PATH_NOT_FOUND":
            return None
        raise


def read_map(spark: SparkSession, folder: str, version: int | None = None) -> tuple[int, list[int]]:
    """A version of the map in ``folder``, the latest unless one is named; (0, []) where there is none."""
    stored = map_versions(spark, folder)
    if stored is None:
        return 0, []
    number = version or stored.agg(F.max(_VERSION)).first()[0]
    rows = stored.where(F.col(_VERSION) == F.lit(number)).orderBy("slot").collect()
    return (number, [r["shard"] for r in rows]) if rows else (0, [])


def store_map(spark: SparkSession, folder: str, shard_of: list[int]) -> int:
    """Store an edited map as the next version and return its number.

    One editor at a time. A version that a failed write left without rows is written again.
    """
    number = read_map(spark, folder)[0] + 1
    rows = spark.createDataFrame(list(enumerate(shard_of)), "slot int, shard int")
    rows.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{_VERSION}={number}")
    return number


def deal(records: DataFrame, shards: int, map_folder: str, slots: int = SLOTS) -> DataFrame:
    """Place records in ``shards`` shards of near equal size, by the map in ``map_folder``.

    ``records`` has ``key`` (what is hashed; it should tell records apart), ``size`` (a
    long; null counts as 0) and ``row``, a struct to carry along. The latest map is
    edited for the sizes found and stored if that changed it; without one, it starts from
    an even map. Returns ``row``, ``size``, ``virtual_slot``, ``shard`` and ``place``,
    which counts the records of a shard from 0, in the order of slots and keys.

    Records with equal keys share a slot. No records give no rows, and an even map.
    """
    spark = records.sparkSession
    slotted = materialize(
        records.select("row", "key", F.coalesce("size", F.lit(0)).cast("long").alias("size"), slot_of("key", slots).alias("virtual_slot")),
        "slotted")
    found = {r["virtual_slot"]: r for r in slotted.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    version, current = read_map(spark, map_folder)
    if version and len(current) != slots:
        raise ValueError(f"the map in {map_folder} has {len(current)} slots, not {slots}")
    edited = rebalance(current or even_map(shards, slots), [found[s]["size"] if s in found else 0 for s in range(slots)], shards)
    if edited != current:
        store_map(spark, map_folder, edited)
    filled, starts = [0] * shards, []
    for slot, shard in enumerate(edited):
        starts.append((slot, shard, filled[shard]))
        filled[shard] += found[slot]["n"] if slot in found else 0
    # One row for each slot, whatever the number of records.
    homes = F.broadcast(spark.createDataFrame(starts, "virtual_slot int, shard int, _start long"))
    in_slot = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("key", "size"))
    return slotted.withColumn("_n", in_slot).join(homes, "virtual_slot").select(
        "row", "size", "virtual_slot", "shard", (F.col("_start") + F.col("_n") - 1).alias("place"))


def write_shards(placed: DataFrame, folder: str) -> None:
    """Write the rows of :func:`deal` with one folder ``shard=<n>`` for every shard, each in slot order."""
    placed.repartitionByRange("shard", "virtual_slot").sortWithinPartitions("shard", "place").select(
        "row", "virtual_slot", "place", "shard").write.partitionBy("shard").parquet(folder)
