"""Tables defined by changelogs: latest value per key, compaction, re-grouping.

A changelog is a log of upserts in which a null value deletes its key. The
current table keeps, per key, the record that comes last in the given order,
and only then drops deletes (dropping them first would revive older values).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """The last record of each non-null key in ``order``, with ``columns`` kept.

    A single aggregation: ``max_by`` over the order struct, partially
    aggregated map-side, so a key holding many records costs no more than a
    key holding one.
    """
    order_struct = F.struct(*[F.col(c) for c in order])
    kept = [c for c in columns if c != key]
    latest = F.max_by(F.struct(*[F.col(c) for c in kept]), order_struct).alias("_latest")
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(latest)
        .select(key, *[F.col(f"_latest.{c}").alias(c) for c in kept])
    )


def table_latest(
    df: DataFrame,
    key: str = "key",
    order: Sequence[str] = ("offset",),
    columns: Sequence[str] = ("key", "value", "partition", "offset", "timestamp"),
    keep_deletes: bool = False,
) -> DataFrame:
    """Read a changelog as a table: latest record per key, deleted keys removed.

    With ``keep_deletes`` the tombstones stay (a compacted changelog).
    """
    latest = latest_per_key(df, key, order, columns)
    if keep_deletes:
        return latest
    return latest.where(F.col("value").isNotNull())


def log_compact(df: DataFrame, key: str = "key", order: Sequence[str] = ("offset",)) -> DataFrame:
    """Shrink a changelog to the last record per key, tombstones included, envelope unchanged."""
    return table_latest(df, key, order, keep_deletes=True)


def signed_changes(
    df: DataFrame,
    entity: str,
    group: str,
    order: Sequence[str],
) -> DataFrame:
    """Re-group a table: each change of an entity's group leaves the old group and joins the new.

    ``df`` holds the upserts of the table (``entity``, ``group`` and the order
    columns). The result has one row per (change, affected group) with
    ``delta`` -1 for the group left and +1 for the group joined (0 when the
    group does not change), keeping the order columns so that counts can be
    replayed. The previous group of each change comes from a per-entity
    running ``last`` that stays bounded for entities with many changes.
    """
    from keyflow.operators.aggregates import running_aggregate

    with_prev = running_aggregate(
        df, keys=[entity], order=order, aggs=[("_previous", "last", group)], inclusive=False
    )
    prev = F.col("_previous")
    new = F.col(group)
    changes = F.when(prev.isNull(), F.array(F.struct(new.alias("g"), F.lit(1).alias("d")))).when(
        prev == new, F.array(F.struct(new.alias("g"), F.lit(0).alias("d")))
    ).otherwise(
        F.array(F.struct(prev.alias("g"), F.lit(-1).alias("d")), F.struct(new.alias("g"), F.lit(1).alias("d")))
    )
    others = [c for c in df.columns if c != group]
    return with_prev.select(*others, F.inline(changes)).withColumnRenamed("g", group).withColumnRenamed(
        "d", "delta"
    )


def table_count(df: DataFrame, entity: str, group: str, order: Sequence[str], keep_zero: bool = True) -> DataFrame:
    """Current number of entities per group; a group that everyone left keeps count 0.

    Equivalent to summing the signed changes, but computed in one scan from each
    entity's final group and the set of groups it ever held. The set of one entity
    must fit a row, as it does where groups are few.
    """
    if not keep_zero:
        return latest_per_key(df, entity, order, [entity, group]).groupBy(group).agg(F.count(F.lit(1)).alias("count"))
    order_struct = F.struct(*[F.col(c) for c in order])
    held = df.where(F.col(entity).isNotNull()).groupBy(entity).agg(
        F.max_by(group, order_struct).alias("_final"), F.collect_set(group).alias("_ever")
    )
    return held.select("_final", F.explode("_ever").alias(group)).groupBy(group).agg(
        F.count_if(F.col(group) == F.col("_final")).alias("count")
    )
