"""Aggregations over keyed records: counts, folds and running (per-record) aggregates.

``running_aggregate`` is the workhorse for every "emit each intermediate value"
job. A plain ``Window.partitionBy(key).orderBy(seq)`` sends all records of a key
to one task, which breaks when a key holds a large share of the log. Instead
the records are cut into ordered chunks of bounded size with a range exchange
on the order; windows run per ``(chunk, key)``; per-chunk totals of each key are
combined over the earlier chunks (at most one row per chunk and key); and the
two are joined back. The chunk-tagged records are written once to the
checkpoint folder, which makes the chunking identical for both branches and
durable against executor loss. Every task then handles a bounded slice, whatever the key
distribution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.session import materialize, shuffle_partitions

_KINDS = ("count", "sum", "max", "min", "last")

#: Rows of one key that a single task still orders by itself.
FREQUENT = 1_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _local(kind: str, col: Column, frame) -> Column:
    if kind == "count":
        return F.count(col).over(frame)
    if kind == "sum":
        return F.sum(col).over(frame)
    if kind == "max":
        return F.max(col).over(frame)
    if kind == "min":
        return F.min(col).over(frame)
    return F.last(col, ignorenulls=True).over(frame)


def _total(kind: str, col: Column, order_struct: Column, descending: bool) -> Column:
    if kind == "count":
        return F.count(col)
    if kind == "sum":
        return F.sum(col)
    if kind == "max":
        return F.max(col)
    if kind == "min":
        return F.min(col)
    pick = F.min_by if descending else F.max_by
    return pick(col, F.when(col.isNotNull(), order_struct))


def _prefix(kind: str, col: Column, frame) -> Column:
    if kind in ("count", "sum"):
        return F.sum(col).over(frame)
    if kind == "max":
        return F.max(col).over(frame)
    if kind == "min":
        return F.min(col).over(frame)
    return F.last(col, ignorenulls=True).over(frame)


def _combine(kind: str, before: Column, local: Column) -> Column:
    if kind == "count":
        return F.coalesce(before, F.lit(0)) + F.coalesce(local, F.lit(0))
    if kind == "sum":
        return F.when(
            before.isNull() & local.isNull(), F.lit(None)
        ).otherwise(F.coalesce(before, F.lit(0)) + F.coalesce(local, F.lit(0)))
    if kind == "max":
        return F.greatest(before, local)
    if kind == "min":
        return F.least(before, local)
    return F.coalesce(local, before)


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggs: Sequence[tuple[str, str, Column | str]],
    inclusive: bool = True,
    descending: bool = False,
    chunks: int | None = None,
    key_totals: Sequence[tuple[str, str, Column | str]] = (),
) -> DataFrame:
    """Per-record running aggregates of each key, in the order of ``order``.

    ``aggs`` holds ``(output name, kind, column)`` with kind ``count``, ``sum``,
    ``max``, ``min`` or ``last`` (last non-null value). ``inclusive`` includes
    the current record; otherwise only strictly earlier ones count.
    ``descending`` walks the order backwards (for "next" values). ``order``
    must be unique within a key so that the result is deterministic, and
    ``keys`` must not be null. ``key_totals`` (kinds ``count``, ``sum``, ``max``,
    ``min``) are aggregates over all records of the key, attached to each row
    from the same per-chunk totals.
    """
    for _, kind, _col in [*aggs, *key_totals]:
        if kind not in _KINDS:
            raise ValueError(f"unknown running aggregate {kind!r}")
    n = chunks or shuffle_partitions(df.sparkSession)
    keys = list(keys)
    sort_cols = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    order_struct = F.struct(*[F.col(c) for c in order])

    # The chunk id is the range partition a record lands in. The tagged rows
    # are written once, so the local windows and the chunk totals below see
    # the same chunks (two range exchanges could sample different bounds).
    # The input is kept only while the chunks are written: the range exchange
    # samples it in one job and shuffles it in another, which would otherwise
    # compute the upstream plan twice.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ranged = materialize(
            kept.repartitionByRange(n, *sort_cols).withColumn("_chunk", F.spark_partition_id()), "chunks"
        )
    finally:
        kept.unpersist()
    part = ["_chunk", *keys]
    local_frame = (
        Window.partitionBy(*part)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    )
    local = ranged.withColumns(
        {f"_local_{name}": _local(kind, _c(col), local_frame) for name, kind, col in aggs}
    )

    totals = ranged.groupBy(*part).agg(
        *[_total(kind, _c(col), order_struct, descending).alias(f"_total_{name}") for name, kind, col in aggs],
        *[_total(kind, _c(col), order_struct, descending).alias(f"_all_{name}") for name, kind, col in key_totals],
    )
    before_frame = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    whole_key = Window.partitionBy(*keys)
    prefix = totals.select(
        *part,
        *[_prefix(kind, F.col(f"_total_{name}"), before_frame).alias(f"_before_{name}") for name, kind, _ in aggs],
        *[_prefix(kind, F.col(f"_all_{name}"), whole_key).alias(name) for name, kind, _ in key_totals],
    )

    joined = local.join(prefix, on=part, how="left")
    results = [
        _combine(kind, F.col(f"_before_{name}"), F.col(f"_local_{name}")).alias(name)
        for name, kind, _ in aggs
    ]
    return joined.select(*[F.col(c) for c in df.columns], *results, *[F.col(name) for name, _, _ in key_totals])


def running_by_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    aggs: Sequence[tuple[str, str, Column | str]],
    inclusive: bool = True,
    descending: bool = False,
    key_totals: Sequence[tuple[str, str, Column | str]] = (),
    counted: DataFrame | None = None,
    frequent: int = FREQUENT,
) -> DataFrame:
    """:func:`running_aggregate` that cuts only frequent keys into chunks.

    The rows of every other key are ordered in one task, so they move once and are not
    written in between. Keys with more than ``frequent`` rows are found by counting
    first, in ``df`` or, where that is costly to compute, in ``counted``, which has at least its rows.
    """
    rows = (df if counted is None else counted).groupBy(key).count()
    often = [r[0] for r in rows.where((F.col("count") > frequent) & F.col(key).isNotNull()).select(key).collect()]
    is_frequent = F.coalesce(F.col(key).isin(often), F.lit(False))
    ordered = Window.partitionBy(key).orderBy(*[F.col(c).desc() if descending else F.col(c).asc() for c in order])
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    plain = (df.where(~is_frequent) if often else df).select(
        "*",
        *[_local(kind, _c(col), so_far).alias(name) for name, kind, col in aggs],
        *[_local(kind, _c(col), whole).alias(name) for name, kind, col in key_totals],
    )
    if not often:
        return plain
    return plain.unionByName(
        running_aggregate(df.where(is_frequent), [key], order, aggs, inclusive, descending, key_totals=key_totals))
