"""Joins of a record stream with a table built from a changelog.

``lookup_join`` matches every record against the final table (a replicated
lookup table). ``asof_join`` matches every record against the version of the
table in force when the record arrived: the latest change at or before it,
where a change applies before a record with the same time. ``interval_join`` does the same for
versions that carry the interval in which they were in force.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.aggregates import FREQUENT, running_by_key

# Tables up to this estimated size are replicated to every task instead of shuffled.
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """An upper estimate of a DataFrame's in-memory size, measured with one aggregation."""
    sizes = []
    for field in df.schema.fields:
        name = field.dataType.typeName()
        if name in ("string", "binary"):
            sizes.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)) + F.lit(16))
        else:
            sizes.append(F.lit(16))
    row_bytes = sizes[0]
    for s in sizes[1:]:
        row_bytes = row_bytes + s
    total = df.agg(F.sum(row_bytes + F.lit(32)).alias("b")).first()["b"]
    return int(total or 0)


def replicated(table: DataFrame, limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """The table with a broadcast hint when its measured size is within ``limit``.

    Past the limit the hint is left off and Spark shuffles both sides (with
    adaptive execution splitting skewed keys), so a table that outgrows
    executor memory still joins.
    """
    if estimated_bytes(table) <= limit:
        return F.broadcast(table)
    return table


def lookup_join(
    records: DataFrame,
    table: DataFrame,
    record_key: str,
    table_key: str,
    how: str = "left",
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Look each record up in the table by key; ``how`` is ``"inner"`` or ``"left"``."""
    right = replicated(table, broadcast_limit)
    return records.join(right, records[record_key] == right[table_key], how)


def asof_join(
    records: DataFrame,
    changes: DataFrame,
    key: str,
    time: str,
    record_tiebreak: Sequence[str],
    change_tiebreak: Sequence[str],
    change_columns: Sequence[str],
    frequent: int = FREQUENT,
) -> DataFrame:
    """Attach to each record the change of its key in force at the record's time.

    The version in force is the change with the greatest ``(time, tiebreak)``
    among those at or before the record's time; on equal times the change
    applies first. The result has the record's columns plus ``version``, a
    struct of ``change_columns`` (null when the key had no change yet); a
    delete shows as a version whose value is null.

    Records and changes are merged into one ordered sequence per key and the last change
    is carried forward, so no pairs are formed. A key with more than ``frequent`` rows is
    cut into chunks and never lands in a single task.
    """
    ties = max(len(record_tiebreak), len(change_tiebreak))

    def tie(cols: Sequence[str], i: int):
        return F.col(cols[i]).cast("long") if i < len(cols) else F.lit(None).cast("long")

    version = F.struct(*[F.col(c) for c in change_columns])
    version_type = changes.select(version.alias("v")).schema["v"].dataType
    types = {f.name: f.dataType for f in records.schema.fields}
    # What orders a record is moved once, not again among its other columns.
    placed = {key: "_k", time: "_t"} | {c: f"_tb{i}" for i, c in enumerate(record_tiebreak)}
    others = [c for c in records.columns if c not in placed]
    merged = records.select(
        F.col(key).alias("_k"),
        F.col(time).alias("_t"),
        F.lit(1).alias("_side"),
        *[tie(record_tiebreak, i).alias(f"_tb{i}") for i in range(ties)],
        F.lit(None).cast(version_type).alias("_v"),
        *[F.col(c).alias(f"_r_{c}") for c in others],
    ).unionByName(
        changes.select(
            F.col(key).alias("_k"),
            F.col(time).alias("_t"),
            F.lit(0).alias("_side"),
            *[tie(change_tiebreak, i).alias(f"_tb{i}") for i in range(ties)],
            version.alias("_v"),
            *[F.lit(None).cast(types[c]).alias(f"_r_{c}") for c in others],
        )
    )
    walked = running_by_key(
        merged, "_k", ["_t", "_side", *[f"_tb{i}" for i in range(ties)]], [("version", "last", "_v")],
        key_totals=[("key_changes", "count", "_v")], frequent=frequent)
    return walked.where(F.col("_side") == 1).select(
        *[(F.col(placed[c]).cast(types[c]) if c in record_tiebreak else F.col(placed.get(c, f"_r_{c}"))).alias(c) for c in records.columns],
        "version", F.coalesce("key_changes", F.lit(0)).alias("key_changes"))


def interval_join(
    records: DataFrame, intervals: DataFrame, key: str, time: str, start: str, end: str, record_id: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Attach to each record the interval of its key that holds the record's time: ``[start, end)``, or no end.

    The result has the record's columns plus ``interval``, a struct of ``columns``, null
    on a miss. Intervals of one key must not overlap; ``record_id`` names the records.

    Only the interval that began last can hold a record, so each record meets one and is
    checked against its end: records and intervals move once, whatever the intervals' lengths.
    """
    lasting = intervals.where(F.col(end).isNull() | (F.col(end) > F.col(start))).select(
        F.col(key).alias(key), F.col(start).alias(time), F.col(end).alias("_end"), F.struct(*columns).alias("_interval"))
    begun = asof_join(records, lasting, key, time, record_id, [], ["_end", "_interval"])
    holds = F.col("version").isNotNull() & (F.col("version._end").isNull() | (F.col(time) < F.col("version._end")))
    return begun.select(*records.columns, F.when(holds, F.col("version._interval")).alias("interval"))
