"""Restart-safe outputs for streaming queries and scheduled loads.

An *update log* is a folder with one sub-folder per batch, ``batch_id=<n>``, holding
the rows which that batch changed. A batch that is replayed after a failure (written
but not committed) is written again under the same id with ``overwrite``, so a replay
changes nothing. The table behind the log has, per key, the row of the highest batch id.

Two columns are optional: a row with a true ``deleted`` removes its key, and
``revision`` orders rows of one batch that have the same key. Every so many batches the
table is also stored as a whole beside the log, so that reading it doesn't take longer
and longer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.session import publish, published, read_if_there

BATCH_COLUMN = "batch_id"
DELETED = "deleted"
REVISION = "revision"

#: Batches after which the table behind an update log is stored as a whole.
COMPACT_EVERY = 50


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's rows to ``<path>/batch_id=<batch_id>``, replacing a previous attempt."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def add_to_history(df: DataFrame, batch_id: int, path: str, every: int = COMPACT_EVERY) -> DataFrame:
    """Add a micro-batch to the history of all rows that arrived, and return the history up to it.

    Every ``every`` batches, their rows are also stored together, so that a long history
    is read from few folders. Batch ids count up from 0 without gaps.
    """
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(f"{path}/batches/{batch_id}")
    stretches, begun = divmod(batch_id, every)
    if begun == 0 and stretches:
        whole = [f"{path}/batches/{n}" for n in range(batch_id - every, batch_id)]
        spark.read.schema(df.schema).parquet(*whole).write.mode("overwrite").parquet(f"{path}/stretches/{stretches - 1}")
    folders = [f"{path}/stretches/{n}" for n in range(stretches)] + [f"{path}/batches/{n}" for n in range(batch_id - begun, batch_id + 1)]
    return spark.read.schema(df.schema).parquet(*folders)


def update_log_writer(
    path: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    keys: Sequence[str] | None = None,
    compact_every: int = COMPACT_EVERY,
):
    """A ``foreachBatch`` function appending each micro-batch to an update log.

    With ``keys``, the table behind the log is compacted every ``compact_every`` batches.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(transform(df) if transform else df, batch_id, path)
        if keys:
            compact_updates(df.sparkSession, path, keys, batch_id, compact_every)

    return write


def compact_updates(spark: SparkSession, path: str, keys: Sequence[str], batch_id: int, every: int = COMPACT_EVERY) -> None:
    """Store the table as of ``batch_id`` as a whole if that batch ends a stretch of ``every``."""
    if (batch_id + 1) % every == 0:
        publish(_latest_rows(spark, path, keys, batch_id + 1), f"{path}-compacted", batch_id)


def read_update_log(spark: SparkSession, path: str) -> DataFrame:
    """All rows of an update log with their ``batch_id``."""
    return spark.read.parquet(path)


def _latest_rows(spark: SparkSession, path: str, keys: Sequence[str], before: int | None) -> DataFrame | None:
    log = read_if_there(spark, path)
    if log is None:
        return None
    if before is not None:
        log = log.where(F.col(BATCH_COLUMN) < before)
    cols = [c for c in log.columns if c != BATCH_COLUMN]
    whole = published(spark, f"{path}-compacted")
    if whole is not None and (before is None or whole[1] < before):
        table, upto = whole
        log = log.where(F.col(BATCH_COLUMN) > upto).unionByName(table.withColumn(BATCH_COLUMN, F.lit(upto)))
    kept = [c for c in cols if c not in keys]
    order = F.struct(BATCH_COLUMN, REVISION) if REVISION in cols else F.col(BATCH_COLUMN)
    # A batch has a key once, so combining rows before they are exchanged would only sort them twice.
    latest = log.repartition(*keys).groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in kept]), order).alias("_l"))
    rows = latest.select(*keys, *[F.col(f"_l.{c}").alias(c) for c in kept])
    return rows.where(f"not {DELETED}") if DELETED in cols else rows


def latest_updates(spark: SparkSession, path: str, keys: Sequence[str], before: int | None = None) -> DataFrame | None:
    """The current table behind an update log, or as it was ``before`` a batch; None before any was written."""
    rows = _latest_rows(spark, path, keys, before)
    return None if rows is None else rows.drop(DELETED, REVISION)


def all_updates(spark: SparkSession, path: str) -> DataFrame:
    """Every row of an update log without the batch column, each batch's rows once."""
    return read_update_log(spark, path).drop(BATCH_COLUMN)


def merge_updates(
    path: str, keys: Sequence[str], batch: DataFrame, batch_id: int, combine: Callable[[str, Column, Column], Column]
) -> None:
    """Combine a batch (one row per key) with the table behind an update log and write the changed rows.

    ``combine`` gets a column's name, its stored value (null for a new key) and the
    batch's. Batches come in the order of their ids; one that comes again, after a crash
    or by mistake, changes nothing, even if later ones are in the table.
    """
    spark = batch.sparkSession
    log = read_if_there(spark, path)
    last = None if log is None else log.agg(F.max(BATCH_COLUMN)).first()[0]
    if last is not None and last > batch_id:
        return
    values = [c for c in batch.columns if c not in keys]
    stored = latest_updates(spark, path, keys, before=batch_id)
    if stored is None:
        stored = batch.where(F.lit(False))
    old = stored.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in values])
    merged = batch.join(old, list(keys), "left").select(*keys, *[combine(c, F.col(f"_old_{c}"), F.col(c)).alias(c) for c in values])
    write_batch(merged, batch_id, path)
    compact_updates(spark, path, keys, batch_id)
