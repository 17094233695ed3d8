"""Bounded-memory summaries: distinct counts and heavy hitters, both with Spark's own sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, column: str, rsd: float = 0.005) -> DataFrame:
    """One row: HyperLogLog++ estimate of the distinct values of ``column``.

    Register merging is exact, so the estimate does not depend on how the
    input is partitioned; ``rsd`` sets the relative standard deviation.
    """
    return df.agg(F.approx_count_distinct(F.col(column), rsd=rsd).cast("long").alias("distinct"))


def heavy_hitters(df: DataFrame, column: str, support: float, capacity: int = 40_000) -> DataFrame:
    """Items with an estimated count of at least ``support`` of all non-null items, in one pass.

    The sketch of a task tracks at most ``capacity`` items. An estimate is never
    below the true count ``n`` and exceeds it by at most ``2.7 / capacity`` of all
    items, so every item with ``n >= support * N`` is reported. ``support`` must be
    above twice that error.
    """
    items = df.select(F.col(column).cast("string").alias("item")).where(F.col("item").isNotNull())
    summary = items.agg(F.expr(f"approx_top_k(item, {capacity}, {capacity})").alias("top"), F.count("item").alias("n"))
    return summary.select("n", F.inline("top")).where(F.col("count") >= F.lit(support) * F.col("n")).select(
        "item", F.col("count").alias("estimate"))
