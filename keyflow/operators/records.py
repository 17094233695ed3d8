"""Record operators with several outputs: fan-out and observed metrics.

Records carry ``key`` and ``value`` columns; every operator also keeps any other
columns (partition, offset, timestamp, ordering columns) so that later
order-dependent operators still see them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def observe_records(df: DataFrame, name: str = "records") -> tuple[DataFrame, Observation | None]:
    """Pass records through unchanged, counting rows, null keys and null values on the side.

    Batch: returns the DataFrame and an :class:`Observation` whose ``get``
    holds the metrics once an action has run. Streaming: the metrics appear
    per micro-batch in ``StreamingQueryProgress.observedMetrics`` under
    ``name``. Either way the counting rides along the single pass.
    """
    metrics = [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
    ]
    if df.isStreaming:
        return df.observe(name, *metrics), None
    observation = Observation(name)
    return df.observe(observation, *metrics), observation


def fan_out(df: DataFrame, writers: list[Callable[[DataFrame], None]]) -> None:
    """Feed one input to several sinks from a single computation of it.

    The input is persisted for the duration of the writes so that each branch
    reads the same rows without recomputing the upstream plan.
    """
    df = df.persist()
    try:
        for write in writers:
            write(df)
    finally:
        df.unpersist()


def fail_on_bad(bad: DataFrame, reason: str, what: str = "record") -> None:
    """Stop the job if ``bad`` has a row: the strict alternative to a quarantine.

    Runs as its own action and ends at the first bad row, raising an error
    that names the reason and the record's position.
    """
    message = F.concat(
        F.lit(f"bad {what} at partition "), F.col("partition").cast("string"),
        F.lit(" offset "), F.col("offset").cast("string"), F.lit(": "), F.col(reason),
    )
    bad.where(F.col(reason).isNotNull()).select(F.raise_error(message).alias("error")).limit(1).collect()
