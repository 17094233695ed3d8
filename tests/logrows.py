"""Small made-up envelope rows for tests."""

from __future__ import annotations

import datetime as dt

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def log_rows(values, key=None, partition=0, start=0, step_ms=100):
    """Envelope rows (key, value, partition, offset, timestamp) in arrival order."""
    rows = []
    for i, v in enumerate(values):
        k, val = (v if isinstance(v, tuple) else (key, v))
        rows.append((k, val, partition, start + i, T0 + dt.timedelta(milliseconds=step_ms * i)))
    return rows


def make_log(spark, rows, binary=False):
    from keyflow.sources.logs import envelope_schema

    return spark.createDataFrame(rows, envelope_schema(binary))
