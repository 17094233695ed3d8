"""Session helpers: where durable scratch data goes, and sizing defaults."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_MARKER = "folder string, label long"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and materialised intermediates.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint dir). On a
    cluster this must be shared storage that survives executor loss, so the
    library never invents a folder there: the caller configures it. Only a
    local-mode session (one machine) without the setting gets a new temporary
    folder, which is then set as its checkpoint dir.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="keyflow-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared "
            "folder before running jobs that checkpoint or keep streaming state"
        )
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


@contextmanager
def adaptive(spark: SparkSession) -> Iterator[None]:
    """Adaptive execution for batch work within a micro-batch: Spark switches it off in the session of a stream with state."""
    name = "spark.sql.adaptive.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint root and read it back.

    Cuts the lineage at a durable copy, so that values computed once (such as
    a partition id after a range exchange) are seen identically by every
    branch of a later plan and survive the loss of executors.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def publish(df: DataFrame, path: str, label: int = 0) -> DataFrame:
    """Store ``df`` as the current table of ``path``, as a whole or not at all.

    The rows go to a new folder. A marker of one row, written last, then names that
    folder, so a crash at any point leaves no half-written table to be read.
    """
    spark = df.sparkSession
    folder = uuid.uuid4().hex
    df.write.parquet(f"{path}/{folder}")
    spark.createDataFrame([(folder, label)], _MARKER).coalesce(1).write.mode("overwrite").parquet(f"{path}/current")
    return spark.read.parquet(f"{path}/{folder}")


def published(spark: SparkSession, path: str) -> tuple[DataFrame, int] | None:
    """The current table of ``path`` and its label, or None before the first was published."""
    marker = read_if_there(spark, f"{path}/current", _MARKER)
    named = marker.first() if marker is not None else None
    return (spark.read.parquet(f"{path}/{named['folder']}"), named["label"]) if named else None


def read_if_there(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None where no file was ever written."""
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
