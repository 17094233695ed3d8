"""Record logs: the envelope schema, batch and streaming scans, and record identity.

A log is a partitioned, replayable sequence of records with the columns of
Spark's Kafka source: ``key``, ``value``, ``partition``, ``offset`` and
``timestamp``. A record is identified by ``(partition, offset)``; a file-backed
copy of a log may hold a record more than once (at-least-once delivery), and
such rows are exact copies of each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.operators.joins import replicated
from keyflow.session import materialize

RECORD_ID = ["partition", "offset"]


def envelope_schema(binary: bool = False) -> T.StructType:
    """The record envelope; ``binary`` keys and values for byte-encoded logs."""
    payload = T.BinaryType() if binary else T.StringType()
    return T.StructType(
        [
            T.StructField("key", payload, True),
            T.StructField("value", payload, True),
            T.StructField("partition", T.IntegerType(), True),
            T.StructField("offset", T.LongType(), True),
            T.StructField("timestamp", T.TimestampType(), True),
        ]
    )


def read_log(spark: SparkSession, path: str, binary: bool = False) -> DataFrame:
    """Batch scan of a file-backed log from its earliest record, schema enforced."""
    return spark.read.schema(envelope_schema(binary)).parquet(path)


def read_log_stream(
    spark: SparkSession,
    path: str,
    binary: bool = False,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming scan of a file-backed log from its earliest file, schema enforced.

    File positions are tracked in the query checkpoint, so a restarted query
    continues where it stopped and a new checkpoint replays from the start.
    A micro-batch takes at most ``max_files_per_trigger`` files, or else files
    up to about ``max_bytes_per_trigger`` bytes.
    """
    reader = spark.readStream.schema(envelope_schema(binary))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(int(max_bytes_per_trigger)))
    folder, name = _single_file(spark, path, binary)
    if name is not None:
        # The streaming file source only takes folders: read the file's folder,
        # keeping just that file.
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _single_file(spark: SparkSession, path: str, binary: bool) -> tuple[str, str | None]:
    """``(folder, file name)`` when ``path`` names one Parquet file, else ``(path, None)``."""
    trimmed = path.rstrip("/")
    name = trimmed.rsplit("/", 1)[-1]
    if any(ch in name for ch in "*?[]{}") or "/" not in trimmed:
        return path, None
    files = spark.read.schema(envelope_schema(binary)).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").rsplit("/", 1)[-1] == name:
        return trimmed.rsplit("/", 1)[0], name
    return path, None


def read_kafka_feed(spark: SparkSession, servers: str, topics: Sequence[str], streaming: bool = True) -> DataFrame:
    """Many topics of a Kafka broker as one feed from the earliest offset: the envelope and ``topic``.

    Needs the Kafka connector on the classpath; keys and values stay binary.
    """
    reader = spark.readStream if streaming else spark.read
    return (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
        .load()
        .select("topic", "key", "value", "partition", "offset", "timestamp")
    )


def records(df: DataFrame, columns: Iterable[str | Column] | None = None) -> DataFrame:
    """One row per record: drop redelivered copies of a ``(partition, offset)``.

    Columns are pruned first, so only what is used is shuffled. Records are
    hash-distributed on the record id alone, which brings every copy of a
    record to one task; copies are exact, so a ``distinct`` there (no further
    exchange: the id partitioning satisfies it) removes them. With copies
    rare, combining them before the exchange would only add work.
    """
    cols = list(columns) if columns is not None else list(df.columns)
    names = [c for c in cols if isinstance(c, str)]
    for rid in RECORD_ID:
        if rid not in names:
            cols.append(rid)
    if df.isStreaming:
        return unseen_records(df.select(*cols))
    return df.select(*cols).repartition(*RECORD_ID).distinct()


def few_tasks(df: DataFrame) -> bool:
    """Whether a log is scanned in fewer tasks than there are cores, as one of few row groups is."""
    return df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism


def spread(df: DataFrame) -> DataFrame:
    """Deal records out by record id before costly work if their scan would leave cores idle.

    Otherwise the work is best done in the scan, so that less data moves later. Dropping
    copies afterwards needs no further exchange.
    """
    return df.repartition(*RECORD_ID) if few_tasks(df) else df


def repeated_records(df: DataFrame) -> DataFrame:
    """One row for each record that arrived more than once, with ``surplus``, the number of copies too many.

    Only record ids are exchanged, and the few rows of such records.
    """
    ids = df.groupBy(*RECORD_ID).agg((F.count("*") - 1).alias("surplus")).where("surplus > 0")
    return df.join(replicated(materialize(ids, "repeated-records")), RECORD_ID).distinct()


#: Offsets of a log partition whose arrival one state row remembers.
OFFSETS_PER_STATE = 1 << 16


def unseen_records(df: DataFrame, log_partition: Sequence[str] = ("partition",)) -> DataFrame:
    """A stream's records without those that arrived before, however long ago.

    Seen offsets are kept as ranges for each stretch of a partition, which the columns
    ``log_partition`` name. Times pass the
    state function as microseconds, so the session's time zone doesn't matter.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    from keyflow.streaming.state import SEEN_STATE, unseen

    times = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)]
    plain = df.withColumns({c: F.unix_micros(c) for c in times} | {"_stretch": F.floor(F.col("offset") / OFFSETS_PER_STATE)})
    new = plain.groupBy(*log_partition, "_stretch").applyInPandasWithState(
        unseen, plain.schema, SEEN_STATE, "append", GroupStateTimeout.NoTimeout)
    return new.select(*[F.timestamp_micros(c).alias(c) if c in times else c for c in df.columns])


def log_scan(df: DataFrame) -> DataFrame:
    """Each record exactly once with its envelope unchanged (null keys and values kept)."""
    return records(df, ["key", "value", "partition", "offset", "timestamp"])


def write_log(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a log so that each partition is one ordered sequence.

    Rows are range-partitioned on ``(partition, offset)`` and sorted, and the
    output is split into one folder per log partition; within a folder the
    part files cover consecutive offset ranges in file-name order.
    """
    n = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    (
        df.repartitionByRange(int(n), "partition", "offset")
        .sortWithinPartitions("partition", "offset")
        .write.mode(mode)
        .partitionBy("partition")
        .parquet(path)
    )


def read_written_log(spark: SparkSession, path: str, binary: bool = False) -> DataFrame:
    """Read a log written by :func:`write_log` back in envelope column order."""
    return spark.read.schema(envelope_schema(binary)).parquet(path).select(
        "key", "value", "partition", "offset", "timestamp"
    )


# Envelope encodings of the log tables kept in a folder as <name>.parquet.
BINARY_LOGS = ("count_changelog",)


def log_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch scan of the log table ``<tables_dir>/<name>.parquet``."""
    return read_log(spark, f"{tables_dir.rstrip('/')}/{name}.parquet", binary=name in BINARY_LOGS)


def kafka_writer(servers: str) -> Callable[[DataFrame, int], None]:
    """A writer of (topic, key, value) rows to Kafka; ``deleted`` rows become tombstones.

    Needs the Kafka connector on the classpath. Records may repeat after a crash.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        df.select("topic", "key", F.when(~F.col("deleted"), F.col("value")).alias("value")).write.format("kafka").option(
            "kafka.bootstrap.servers", servers).save()

    return write


def log_through(df: DataFrame, path: str, key: str = "key", order: tuple[str, ...] = ("offset",)) -> DataFrame:
    """Persist a re-keyed log and read it back as a table (latest record per key).

    The intermediate log at ``path`` is itself an output that other jobs can
    read; the returned table reads those files, not the upstream plan.
    """
    from keyflow.operators.tables import table_latest

    write_log(df, path, mode="overwrite")
    return table_latest(read_written_log(df.sparkSession, path, binary=dict(df.dtypes)[key] == "binary"), key, order)
