"""Log-level jobs: inspection, re-encoding, republishing and health reports.

These work on any of the record logs: they decode the binary count log for
reading or for text-only consumers, republish a changelog with new partitions
and dense offsets, and describe and validate logs against their topic
configuration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.codecs import bytes_long, decimal_text, utf8_text
from keyflow.operators.aggregates import running_aggregate
from keyflow.sources.logs import RECORD_ID, records

BAD_COUNT_VALUE = "value not 8 bytes"
#: How long a topic without a setting of its own keeps records: a week.
DEFAULT_RETENTION_MS = 604_800_000


def log_inspect(count_log: DataFrame) -> DataFrame:
    """Every record of the binary count log, decoded for reading."""
    recs = records(count_log, ["key", "value", "timestamp"])
    return recs.select(
        "partition",
        "offset",
        "timestamp",
        utf8_text("key").alias("key"),
        bytes_long("value").alias("count"),
        F.octet_length("value").cast("int").alias("value_bytes"),
    )


def count_value_quarantine(count_log: DataFrame) -> DataFrame:
    """Count records with a value that is neither null nor 8 bytes."""
    recs = records(count_log, ["key", "value", "timestamp"])
    return recs.where(
        F.col("key").isNotNull() & F.col("value").isNotNull() & (F.octet_length("value") != 8)
    ).select("partition", "offset", "key", "value", F.lit(BAD_COUNT_VALUE).alias("reason"))


def count_changelog_current(count_log: DataFrame) -> DataFrame:
    """Current count per word: latest valid-or-delete record per key, deletes applied."""
    from keyflow.operators.tables import latest_per_key

    # Copies share their offset: the latest record per key needs no de-duplication.
    recs = count_log.select("key", "value", "offset").where(
        F.col("key").isNotNull() & (F.col("value").isNull() | (F.octet_length("value") == 8))
    )
    latest = latest_per_key(recs, "key", ["offset"], ["key", "value"])
    return latest.where(F.col("value").isNotNull()).select(
        utf8_text("key").alias("word"), bytes_long("value").alias("count")
    )


def count_log_to_text(count_log: DataFrame) -> DataFrame:
    """The binary count log as text records; deletes kept, bad values left out."""
    recs = records(count_log, ["key", "value", "timestamp"]).where(
        F.col("key").isNotNull() & (F.col("value").isNull() | (F.octet_length("value") == 8))
    )
    return recs.select(
        utf8_text("key").alias("key"),
        decimal_text(bytes_long("value")).alias("value"),
        "partition",
        "offset",
        "timestamp",
    )


def publish_log(df: DataFrame, partitions: int, order: Sequence[str] = ("offset",)) -> DataFrame:
    """Keyed records as a new log with ``partitions`` partitions and dense offsets.

    The partition depends on the key alone (a hash of it); within each new
    partition offsets run 0, 1, 2, ... following ``order``, which keeps each
    key's records in their original order. Numbering uses the chunked running
    count, so no partition of the new log has to pass through one task.
    """
    keyed = df.where(F.col("key").isNotNull()).withColumn(
        "_new_partition", F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int")
    )
    numbered = running_aggregate(
        keyed,
        keys=["_new_partition"],
        order=list(order),
        aggs=[("_n", "count", F.lit(1))],
    )
    return numbered.select(
        "key",
        "value",
        F.col("_new_partition").alias("partition"),
        (F.col("_n") - 1).cast("long").alias("offset"),
        "timestamp",
    )


def log_publish(changelog: DataFrame, partitions: int = 4) -> DataFrame:
    """Republish a changelog (tombstones included) keyed, with dense offsets per partition."""
    recs = records(changelog, ["key", "value", "timestamp"])
    return publish_log(recs, partitions, order=["offset", "partition"])


def log_partition_summary(logs: dict[str, DataFrame]) -> DataFrame:
    """Per log and partition: records, copies, offset and time range, null keys and values."""
    parts = []
    for name, df in logs.items():
        per_record = df.groupBy(*RECORD_ID).agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("timestamp").alias("ts"),
            F.max(F.col("key").isNull().cast("int")).alias("null_key"),
            F.max(F.col("value").isNull().cast("int")).alias("null_value"),
        )
        parts.append(
            per_record.groupBy("partition").agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("records"),
                (F.sum("rows") - F.count(F.lit(1))).cast("long").alias("copies"),
                F.min("offset").alias("min_offset"),
                F.max("offset").alias("max_offset"),
                F.min("ts").alias("first_time"),
                F.max("ts").alias("last_time"),
                F.sum("null_key").cast("long").alias("null_keys"),
                F.sum("null_value").cast("long").alias("null_values"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name", "partition", "records", "copies", "min_offset", "max_offset",
        "first_time", "last_time", "null_keys", "null_values",
    )


def _text_key(df: DataFrame) -> DataFrame:
    if dict(df.dtypes)["key"] == "binary":
        return df.withColumn("key", utf8_text("key"))
    return df


def hot_keys(logs: dict[str, DataFrame], share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of each log's keyed records.

    Counts per (log, key) are partial aggregates; the per-log totals are one
    row per log, joined back as a replicated table of that size.
    """
    parts = []
    for name, df in logs.items():
        keyed = records(df, ["key"]).where(F.col("key").isNotNull())
        # Keys are counted as stored (bytes stay bytes) and decoded afterwards.
        counts = _text_key(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("records")))
        parts.append(counts.select(F.lit(name).alias("table_name"), "key", "records"))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    totals = counts.groupBy("table_name").agg(F.sum("records").alias("n"))
    joined = counts.join(F.broadcast(totals), "table_name")
    return joined.where(F.col("records") >= F.lit(share) * F.col("n")).select(
        "table_name", "key", "records", (F.col("records") / F.col("n")).alias("share")
    )


def log_validation(logs: dict[str, DataFrame], topic_configs: DataFrame) -> DataFrame:
    """Check each log against its topic configuration and the log rules.

    rows, records, records with a partition outside the topic's range, keys
    seen in more than one partition (compared as stored), and record ids whose
    copies differ in key, value or timestamp (nulls equal to nulls). The
    partition count of a topic is read from the small configuration table.
    """
    # The configuration has one row per topic: read it once.
    partitions_of = {
        r["table_name"]: r["partitions"]
        for r in topic_configs.where(F.col("table_name").isNotNull()).select("table_name", "partitions").collect()
    }
    parts = []
    for name, df in logs.items():
        n_partitions = partitions_of.get(name)
        table = F.lit(name).alias("table_name")
        # One exchange on the record id; the per-version and per-record counts
        # below then need no further exchange.
        by_id = df.select("key", "value", "partition", "offset", "timestamp").repartition(*RECORD_ID)
        versions = by_id.groupBy("key", "value", "partition", "offset", "timestamp").agg(
            F.count(F.lit(1)).alias("n")
        )
        per_record = versions.groupBy(*RECORD_ID).agg(
            F.count(F.lit(1)).alias("versions"), F.sum("n").alias("n")
        )
        outside = (F.col("partition") < 0) | (F.col("partition") >= F.lit(n_partitions))
        record_stats = per_record.agg(
            table,
            F.sum("n").alias("rows"),
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("versions") > 1).alias("conflicting_copies"),
            F.count_if(outside).alias("bad_partition"),
        )
        split = (
            versions.where(F.col("key").isNotNull())
            .select("key", "partition")
            .distinct()
            .groupBy("key")
            .agg(F.count(F.lit(1)).alias("np"))
            .agg(table, F.count_if(F.col("np") > 1).alias("split_keys"))
        )
        parts.append(record_stats.join(split, "table_name"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name",
        F.col("rows").cast("long"),
        F.col("records").cast("long"),
        F.col("bad_partition").cast("long"),
        F.col("split_keys").cast("long"),
        F.col("conflicting_copies").cast("long"),
    )


def log_cleanup(logs: dict[str, DataFrame], topic_configs: DataFrame) -> DataFrame:
    """What stays of every log under its topic's clean-up policy, keys and values as bytes.

    ``delete`` drops records older than the retention time, counted back from the
    log's newest record; ``compact`` then keeps the last record of each key in each
    partition, deletes included, and drops records without a key. A log without
    a configuration stays whole.
    """
    # The configuration has one row per topic: read it once.
    policies = {
        r["table_name"]: (r["cleanup_policy"], r["retention_ms"])
        for r in topic_configs.where(F.col("table_name").isNotNull()).select("table_name", "cleanup_policy", "retention_ms").collect()
    }
    parts = []
    for name, df in logs.items():
        policy, retention = policies.get(name, ("", None))
        rules = [rule.strip() for rule in policy.split(",")]
        kept = df.select(F.col("key").cast("binary"), F.col("value").cast("binary"), "partition", "offset", "timestamp")
        retention = DEFAULT_RETENTION_MS if retention is None else retention
        if "delete" in rules and retention >= 0:
            newest = df.agg(F.max(F.unix_micros("timestamp"))).scalar()
            kept = kept.where(F.unix_micros("timestamp") >= newest - F.lit(retention * 1000))
        if "compact" in rules:
            kept = kept.where(F.col("key").isNotNull()).groupBy("key", "partition").agg(
                F.max("offset").alias("offset"), F.max_by(F.struct("value", "timestamp"), "offset").alias("last")
            ).select("key", "last.value", "partition", "offset", "last.timestamp")
        else:
            kept = records(kept)
        parts.append(kept.select(F.lit(name).alias("table_name"), "key", "value", "partition", "offset", "timestamp"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Expected-result SQL (DuckDB) over views named after the log tables.
_COUNT_VALUE = """CAST(CASE WHEN ('0x' || hex(value))::UBIGINT >= 9223372036854775808
      THEN ('0x' || hex(value))::UBIGINT::HUGEINT - 18446744073709551616
      ELSE ('0x' || hex(value))::UBIGINT::HUGEINT END AS BIGINT)"""

LOG_INSPECT_SQL = """
SELECT DISTINCT "partition", "offset", "timestamp", decode(key) AS key,
  CASE WHEN octet_length(value) = 8 THEN """ + _COUNT_VALUE + """ END AS count,
  CAST(octet_length(value) AS INTEGER) AS value_bytes
FROM count_changelog
"""

COUNT_CHANGELOG_CURRENT_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", key, value FROM count_changelog
           WHERE key IS NOT NULL AND (value IS NULL OR octet_length(value) = 8)),
l AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) = 1)
SELECT decode(key) AS word, """ + _COUNT_VALUE + """ AS count FROM l WHERE value IS NOT NULL
"""

COUNT_LOG_TO_TEXT_SQL = """
SELECT DISTINCT decode(key) AS key,
  CAST(CASE WHEN value IS NOT NULL THEN """ + _COUNT_VALUE + """ END AS VARCHAR) AS value,
  "partition", "offset", "timestamp"
FROM count_changelog WHERE key IS NOT NULL AND (value IS NULL OR octet_length(value) = 8)
"""

_LOG_TABLES = ["text_lines", "colour_votes", "bank_transactions", "user_changes", "user_purchases", "count_changelog"]

LOG_PARTITION_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, "partition", count(*) AS records, CAST(sum(n) - count(*) AS BIGINT) AS copies,
  min("offset") AS min_offset, max("offset") AS max_offset, min(ts) AS first_time, max(ts) AS last_time,
  CAST(sum(nk) AS BIGINT) AS null_keys, CAST(sum(nv) AS BIGINT) AS null_values
FROM (SELECT "partition", "offset", count(*) AS n, min("timestamp") AS ts,
        max(CASE WHEN key IS NULL THEN 1 ELSE 0 END) AS nk, max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS nv
      FROM {t} GROUP BY "partition", "offset") GROUP BY "partition"
"""
    for t in _LOG_TABLES
)

HOT_KEYS_SQL = (
    "WITH c AS ("
    + " UNION ALL ".join(
        f"""SELECT '{t}' AS table_name, {'decode(key)' if t == 'count_changelog' else 'key'} AS key, count(*) AS records
FROM (SELECT DISTINCT "partition", "offset", key FROM {t} WHERE key IS NOT NULL) GROUP BY key"""
        for t in _LOG_TABLES
    )
    + """), n AS (SELECT table_name, sum(records) AS n FROM c GROUP BY table_name)
SELECT c.table_name, c.key, c.records, c.records / n.n AS share
FROM c JOIN n USING (table_name) WHERE c.records >= 0.01 * n.n
"""
)

LOG_VALIDATION_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name,
  (SELECT count(*) FROM {t}) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT "partition", "offset" FROM {t})) AS records,
  (SELECT count(*) FROM (SELECT DISTINCT "partition", "offset" FROM {t}) r, topic_configs c
     WHERE c.table_name = '{t}' AND (r."partition" < 0 OR r."partition" >= c.partitions)) AS bad_partition,
  (SELECT count(*) FROM (SELECT key FROM {t} WHERE key IS NOT NULL GROUP BY key
                         HAVING count(DISTINCT "partition") > 1)) AS split_keys,
  (SELECT count(*) FROM (SELECT "partition", "offset" FROM (SELECT DISTINCT * FROM {t})
                         GROUP BY "partition", "offset" HAVING count(*) > 1)) AS conflicting_copies
"""
    for t in _LOG_TABLES
)

LOG_CLEANUP_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (
WITH r AS (SELECT DISTINCT {'key, value' if t == 'count_changelog' else 'encode(key) AS key, encode(value) AS value'},
             "partition", "offset", "timestamp" FROM {t}),
c AS (SELECT contains(cleanup_policy, 'delete') AS expires, contains(cleanup_policy, 'compact') AS compacts,
        coalesce(retention_ms, {DEFAULT_RETENTION_MS}) AS ms FROM topic_configs WHERE table_name = '{t}'),
d AS (SELECT r.*, compacts FROM r, c WHERE NOT expires OR ms = -1
        OR epoch_us("timestamp") >= (SELECT max(epoch_us("timestamp")) FROM r) - ms * 1000)
SELECT '{t}' AS table_name, key, value, "partition", "offset", "timestamp" FROM d WHERE NOT compacts OR key IS NOT NULL
QUALIFY NOT compacts OR row_number() OVER (PARTITION BY key, "partition" ORDER BY "offset" DESC) = 1)
"""
    for t in _LOG_TABLES
)

LOG_SCAN_SQL = """SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM text_lines"""

OBSERVE_RECORDS_SQL = """SELECT key, value, "partition", "offset", "timestamp" FROM bank_transactions"""


# Queries over a folder of log tables (<tables_dir>/<log>.parquet).
def _all_logs(spark, tables_dir: str) -> dict[str, DataFrame]:
    from keyflow.sources.logs import log_table

    return {name: log_table(spark, tables_dir, name) for name in _LOG_TABLES}


def log_scan_from(spark, tables_dir: str, log: str = "text_lines") -> DataFrame:
    from keyflow.sources.logs import log_scan, log_table

    return log_scan(log_table(spark, tables_dir, log))


def log_inspect_from(spark, tables_dir: str) -> DataFrame:
    from keyflow.sources.logs import log_table

    return log_inspect(log_table(spark, tables_dir, "count_changelog"))


def count_changelog_current_from(spark, tables_dir: str) -> DataFrame:
    from keyflow.sources.logs import log_table

    return count_changelog_current(log_table(spark, tables_dir, "count_changelog"))


def count_log_to_text_from(spark, tables_dir: str) -> DataFrame:
    from keyflow.sources.logs import log_table

    return count_log_to_text(log_table(spark, tables_dir, "count_changelog"))


def log_publish_from(spark, tables_dir: str) -> DataFrame:
    from keyflow.sources.logs import log_table

    return log_publish(log_table(spark, tables_dir, "user_changes"), 4)


def log_partition_summary_from(spark, tables_dir: str) -> DataFrame:
    return log_partition_summary(_all_logs(spark, tables_dir))


def hot_keys_from(spark, tables_dir: str) -> DataFrame:
    return hot_keys(_all_logs(spark, tables_dir))


def log_validation_from(spark, tables_dir: str) -> DataFrame:
    configs = spark.read.parquet(f"{tables_dir.rstrip('/')}/topic_configs.parquet")
    return log_validation(_all_logs(spark, tables_dir), configs)


def log_cleanup_from(spark, tables_dir: str) -> DataFrame:
    configs = spark.read.parquet(f"{tables_dir.rstrip('/')}/topic_configs.parquet")
    return log_cleanup(_all_logs(spark, tables_dir), configs)


# Jobs: read a log from its earliest record with the envelope schema and write
# the result to a new location, leaving the input untouched.
def run_log_compact(spark, app_name: str, input_path: str, output_path: str) -> None:
    """Compact a changelog to its last record per key (tombstones kept) as a new log."""
    from keyflow.operators.tables import log_compact
    from keyflow.sources.logs import read_log, write_log

    spark.sparkContext.setJobGroup(app_name, "log compaction")
    log = read_log(spark, input_path)
    write_log(log_compact(records(log, ["key", "value", "timestamp"]).where(F.col("key").isNotNull())), output_path, "overwrite")


def run_log_publish(spark, app_name: str, input_path: str, output_path: str, partitions: int = 4) -> None:
    """Republish a changelog with ``partitions`` partitions, each one ordered sequence of dense offsets."""
    from keyflow.sources.logs import read_log, write_log

    spark.sparkContext.setJobGroup(app_name, "log republish")
    write_log(log_publish(read_log(spark, input_path), partitions), output_path, "overwrite")


def run_count_log_to_text(spark, app_name: str, input_path: str, output_path: str) -> None:
    """Write the binary count log as a text log at ``<output>/log``; bad values to ``<output>/quarantine``."""
    from keyflow.sources.logs import read_log, write_log

    spark.sparkContext.setJobGroup(app_name, "count log to text")
    log = read_log(spark, input_path, binary=True)
    count_value_quarantine(log).write.mode("overwrite").parquet(f"{output_path}/quarantine")
    write_log(count_log_to_text(log), f"{output_path}/log", "overwrite")


def run_count_changelog_current(spark, app_name: str, input_path: str, output_path: str) -> None:
    """Write the current count per word to ``<output>/table``; bad values to ``<output>/quarantine``."""
    from keyflow.sources.logs import read_log

    spark.sparkContext.setJobGroup(app_name, "current counts")
    log = read_log(spark, input_path, binary=True)
    count_value_quarantine(log).write.mode("overwrite").parquet(f"{output_path}/quarantine")
    count_changelog_current(log).write.mode("overwrite").parquet(f"{output_path}/table")


def run_log_cleanup(spark, app_name: str, tables_dir: str, output_path: str) -> None:
    """Write what stays of all logs of a folder to ``<output>/table_name=<log>``; the input is left as it is."""
    spark.sparkContext.setJobGroup(app_name, "log clean-up")
    log_cleanup_from(spark, tables_dir).write.mode("overwrite").partitionBy("table_name").parquet(output_path)
