"""Purchases enriched with a changing user table.

The user table is defined by a changelog keyed by user id: later (greater
offset) records replace earlier ones and a null value deletes the user; ``''``
is a value. Purchases are keyed by user id and matched exactly (case and
spaces matter). Two readings of "the user table" are supported:

* the *final* table, as a lookup table loaded whole before purchases are
  processed (a replay joins every purchase to it);
* the version *in force* at each purchase's time (an as-of join), where on
  equal timestamps the user change applies first.

An enriched value is ``Purchase=<p>,UserInfo=[<u>]`` on a match and
``Purchase=<p>,UserInfo=null`` on a miss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.enrich import format_enriched
from keyflow.operators.aggregates import running_by_key
from keyflow.operators.joins import asof_join, interval_join, lookup_join
from keyflow.operators.tables import log_compact, table_latest
from keyflow.session import materialize
from keyflow.sources.logs import read_log, records

UNKNOWN_USER = "unknown user"
NOT_YET_CREATED = "not yet created"
DELETED = "deleted"


def user_change_records(user_log: DataFrame, one_per_record: bool = True) -> DataFrame:
    """User changes with a key, one per record (or with copies, for latest-per-key readers)."""
    cols = ["key", "value", "timestamp", "partition", "offset"]
    recs = records(user_log, cols) if one_per_record else user_log.select(*cols)
    return recs.where(F.col("key").isNotNull())


def purchase_records(purchase_log: DataFrame) -> DataFrame:
    """Purchases with a key and a value, one per record."""
    return records(purchase_log, ["key", "value", "timestamp"]).where(
        F.col("key").isNotNull() & F.col("value").isNotNull()
    )


def current_user_table(user_log: DataFrame) -> DataFrame:
    """Latest record per user with deleted users removed: key, value, partition, offset, timestamp.

    Copies share their offset, so the latest record is found without first
    removing them.
    """
    return table_latest(user_change_records(user_log, one_per_record=False))


def user_log_compact(user_log: DataFrame) -> DataFrame:
    """The user changelog compacted to its last record per key, tombstones kept."""
    return log_compact(user_change_records(user_log, one_per_record=False))


def deleted_users(user_log: DataFrame) -> DataFrame:
    """Users whose latest change is a delete, with the delete's position and time."""
    latest = table_latest(user_change_records(user_log, one_per_record=False), keep_deletes=True)
    return latest.where(F.col("value").isNull()).select(
        "key", "partition", "offset", F.col("timestamp").alias("deleted_at")
    )


def user_versions(user_log: DataFrame) -> DataFrame:
    """Each profile value with the interval ``[valid_from, valid_to)`` in which it was in force.

    ``valid_to`` is the timestamp of the user's next change in (timestamp,
    offset) order, a delete included, found with a backwards running ``last`` that
    spreads users with very many changes over tasks.
    """
    nxt = running_by_key(
        user_change_records(user_log),
        key="key",
        order=["timestamp", "offset"],
        aggs=[("valid_to", "last", "timestamp")],
        inclusive=False,
        descending=True,
        counted=user_log,
    )
    return nxt.where(F.col("value").isNotNull()).select(
        "key", "value", "partition", "offset", F.col("timestamp").alias("valid_from"), "valid_to"
    )


def final_enrichment(purchase_log: DataFrame, user_log: DataFrame) -> DataFrame:
    """Every purchase joined to the final user table (a lookup table).

    Columns: partition, offset, key, value (enriched text) and matched. The
    user table is replicated to every task when its measured size allows,
    otherwise both sides are shuffled on the key.
    """
    purchases = purchase_records(purchase_log).alias("p")
    # The snapshot is written once, then measured and joined from its files.
    users = materialize(current_user_table(user_log).select("key", "value"), "user-snapshot").alias("u")
    joined = lookup_join(purchases, users, "key", "key", how="left")
    matched = F.col("u.key").isNotNull()
    return joined.select(
        F.col("p.partition").alias("partition"),
        F.col("p.offset").alias("offset"),
        F.col("p.key").alias("key"),
        format_enriched(F.col("p.value"), F.col("u.value"), matched).alias("value"),
        matched.alias("matched"),
    )


def purchase_enrichment_left(purchase_log: DataFrame, user_log: DataFrame) -> DataFrame:
    """Every purchase joined to the final user table; misses kept with ``UserInfo=null``."""
    return final_enrichment(purchase_log, user_log).drop("matched")


def purchase_enrichment_inner(purchase_log: DataFrame, user_log: DataFrame) -> DataFrame:
    """Purchases whose user is in the final table, enriched."""
    return final_enrichment(purchase_log, user_log).where("matched").drop("matched")


def both_outputs(enriched: DataFrame) -> DataFrame:
    """Rows for the ``left`` output (all) and the ``inner`` output (matched), from one pass."""
    outputs = F.when(F.col("matched"), F.array(F.lit("left"), F.lit("inner"))).otherwise(F.array(F.lit("left")))
    return enriched.select(F.explode(outputs).alias("output"), "partition", "offset", "key", "value")


def purchase_enrichment(purchase_log: DataFrame, user_log: DataFrame) -> DataFrame:
    """Both outputs from one read of the purchases: ``output`` is ``'left'`` or ``'inner'``."""
    return both_outputs(final_enrichment(purchase_log, user_log))


def asof_enrichment(purchase_log: DataFrame, user_log: DataFrame) -> DataFrame:
    """Each purchase with the user version in force at its timestamp.

    Columns: partition, offset, key, value (the enriched text), matched,
    reason (why there is no match, null on a match), and purchase (the text as bought).
    """
    # Copies of a purchase or a change take the same place in the merged order. Those of
    # purchases are removed after the join, where the rows of a user are together anyway.
    purchases = purchase_log.where(F.col("key").isNotNull() & F.col("value").isNotNull()).select(
        "key", "value", "partition", "offset", "timestamp")
    changes = user_change_records(user_log, one_per_record=False).select("key", "value", "offset", "timestamp")
    joined = asof_join(
        purchases,
        changes,
        key="key",
        time="timestamp",
        record_tiebreak=["partition", "offset"],
        change_tiebreak=["offset"],
        change_columns=["value"],
    ).distinct()
    matched = F.col("version").isNotNull() & F.col("version.value").isNotNull()
    reason = (
        F.when(matched, F.lit(None).cast("string"))
        .when(F.col("key_changes") == 0, F.lit(UNKNOWN_USER))
        .when(F.col("version").isNull(), F.lit(NOT_YET_CREATED))
        .otherwise(F.lit(DELETED))
    )
    return joined.select(
        "partition",
        "offset",
        "key",
        format_enriched(F.col("value"), F.col("version.value"), matched).alias("value"),
        matched.alias("matched"),
        reason.alias("reason"),
        F.col("value").alias("purchase"),
    )


def purchase_enrichment_asof_left(purchase_log: DataFrame, user_log: DataFrame) -> DataFrame:
    """Every purchase with the version in force at its time; misses kept."""
    return asof_enrichment(purchase_log, user_log).select("partition", "offset", "key", "value")


def purchase_enrichment_asof_inner(purchase_log: DataFrame, user_log: DataFrame) -> DataFrame:
    """Purchases that found a live user version at their time."""
    return asof_enrichment(purchase_log, user_log).where("matched").select("partition", "offset", "key", "value")


def purchase_versions(purchase_log: DataFrame, user_log: DataFrame) -> DataFrame:
    """Every purchase enriched by the dated user version that it falls into, and that version's place in the user log."""
    versions = user_versions(user_log).select("key", "value", "partition", "offset", "valid_from", "valid_to")
    purchases = purchase_log.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    joined = interval_join(
        purchases, versions, "key", "timestamp", "valid_from", "valid_to", ["partition", "offset"],
        ["value", "partition", "offset"]).distinct()
    version = F.col("interval")
    return joined.select(
        "partition", "offset", "key", format_enriched(F.col("value"), version["value"], version.isNotNull()).alias("value"),
        version["partition"].alias("version_partition"), version["offset"].alias("version_offset"))


def checked_purchase_versions(purchase_log: DataFrame, user_log: DataFrame) -> DataFrame:
    """:func:`purchase_versions`, once its values were found equal to those of the as-of join; an error otherwise."""
    matched = materialize(purchase_versions(purchase_log, user_log), "purchase-versions")
    # Every row counts up on one side and down on the other, so both sides move once.
    sides = matched.select("partition", "offset", "key", "value", F.lit(1).alias("n")).unionByName(
        purchase_enrichment_asof_left(purchase_log, user_log).withColumn("n", F.lit(-1)))
    unequal = sides.groupBy("partition", "offset", "key", "value").agg(F.sum("n").alias("n")).where("n != 0")
    different = unequal.agg(F.min(F.struct("partition", "offset"))).first()[0]
    if different is not None:
        raise ValueError(f"interval join and as-of join differ at partition {different['partition']} offset {different['offset']}")
    return matched


def enrichment_misses(purchase_log: DataFrame, user_log: DataFrame) -> DataFrame:
    """Purchases without a user at their time, with the reason."""
    return asof_enrichment(purchase_log, user_log).where(~F.col("matched")).select(
        "partition", "offset", "key", "reason"
    )


def enrichment_corrections(purchase_log: DataFrame, user_log: DataFrame) -> DataFrame:
    """Enriched purchases that later user changes made out of date: old_value and new_value.

    The old value has the user version in force at the purchase, the new one the
    final user table; purchases with equal values are left out.
    """
    users = materialize(
        current_user_table(user_log).select(F.col("key").alias("user"), F.col("value").alias("info")), "user-snapshot")
    joined = lookup_join(asof_enrichment(purchase_log, user_log), users, "key", "user")
    return joined.select(
        "partition", "offset", "key", F.col("value").alias("old_value"),
        format_enriched(F.col("purchase"), F.col("info"), F.col("user").isNotNull()).alias("new_value"),
    ).where("old_value != new_value")


def run_enrichment_corrections(
    spark: SparkSession, app_name: str, purchases_path: str, users_path: str, output_path: str
) -> None:
    """Write the corrected records to ``output_path``, keyed by the purchase key."""
    spark.sparkContext.setJobGroup(app_name, "enrichment corrections")
    corrections = enrichment_corrections(read_log(spark, purchases_path), read_log(spark, users_path))
    corrections.select("key", F.col("new_value").alias("value"), "partition", "offset").write.mode("overwrite").parquet(output_path)


def purchase_counts_by_user(purchase_log: DataFrame, user_log: DataFrame) -> DataFrame:
    """Purchases per current user (0 when none), with the current profile.

    Purchases are counted per key first (map-side combined), so the join sees
    one row per purchased key.
    """
    counts = purchase_records(purchase_log).groupBy("key").agg(F.count(F.lit(1)).alias("purchases"))
    users = current_user_table(user_log).select("key", "value")
    return users.join(counts, "key", "left").select(
        "key", "value", F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases")
    )


def run_purchase_enrichment(
    spark: SparkSession,
    app_name: str,
    purchases_path: str,
    users_path: str,
    output_path: str,
    checkpoint_path: str,
) -> None:
    """Batch enrichment job against the final user table.

    Builds the user table from the changelog (deletes applied) and writes it
    as a snapshot to ``<checkpoint>/<app_name>/users``; reads the purchases
    once and writes the ``left`` and ``inner`` outputs in the same pass, as
    ``<output>/output=left`` and ``<output>/output=inner``, each row keyed by
    the purchase key.
    """
    spark.sparkContext.setJobGroup(app_name, "purchase enrichment")
    snapshot = f"{checkpoint_path}/{app_name}/users"
    current_user_table(read_log(spark, users_path)).write.mode("overwrite").parquet(snapshot)
    users = spark.read.parquet(snapshot).select("key", "value").alias("u")
    purchases = purchase_records(read_log(spark, purchases_path)).alias("p")
    joined = lookup_join(purchases, users, "key", "key", how="left")
    matched = F.col("u.key").isNotNull()
    enriched = joined.select(
        F.col("p.partition").alias("partition"),
        F.col("p.offset").alias("offset"),
        F.col("p.key").alias("key"),
        format_enriched(F.col("p.value"), F.col("u.value"), matched).alias("value"),
        matched.alias("matched"),
    )
    # Both outputs from one pass: every row goes to output=left, matched rows
    # also to output=inner; nothing is cached between two writes.
    both_outputs(enriched).write.mode("overwrite").partitionBy("output").parquet(output_path)


# Expected-result SQL (DuckDB) over views user_changes and user_purchases.
_USERS_SQL = """
WITH u AS (SELECT DISTINCT "partition", "offset", "timestamp", key, value FROM user_changes WHERE key IS NOT NULL),
p AS (SELECT DISTINCT "partition", "offset", "timestamp", key, value FROM user_purchases
      WHERE key IS NOT NULL AND value IS NOT NULL),
latest AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) = 1),
live AS (SELECT * FROM latest WHERE value IS NOT NULL)
"""

_FINAL_SQL = _USERS_SQL + """,
e AS (SELECT p."partition", p."offset", p.key, l.key IS NOT NULL AS matched,
        CASE WHEN l.key IS NOT NULL THEN 'Purchase=' || p.value || ',UserInfo=[' || l.value || ']'
             ELSE 'Purchase=' || p.value || ',UserInfo=null' END AS value
      FROM p LEFT JOIN live l ON p.key = l.key)
"""

CURRENT_USER_TABLE_SQL = _USERS_SQL + """SELECT key, value, "partition", "offset", "timestamp" FROM live"""

LOG_COMPACT_SQL = _USERS_SQL + """SELECT key, value, "partition", "offset", "timestamp" FROM latest"""

DELETED_USERS_SQL = _USERS_SQL + """
SELECT key, "partition", "offset", "timestamp" AS deleted_at FROM latest WHERE value IS NULL
"""

PURCHASE_ENRICHMENT_LEFT_SQL = _FINAL_SQL + """SELECT "partition", "offset", key, value FROM e"""

PURCHASE_ENRICHMENT_INNER_SQL = _FINAL_SQL + """SELECT "partition", "offset", key, value FROM e WHERE matched"""

PURCHASE_ENRICHMENT_SQL = _FINAL_SQL + """
SELECT 'left' AS output, "partition", "offset", key, value FROM e
UNION ALL
SELECT 'inner' AS output, "partition", "offset", key, value FROM e WHERE matched
"""

PURCHASE_COUNTS_BY_USER_SQL = _USERS_SQL + """
SELECT l.key, l.value, CAST(count(p.key) AS BIGINT) AS purchases
FROM live l LEFT JOIN p ON p.key = l.key GROUP BY l.key, l.value
"""

_ASOF_SQL = _USERS_SQL + """,
v AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY key, "timestamp" ORDER BY "offset" DESC) = 1),
known AS (SELECT DISTINCT key FROM u),
a AS (SELECT p."partition", p."offset", p.key, p.value AS purchase, v."offset" AS v_offset, v.value AS info
      FROM p ASOF LEFT JOIN v ON p.key = v.key AND p."timestamp" >= v."timestamp"),
e AS (SELECT a.*, v_offset IS NOT NULL AND info IS NOT NULL AS matched,
        CASE WHEN v_offset IS NOT NULL AND info IS NOT NULL
             THEN 'Purchase=' || purchase || ',UserInfo=[' || info || ']'
             ELSE 'Purchase=' || purchase || ',UserInfo=null' END AS value,
        CASE WHEN v_offset IS NOT NULL AND info IS NOT NULL THEN NULL
             WHEN a.key NOT IN (SELECT key FROM known) THEN 'unknown user'
             WHEN v_offset IS NULL THEN 'not yet created'
             ELSE 'deleted' END AS reason
      FROM a)
"""

PURCHASE_ENRICHMENT_ASOF_LEFT_SQL = _ASOF_SQL + """SELECT "partition", "offset", key, value FROM e"""

PURCHASE_ENRICHMENT_ASOF_INNER_SQL = _ASOF_SQL + """SELECT "partition", "offset", key, value FROM e WHERE matched"""

PURCHASE_VERSIONS_SQL = _ASOF_SQL + """
SELECT e."partition", e."offset", e.key, e.value, CASE WHEN matched THEN u."partition" END AS version_partition,
       CASE WHEN matched THEN v_offset END AS version_offset
FROM e LEFT JOIN u ON u.key = e.key AND u."offset" = v_offset
"""

ENRICHMENT_MISSES_SQL = _ASOF_SQL + """SELECT "partition", "offset", key, reason FROM e WHERE NOT matched"""

ENRICHMENT_CORRECTIONS_SQL = f"""
SELECT "partition", "offset", o.key, o.value AS old_value, n.value AS new_value
FROM ({PURCHASE_ENRICHMENT_ASOF_LEFT_SQL}) o JOIN ({PURCHASE_ENRICHMENT_LEFT_SQL}) n USING ("partition", "offset")
WHERE o.value <> n.value
"""

USER_VERSIONS_SQL = _USERS_SQL + """,
n AS (SELECT *, lead("timestamp") OVER (PARTITION BY key ORDER BY "timestamp", "offset") AS valid_to FROM u)
SELECT key, value, "partition", "offset", "timestamp" AS valid_from, valid_to FROM n WHERE value IS NOT NULL
"""


# Queries over a folder of log tables (user_changes and user_purchases).
def _logs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    from keyflow.sources.logs import log_table

    return log_table(spark, tables_dir, "user_purchases"), log_table(spark, tables_dir, "user_changes")


def _users(spark: SparkSession, tables_dir: str) -> DataFrame:
    from keyflow.sources.logs import log_table

    return log_table(spark, tables_dir, "user_changes")


def purchase_enrichment_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchase_enrichment(*_logs(spark, tables_dir))


def purchase_enrichment_left_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchase_enrichment_left(*_logs(spark, tables_dir))


def purchase_enrichment_inner_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchase_enrichment_inner(*_logs(spark, tables_dir))


def purchase_enrichment_asof_left_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchase_enrichment_asof_left(*_logs(spark, tables_dir))


def purchase_versions_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checked_purchase_versions(*_logs(spark, tables_dir))


def purchase_enrichment_asof_inner_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchase_enrichment_asof_inner(*_logs(spark, tables_dir))


def enrichment_misses_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrichment_misses(*_logs(spark, tables_dir))


def enrichment_corrections_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrichment_corrections(*_logs(spark, tables_dir))


def purchase_counts_by_user_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchase_counts_by_user(*_logs(spark, tables_dir))


def current_user_table_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_user_table(_users(spark, tables_dir))


def deleted_users_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deleted_users(_users(spark, tables_dir))


def log_compact_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_log_compact(_users(spark, tables_dir))


def user_versions_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_versions(_users(spark, tables_dir))

# Both outputs of the as-of enrichment, as the live enrichment stream writes them.
PURCHASE_ENRICHMENT_ASOF_SQL = _ASOF_SQL + """
SELECT 'left' AS output, "partition", "offset", key, value FROM e
UNION ALL
SELECT 'inner' AS output, "partition", "offset", key, value FROM e WHERE matched
"""
