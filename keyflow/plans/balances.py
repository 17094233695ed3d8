"""Account balances from a log of JSON transactions keyed by account.

Each counted transaction adds one to its account's count and its amount to the
balance; the balance also carries the greatest event time seen. The account is
the record key (the JSON ``name`` is not used for booking). Records with a null
key or value are skipped; payloads that are not JSON, not a JSON object, or
have no ``amount`` field are quarantined with the reason.

All per-record work (JSON decoding, lenient amounts, time parsing) is built-in
Spark expressions inside whole-stage code generation; totals are partial
aggregates combined map-side, so an account holding a large share of the log
is not a straggler.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.times import iso_instant, utc_day
from keyflow.functions.transactions import (
    NOT_JSON,
    bad_transaction,
    balance_json,
    event_time,
    json_fields,
    json_string,
    lenient_amount,
)
from keyflow.operators.aggregates import running_aggregate
from keyflow.sources.logs import read_log, records, spread

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def transaction_records(bank_log: DataFrame) -> DataFrame:
    """One row per record with a key and a value."""
    return records(bank_log, ["key", "value", "timestamp"]).where(
        F.col("key").isNotNull() & F.col("value").isNotNull()
    )


def _decoded(bank_log: DataFrame, with_value: bool = True, with_name: bool = True) -> DataFrame:
    """Decoded records, one per record id.

    Decoding is done where the log is scanned, if that keeps all cores busy; copies of
    a record decode identically, so redelivered copies are dropped on the
    decoded tuple, and without ``with_value`` the exchange carries a few
    typed columns instead of the JSON text.
    """
    recs = spread(bank_log).where(F.col("key").isNotNull() & F.col("value").isNotNull())
    fields = json_fields("value")
    parsed = recs.select("partition", "offset", "timestamp", "key", "value", fields.alias("_j"))
    bad = bad_transaction(F.col("value"), F.col("_j"))
    decoded = parsed.select(
        "partition",
        "offset",
        "timestamp",
        "key",
        *([json_string(F.col("_j.name")).alias("name")] if with_name else []),
        F.when(bad.isNull(), lenient_amount(F.col("_j.amount"))).alias("amount"),
        event_time(F.col("_j.time")).alias("event_time"),
        bad.alias("bad"),
        *(["value"] if with_value else []),
    )
    return decoded.distinct()


def decode_transactions(bank_log: DataFrame) -> DataFrame:
    """Typed transactions, bad records flagged.

    Columns: partition, offset, timestamp, key, name (when a JSON string),
    amount (null for bad records), event_time, bad (reason or null).
    """
    return _decoded(bank_log, with_value=False)


def counted_transactions(bank_log: DataFrame) -> DataFrame:
    """Transactions that count toward balances."""
    return _decoded(bank_log, with_value=False, with_name=False).where(F.col("bad").isNull())


def transaction_quarantine(bank_log: DataFrame) -> DataFrame:
    """Records that cannot be counted: partition, offset, key, value, reason."""
    return (
        _decoded(bank_log)
        .where(F.col("bad").isNotNull())
        .select("partition", "offset", "key", "value", F.col("bad").alias("reason"))
    )


def balance_totals(transactions: DataFrame) -> DataFrame:
    """Per account with a counted record: count, balance (64-bit sum) and greatest event time.

    Bad records (non-null ``bad``) may be present and are not counted. The
    test is inside the aggregate, so the payload is decoded once, after the
    records are spread, instead of again in a filter pushed into the scan.
    """
    ok = F.col("bad").isNull()
    totals = transactions.groupBy("key").agg(
        F.count_if(ok).alias("count"),
        F.sum(F.when(ok, F.col("amount"))).cast("long").alias("balance"),
        F.max(F.when(ok, F.col("event_time"))).alias("time"),
    )
    return totals.where(F.col("count") > 0)


def balance_value(totals: DataFrame) -> DataFrame:
    """(key, value) with value the compact JSON ``{"count","balance","time"}``."""
    return totals.select("key", balance_json("count", "balance", iso_instant("time")).alias("value"))


def account_balances(bank_log: DataFrame) -> DataFrame:
    """Current balance per account as (key, JSON value), event-time form."""
    return balance_value(balance_totals(_decoded(bank_log, with_value=False, with_name=False)))


def account_balances_wall_clock(bank_log: DataFrame) -> DataFrame:
    """Balances whose time is when the job applied the account's last transaction.

    Every row of one run is applied in the same query, so the time is the
    query's processing time.
    """
    totals = balance_totals(_decoded(bank_log, with_value=False, with_name=False))
    return totals.select("key", "count", "balance", F.current_timestamp().alias("time"))


def account_balances_wall_clock_json(bank_log: DataFrame) -> DataFrame:
    """The wall-clock balances as published: (key, compact JSON)."""
    totals = account_balances_wall_clock(bank_log)
    return balance_value(totals)


def amount_or_zero(bank_log: DataFrame) -> DataFrame:
    """Each transaction's amount, 0 where the payload is not JSON."""
    decoded = decode_transactions(bank_log)
    return decoded.where(F.col("bad").isNull() | (F.col("bad") == NOT_JSON)).select(
        "partition", "offset", "key", F.coalesce("amount", F.lit(0).cast("long")).alias("amount")
    )


def latest_event_time(bank_log: DataFrame) -> DataFrame:
    """Greatest event time per account with a counted record."""
    return (
        counted_transactions(bank_log)
        .groupBy("key")
        .agg(F.max("event_time").alias("latest_time"))
    )


def name_key_mismatch(bank_log: DataFrame) -> DataFrame:
    """Transactions whose JSON ``name`` differs from the record key, compared exactly."""
    return (
        decode_transactions(bank_log)
        .where(F.col("name").isNotNull() & (F.col("name") != F.col("key")))
        .select("partition", "offset", "key", "name")
    )


def balance_updates(bank_log: DataFrame) -> DataFrame:
    """Every intermediate balance: one row per counted transaction, in log order.

    An account's records share a log partition and are ordered by offset. The
    running totals use the chunked running aggregate, so a hot account is
    spread over all tasks.
    """
    # Bad records have no amount; dropping them only now keeps the decoding out of the scan's filter.
    tx = _decoded(bank_log, with_value=False, with_name=False)
    counted_time = F.when(F.col("bad").isNull(), F.col("event_time"))
    running = running_aggregate(
        tx,
        keys=["key"],
        order=["partition", "offset"],
        aggs=[("count", "count", "amount"), ("balance", "sum", "amount"), ("time", "max", counted_time)],
    ).where("bad is null")
    return running.select(
        "partition", "offset", "key", F.col("count").cast("long"), F.col("balance").cast("long"), "time"
    )


def late_transactions(bank_log: DataFrame) -> DataFrame:
    """Transactions with an event time earlier than one their account already showed."""
    tx = counted_transactions(bank_log).select("partition", "offset", "key", "event_time")
    running = running_aggregate(
        tx, keys=["key"], order=["partition", "offset"], aggs=[("max_before", "max", "event_time")], inclusive=False
    )
    late = running.where(F.col("event_time") < F.col("max_before"))
    gap_us = F.unix_micros("max_before") - F.unix_micros("event_time")
    return late.select(
        "partition", "offset", "key", "event_time", "max_before", F.floor(gap_us / 1000).cast("long").alias("late_ms")
    )


def balance_overflow_accounts(bank_log: DataFrame) -> DataFrame:
    """Accounts whose balance leaves the 32-bit range, with the wrapped 32-bit value."""
    totals = balance_totals(_decoded(bank_log, with_value=False, with_name=False))
    wrapped = F.pmod(F.col("balance") + F.lit(2**31), F.lit(2**32)) - F.lit(2**31)
    return totals.where((F.col("balance") < INT32_MIN) | (F.col("balance") > INT32_MAX)).select(
        "key", "balance", wrapped.cast("int").alias("wrapped")
    )


def balance_changelog_daily(bank_log: DataFrame) -> DataFrame:
    """The balance table's changes, one batch per UTC day of record time.

    Per (account, day) totals, then running totals over days per account: at
    most one row per account and day enters that window.
    """
    tx = counted_transactions(bank_log).withColumn("day", utc_day("timestamp"))
    daily = tx.groupBy("key", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"), F.max("event_time").alias("t")
    )
    w = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "day",
        "key",
        F.sum("n").over(w).cast("long").alias("count"),
        F.sum("s").over(w).cast("long").alias("balance"),
        F.max("t").over(w).alias("time"),
    )


def run_account_balances(
    spark: SparkSession,
    app_name: str,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    time_mode: str = "event",
    partitions: int = 4,
    on_error: str = "quarantine",
) -> None:
    """Batch balance job.

    Reads the transaction log from its earliest record with the envelope
    schema, writes bad records to ``<output>/quarantine`` and publishes the
    balances to ``<output>/balances`` as a compacted log of ``partitions``
    partitions: one current (key, JSON) record per account. ``on_error`` is
    ``"quarantine"`` (bad records set aside with the reason) or ``"fail"``
    (the job stops at the first bad record). ``time_mode`` is ``"event"`` (greatest event
    time) or ``"processing"`` (time the job applied the account).
    """
    from keyflow.plans.logs import publish_log
    from keyflow.sources.logs import write_log

    spark.sparkContext.setJobGroup(app_name, "account balances")
    log = read_log(spark, input_path)
    if on_error == "fail":
        from keyflow.operators.records import fail_on_bad

        fail_on_bad(transaction_quarantine(log), "reason", "transaction")
    else:
        transaction_quarantine(log).write.mode("overwrite").parquet(f"{output_path}/quarantine")
    if time_mode == "event":
        out = account_balances(log)
    else:
        out = account_balances_wall_clock_json(log)
    # One current record per account, keyed, as a compacted log.
    published = publish_log(out.withColumn("timestamp", F.current_timestamp()), partitions, order=["key"])
    write_log(published, f"{output_path}/balances", "overwrite")


def run_decode_transactions(spark: SparkSession, app_name: str, input_path: str, output_path: str) -> None:
    """Write the typed transaction table (bad records flagged) to ``output_path``."""
    spark.sparkContext.setJobGroup(app_name, "decode transactions")
    decode_transactions(read_log(spark, input_path)).write.mode("overwrite").parquet(output_path)


# Expected-result SQL (DuckDB) over a view named bank_transactions. Repeated JSON
# fields: DuckDB's extractors return the first occurrence, so the last one is
# picked from json_each by element id.
_DECODED_SQL = r"""
WITH r AS (
  SELECT DISTINCT "partition", "offset", "timestamp", key, value FROM bank_transactions
  WHERE key IS NOT NULL AND value IS NOT NULL),
k AS (
  SELECT *, json_valid(value) AS ok,
         CASE WHEN json_valid(value) THEN json_type(value) END AS jt FROM r),
obj AS (SELECT * FROM k WHERE ok AND jt = 'OBJECT'),
f AS (
  SELECT obj."partition", obj."offset",
    bool_or(e.key = 'amount') AS has_amount,
    arg_max(e.type, e.id) FILTER (WHERE e.key = 'amount') AS a_type,
    arg_max(e.atom::VARCHAR, e.id) FILTER (WHERE e.key = 'amount') AS a_text,
    arg_max(e.type, e.id) FILTER (WHERE e.key = 'time') AS t_type,
    arg_max(e.atom::VARCHAR, e.id) FILTER (WHERE e.key = 'time') AS t_text,
    arg_max(e.type, e.id) FILTER (WHERE e.key = 'name') AS n_type,
    arg_max(e.atom::VARCHAR, e.id) FILTER (WHERE e.key = 'name') AS n_text
  FROM obj, json_each(obj.value) e GROUP BY obj."partition", obj."offset"),
d AS (
  SELECT k."partition", k."offset", k."timestamp", k.key, k.value,
    CASE WHEN NOT k.ok THEN 'not json' WHEN k.jt <> 'OBJECT' THEN 'not an object'
         WHEN coalesce(f.has_amount, false) = false THEN 'no amount' END AS bad,
    f.a_type, f.a_text, f.t_type, f.t_text, f.n_type, f.n_text
  FROM k LEFT JOIN f ON k."partition" = f."partition" AND k."offset" = f."offset"),
decoded AS (
  SELECT "partition", "offset", "timestamp", key, value, bad,
    CASE WHEN n_type = 'VARCHAR' THEN json_extract_string(n_text::JSON, '$') END AS name,
    CASE WHEN bad IS NULL THEN coalesce(
      CASE
        WHEN a_type IN ('BIGINT', 'UBIGINT', 'INTEGER') THEN try_cast(a_text AS BIGINT)
        WHEN a_type = 'DOUBLE' THEN try_cast(trunc(try_cast(a_text AS DOUBLE)) AS BIGINT)
        WHEN a_type = 'BOOLEAN' THEN CASE WHEN a_text = 'true' THEN 1 ELSE 0 END
        WHEN a_type = 'VARCHAR' THEN coalesce(
          CASE WHEN regexp_full_match(trim(json_extract_string(a_text::JSON, '$')), '[+-]?[0-9]+')
               THEN try_cast(trim(json_extract_string(a_text::JSON, '$')) AS BIGINT) END,
          try_cast(trunc(try_cast(trim(json_extract_string(a_text::JSON, '$')) AS DOUBLE)) AS BIGINT))
      END, 0) END AS amount,
    CASE WHEN t_type = 'VARCHAR'
          AND regexp_full_match(json_extract_string(t_text::JSON, '$'),
              '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
         THEN try_cast(json_extract_string(t_text::JSON, '$') AS TIMESTAMPTZ) END AS event_time
  FROM d)
"""

_ISO = r"""(strftime(timezone('UTC', {t}), '%Y-%m-%dT%H:%M:%S') ||
  CASE WHEN epoch_us({t}) % 1000000 = 0 THEN ''
       WHEN epoch_us({t}) % 1000 = 0 THEN '.' || lpad(CAST((epoch_us({t}) % 1000000) // 1000 AS VARCHAR), 3, '0')
       ELSE '.' || lpad(CAST(epoch_us({t}) % 1000000 AS VARCHAR), 6, '0') END || 'Z')"""

DECODE_TRANSACTIONS_SQL = _DECODED_SQL + """
SELECT "partition", "offset", "timestamp", key, name, amount, event_time, bad FROM decoded
"""

TRANSACTION_QUARANTINE_SQL = _DECODED_SQL + """
SELECT "partition", "offset", key, value, bad AS reason FROM decoded WHERE bad IS NOT NULL
"""

ACCOUNT_BALANCES_SQL = _DECODED_SQL + """,
t AS (SELECT key, count(*) AS c, CAST(sum(amount) AS BIGINT) AS b, max(event_time) AS et
      FROM decoded WHERE bad IS NULL GROUP BY key)
SELECT key, '{"count":' || c || ',"balance":' || b ||
       coalesce(',"time":"' || """ + _ISO.format(t="et") + """ || '"', '') || '}' AS value
FROM t
"""

AMOUNT_OR_ZERO_SQL = _DECODED_SQL + """
SELECT "partition", "offset", key, coalesce(amount, 0) AS amount FROM decoded
WHERE bad IS NULL OR bad = 'not json'
"""

LATEST_EVENT_TIME_SQL = _DECODED_SQL + """
SELECT key, max(event_time) AS latest_time FROM decoded WHERE bad IS NULL GROUP BY key
"""

NAME_KEY_MISMATCH_SQL = _DECODED_SQL + """
SELECT "partition", "offset", key, name FROM decoded WHERE name IS NOT NULL AND name <> key
"""

BALANCE_UPDATES_SQL = _DECODED_SQL + """
SELECT "partition", "offset", key,
  count(*) OVER w AS count,
  CAST(sum(amount) OVER w AS BIGINT) AS balance,
  max(event_time) OVER w AS time
FROM decoded WHERE bad IS NULL
WINDOW w AS (PARTITION BY key ORDER BY "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

LATE_TRANSACTIONS_SQL = _DECODED_SQL + """,
m AS (
  SELECT "partition", "offset", key, event_time,
    max(event_time) OVER (PARTITION BY key ORDER BY "partition", "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM decoded WHERE bad IS NULL)
SELECT "partition", "offset", key, event_time, max_before,
  CAST((epoch_us(max_before) - epoch_us(event_time)) // 1000 AS BIGINT) AS late_ms
FROM m WHERE event_time < max_before
"""

BALANCE_OVERFLOW_ACCOUNTS_SQL = _DECODED_SQL + """,
t AS (SELECT key, CAST(sum(amount) AS BIGINT) AS balance FROM decoded WHERE bad IS NULL GROUP BY key)
SELECT key, balance,
  CAST(((balance::HUGEINT + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 AS INTEGER) AS wrapped
FROM t WHERE balance < -2147483648 OR balance > 2147483647
"""

BALANCE_CHANGELOG_DAILY_SQL = _DECODED_SQL + """,
dd AS (
  SELECT key, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
    count(*) AS n, sum(amount) AS s, max(event_time) AS t
  FROM decoded WHERE bad IS NULL GROUP BY ALL)
SELECT day, key,
  CAST(sum(n) OVER w AS BIGINT) AS count,
  CAST(sum(s) OVER w AS BIGINT) AS balance,
  max(t) OVER w AS time
FROM dd
WINDOW w AS (PARTITION BY key ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


# Queries over a folder of log tables (<tables_dir>/bank_transactions.parquet).
def _tx(spark: SparkSession, tables_dir: str) -> DataFrame:
    from keyflow.sources.logs import log_table

    return log_table(spark, tables_dir, "bank_transactions")


def account_balances_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return account_balances(_tx(spark, tables_dir))


def account_balances_wall_clock_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return account_balances_wall_clock(_tx(spark, tables_dir))


def balance_updates_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return balance_updates(_tx(spark, tables_dir))


def transaction_quarantine_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transaction_quarantine(_tx(spark, tables_dir))


def decode_transactions_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_transactions(_tx(spark, tables_dir))


def amount_or_zero_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return amount_or_zero(_tx(spark, tables_dir))


def latest_event_time_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_event_time(_tx(spark, tables_dir))


def late_transactions_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_transactions(_tx(spark, tables_dir))


def name_key_mismatch_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return name_key_mismatch(_tx(spark, tables_dir))


def balance_overflow_accounts_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return balance_overflow_accounts(_tx(spark, tables_dir))


def balance_changelog_daily_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return balance_changelog_daily(_tx(spark, tables_dir))


def observe_records_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    from keyflow.operators.records import observe_records

    observed, _ = observe_records(_tx(spark, tables_dir), "bank_transactions")
    return observed.select("key", "value", "partition", "offset", "timestamp")
