"""Restart-safe streaming forms of the word, balance, preference and user-table jobs.

Every job takes an application name and input, output and checkpoint
locations. Its query checkpoint lives at ``<checkpoint>/<app_name>/<part>``:
restarting under the same name resumes the totals from the committed state
and input positions; a new name replays the log from its earliest record.
Outputs are update logs (see :mod:`keyflow.streaming.sinks`) written from
``foreachBatch`` with one overwrite per batch id, so a batch replayed after a
failure between its write and its commit changes nothing.

Redelivered copies of a record are dropped by ``(partition, offset)``, whose state
holds ranges of offsets. The RocksDB state store is selected when none is configured.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.functions.codecs import decimal_text, long_bytes, utf8_bytes
from keyflow.functions.enrich import format_enriched
from keyflow.functions.text import words
from keyflow.functions.times import iso_instant, utc_day
from keyflow.functions.transactions import bad_transaction, balance_json, instant, json_fields, lenient_amount
from keyflow.operators.aggregates import running_aggregate
from keyflow.session import publish, published
from keyflow.sources.logs import read_log_stream, records
from keyflow.streaming.sinks import BATCH_COLUMN, add_to_history, compact_updates, latest_updates, update_log_writer, write_batch

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Micro-batch cadence of continuously running queries: changed keys are
# emitted once per interval (several updates of one key are merged).
TRIGGER_INTERVAL = "10 seconds"



def use_rocksdb_state(spark: SparkSession) -> None:
    """Select the RocksDB state store unless the session already chose one."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None):
        spark.conf.set(key, ROCKSDB)


def _start(
    df: DataFrame,
    name: str,
    checkpoint: str,
    writer,
    output_mode: str,
    available_now: bool,
) -> StreamingQuery:
    w = (
        df.writeStream.queryName(name)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(writer)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=TRIGGER_INTERVAL)
    return w.start()


def _quarantine_query(
    bad: DataFrame, app_name: str, output_path: str, checkpoint_path: str, available_now: bool
) -> StreamingQuery:
    w = (
        bad.writeStream.queryName(f"{app_name}-quarantine")
        .outputMode("append")
        .format("parquet")
        .option("path", f"{output_path}/{app_name}/quarantine")
        .option("checkpointLocation", f"{checkpoint_path}/{app_name}/quarantine")
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=TRIGGER_INTERVAL)
    return w.start()


def start_word_count_stream(
    spark: SparkSession,
    app_name: str,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    alphabet: str = "ascii",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Streaming word count: each micro-batch emits the new total of every word it changed.

    ASCII: ``<output>/<app name>/updates`` holds (word, count as decimal text). Unicode:
    (word, count BIGINT) plus ``key``/``value`` bytes, the UTF-8 word and the
    8-byte big-endian count, as published. Null lines go to
    ``<output>/<app name>/quarantine``.
    """
    use_rocksdb_state(spark)
    log = read_log_stream(spark, input_path, max_files_per_trigger=max_files_per_trigger)
    lines = records(log, ["key", "value", "timestamp"])
    counts = (
        lines.where(F.col("value").isNotNull())
        .select(F.explode(words("value", alphabet)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )

    def shaped(df: DataFrame) -> DataFrame:
        if alphabet == "ascii":
            return df.select("word", decimal_text("count").alias("count"))
        return df.select("word", "count", utf8_bytes("word").alias("key"), long_bytes("count").alias("value"))

    q1 = _start(
        counts, f"{app_name}-counts", f"{checkpoint_path}/{app_name}/counts",
        update_log_writer(f"{output_path}/{app_name}/updates", shaped, ["word"]), "update", available_now,
    )
    bad = records(log.where(F.col("value").isNull()), ["key", "timestamp"]).select(
        "partition", "offset", "timestamp", "key", F.lit("null value").alias("reason")
    )
    q2 = _quarantine_query(bad, app_name, output_path, checkpoint_path, available_now)
    return [q1, q2]


def _counted(given: DataFrame, strict: bool = False, wall_clock: bool = False) -> DataFrame:
    """Counted transactions of a stream, each once; with ``strict``, a bad one raises an error instead of being left out.

    Payloads are decoded where the log is scanned, so that only what counts moves on to
    where copies are dropped. A bad record goes there without its key: its offset was seen.
    """
    decoded = given.withColumn("_j", json_fields("value")).withColumn("bad", bad_transaction(F.col("value"), F.col("_j")))
    key = F.when(F.col("bad").isNull(), F.col("key"))
    if strict:
        place = F.format_string("bad transaction at partition %d offset %d: %s", "partition", "offset", "bad")
        key = key.otherwise(F.raise_error(place).cast("string"))
    # Times move as text: the state function would round a column of numbers with nulls.
    text = F.try_variant_get(F.col("_j.time"), "$", "string")
    placed = ["partition", "offset", "timestamp"]
    read = records(decoded.select(*placed, key.alias("key"), lenient_amount(F.col("_j.amount")).alias("amount"), text.alias("time")))
    time = F.current_timestamp() if wall_clock else instant(F.col("time"))
    return read.where(F.col("key").isNotNull()).select(*placed, "key", "amount", time.alias("event_time"))


def _bad_transactions_query(
    given: DataFrame, app_name: str, output_path: str, checkpoint_path: str, available_now: bool
) -> StreamingQuery:
    # Only bad records, so there are few offsets to remember.
    reason = bad_transaction("value")
    bad = records(given.where(reason.isNotNull()), ["key", "value"]).select(
        "partition", "offset", "key", "value", reason.alias("reason"))
    return _quarantine_query(bad, app_name, output_path, checkpoint_path, available_now)


def start_balance_stream(
    spark: SparkSession,
    app_name: str,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    wall_clock: bool = False,
    on_error: str = "quarantine",
) -> list[StreamingQuery]:
    """Exactly-once account balances: ``<output>/<app name>/updates`` holds (key, JSON value) per touched account.

    An account's time is its greatest event time or, with ``wall_clock``, the start of
    the micro-batch that applied its last transaction.

    Input positions, the record ids seen and the per-account totals are
    committed together in the checkpoint; the output of a batch is an
    overwrite keyed by its batch id, so failures anywhere neither lose nor
    double a transaction.

    Bad records go to ``<output>/<app name>/quarantine``. With ``on_error="fail"``, the
    micro-batch of a bad record fails as a whole instead: the query stops with an error
    that names the record, none of the batch counts, and a restart stops there again
    until the record is gone from the input.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError(f"on_error is quarantine or fail, not {on_error!r}")
    use_rocksdb_state(spark)
    log = read_log_stream(spark, input_path, max_files_per_trigger=max_files_per_trigger)
    given = log.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    counted = _counted(given, on_error == "fail", wall_clock)
    totals = counted.groupBy("key").agg(
        F.count("amount").alias("count"), F.sum("amount").cast("long").alias("balance"),
        F.max("event_time").alias("time"),
    )

    def shaped(df: DataFrame) -> DataFrame:
        return df.select("key", balance_json("count", "balance", iso_instant("time")).alias("value"))

    q1 = _start(
        totals, f"{app_name}-balances", f"{checkpoint_path}/{app_name}/balances",
        update_log_writer(f"{output_path}/{app_name}/updates", shaped, ["key"]), "update", available_now,
    )
    if on_error == "fail":
        return [q1]
    return [q1, _bad_transactions_query(given, app_name, output_path, checkpoint_path, available_now)]


def start_balance_changelog_stream(
    spark: SparkSession,
    app_name: str,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Append account balances to a changelog, one record per micro-batch for each account that it touched.

    However many transactions of an account a micro-batch holds,
    ``<output>/<app name>/changelog`` gets one record: ``day`` (UTC, of the account's
    latest record), ``key``, and ``count``, ``balance`` and greatest event ``time`` so far.
    Earlier records stay. Bad transactions go to ``<output>/<app name>/quarantine``.
    """
    use_rocksdb_state(spark)
    log = read_log_stream(spark, input_path, max_files_per_trigger=max_files_per_trigger)
    given = log.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    totals = _counted(given).groupBy("key").agg(
        F.max(utc_day("timestamp")).alias("day"), F.count("*").alias("count"), F.sum("amount").cast("long").alias("balance"),
        F.max("event_time").alias("time"))
    changelog = update_log_writer(f"{output_path}/{app_name}/changelog", lambda df: df.select("day", "key", "count", "balance", "time"))
    q1 = _start(totals, f"{app_name}-changelog", f"{checkpoint_path}/{app_name}/changelog", changelog, "update", available_now)
    return [q1, _bad_transactions_query(given, app_name, output_path, checkpoint_path, available_now)]


def start_user_table_stream(
    spark: SparkSession,
    app_name: str,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain the current user table from the changelog stream.

    Streaming state keeps the latest record per user (greatest offset, so a
    redelivered copy changes nothing). Each micro-batch writes the users it changed to
    ``<output>/<app name>/updates``; deleted ones are marked. ``latest_updates`` by
    ``key`` gives the table.
    """
    use_rocksdb_state(spark)
    log = read_log_stream(spark, input_path, max_files_per_trigger=max_files_per_trigger)
    latest = (
        log.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.max_by(F.struct("value", "partition", "offset", "timestamp"), "offset").alias("_l"))
    )

    def shaped(df: DataFrame) -> DataFrame:
        return df.select("key", "_l.*", F.col("_l.value").isNull().alias("deleted"))

    return _start(
        latest, f"{app_name}-users", f"{checkpoint_path}/{app_name}/users",
        update_log_writer(f"{output_path}/{app_name}/updates", shaped, ["key"]), "update", available_now,
    )


def start_preference_stream(
    spark: SparkSession,
    app_name: str,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Streaming colour counts with retractions.

    Each user's current colour is state, kept for groups of users (``applyInPandasWithState``),
    which turns accepted votes into signed changes, summed per colour. Each micro-batch
    writes the new count of every colour whose count changed, zero included, to
    ``<output>/<app name>/updates`` as (colour, count text). Micro-batches must follow the
    vote order (timestamp, partition, offset).
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    from keyflow.functions.votes import accepted_colour, bad_vote, vote_colour, vote_user
    from keyflow.streaming.state import USER_GROUPS, USERS_STATE, VOTE_DELTAS, apply_votes_of_many

    use_rocksdb_state(spark)
    log = read_log_stream(spark, input_path, max_files_per_trigger=max_files_per_trigger,
        max_bytes_per_trigger=max_bytes_per_trigger)
    bad = bad_vote("value")
    votes = log.where(bad.isNull()).select(
        vote_user("value").alias("user"),
        vote_colour("value").alias("colour"),
        F.unix_micros("timestamp").alias("ts"),
        "partition",
        "offset",
    ).where(accepted_colour("colour"))
    grouped = votes.withColumn("users", F.pmod(F.xxhash64("user"), F.lit(USER_GROUPS)))
    deltas = grouped.groupBy("users").applyInPandasWithState(
        apply_votes_of_many, VOTE_DELTAS, USERS_STATE, "append", GroupStateTimeout.NoTimeout
    )
    counts = deltas.groupBy("colour").agg(F.sum("delta").cast("long").alias("count"))

    updates = f"{output_path}/{app_name}/updates"

    def write_changed(df: DataFrame, batch_id: int) -> None:
        counted = df.select("colour", decimal_text("count").alias("count"))
        before = latest_updates(df.sparkSession, updates, ["colour"], before=batch_id)
        if before is not None:
            counted = counted.join(before, ["colour", "count"], "left_anti")
        write_batch(counted, batch_id, updates)
        compact_updates(df.sparkSession, updates, ["colour"], batch_id)

    q1 = _start(counts, f"{app_name}-colours", f"{checkpoint_path}/{app_name}/colours", write_changed, "update", available_now)
    rejected = records(log, ["value"]).where(bad_vote("value").isNotNull()).select(
        "partition", "offset", "value", bad_vote("value").alias("reason")
    )
    q2 = _quarantine_query(rejected, app_name, output_path, checkpoint_path, available_now)
    return [q1, q2]


def start_enrichment_replay(
    spark: SparkSession,
    app_name: str,
    purchases_path: str,
    users_path: str,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream purchases from the start against the user table loaded before the stream begins.

    The user table is built from the changelog and published as a whole under
    ``<checkpoint>/<app_name>/users`` before the first micro-batch. A restart uses the
    same table; one after a crash while it was written builds it again. Each
    micro-batch is joined once and both outputs are written in one pass to
    ``<output>/<app name>/enriched/batch_id=<n>/output=left|inner``.
    """
    from keyflow.operators.joins import lookup_join
    from keyflow.plans.enrichment import both_outputs, current_user_table
    from keyflow.sources.logs import read_log

    use_rocksdb_state(spark)
    snapshot = f"{checkpoint_path}/{app_name}/users"
    if published(spark, snapshot) is None:
        publish(current_user_table(read_log(spark, users_path)).select("key", "value"), snapshot)

    log = read_log_stream(spark, purchases_path, max_files_per_trigger=max_files_per_trigger)
    purchases = records(log, ["key", "value"]).where(F.col("key").isNotNull() & F.col("value").isNotNull())

    def enrich(df: DataFrame, batch_id: int) -> None:
        users = published(df.sparkSession, snapshot)[0].alias("u")
        joined = lookup_join(df.alias("p"), users, "key", "key", how="left")
        matched = F.col("u.key").isNotNull()
        enriched = joined.select(
            F.col("p.partition").alias("partition"), F.col("p.offset").alias("offset"),
            F.col("p.key").alias("key"),
            format_enriched(F.col("p.value"), F.col("u.value"), matched).alias("value"),
            matched.alias("matched"),
        )
        out = both_outputs(enriched)
        out.write.mode("overwrite").partitionBy("output").parquet(f"{output_path}/{app_name}/enriched/batch_id={batch_id}")

    return _start(
        purchases, f"{app_name}-enrich", f"{checkpoint_path}/{app_name}/enrich", enrich, "append", available_now
    )


def start_enrichment_stream(
    spark: SparkSession,
    app_name: str,
    purchases_path: str,
    users_path: str,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
    keep: dt.timedelta | None = None,
) -> StreamingQuery:
    """Enrich purchases with the user version of their time, while both logs stream in.

    Either log may run ahead of the other. A purchase is enriched at once with what is
    known and again when a user change arrives late that applies to it, so what stands
    once both logs are read is the as-of join, whatever the order of arrival.

    All changes and purchases are kept as an arrival history beside the checkpoint; with
    ``keep``, a purchase is final that long after it arrived. Answers go to
    ``<output>/<app name>/answers``; :func:`read_live_enrichment` gives those that stand.
    """
    from keyflow.operators.joins import DEFAULT_BROADCAST_LIMIT, asof_join, estimated_bytes

    def read(path: str, side: str) -> DataFrame:
        log = read_log_stream(spark, path, max_files_per_trigger=max_files_per_trigger, max_bytes_per_trigger=max_bytes_per_trigger)
        return log.where(F.col("key").isNotNull()).select(F.lit(side).alias("side"), "*")

    history, answers = f"{checkpoint_path}/{app_name}/arrived", f"{output_path}/{app_name}/answers"

    def enrich(df: DataFrame, batch_id: int) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        arrived = add_to_history(df.withColumns({"arrived": F.lit(now), "batch": F.lit(batch_id)}), batch_id, history)
        is_new = F.col("batch") == batch_id
        touched = arrived.where(is_new).select("key").distinct()
        # Rows of other users can't matter. If this batch touches very many users, sorting out the rest isn't worth a join.
        if estimated_bytes(touched) <= DEFAULT_BROADCAST_LIMIT:
            arrived = arrived.join(F.broadcast(touched), "key", "left_semi")
        changes = arrived.where("side = 'users'")
        asked = arrived.where("side = 'purchases' and value is not null").withColumn("new", is_new)
        # A change applies to purchases from its time on: older answers stand, however long the history.
        earliest = arrived.where(is_new & (F.col("side") == "users")).agg(F.min(F.unix_micros("timestamp"))).first()[0]
        asked = asked.where(is_new if earliest is None else is_new | (F.col("timestamp") >= F.timestamp_micros(F.lit(earliest))))
        if keep is not None:
            asked = asked.where(F.col("new") | (F.col("arrived") >= F.lit(now - keep)))
        asked = asked.select("key", "value", "partition", "offset", "timestamp", "new")
        joined = asof_join(asked, changes, "key", "timestamp", ["partition", "offset"], ["offset"], ["value", "batch"])
        matched = F.col("version.value").isNotNull()
        write_batch(joined.where(F.col("new") | (F.col("version.batch") == batch_id)).select(
            "partition", "offset", "key", format_enriched(F.col("value"), F.col("version.value"), matched).alias("value"),
            matched.alias("matched")), batch_id, answers)
        compact_updates(df.sparkSession, answers, ["partition", "offset"], batch_id)

    return _start(
        read(users_path, "users").unionByName(read(purchases_path, "purchases")), f"{app_name}-live",
        f"{checkpoint_path}/{app_name}/live", enrich, "append", available_now)


def read_live_enrichment(spark: SparkSession, output_path: str) -> DataFrame:
    """The answers of :func:`start_enrichment_stream` that stand: output, partition, offset, key, value."""
    from keyflow.plans.enrichment import both_outputs

    return both_outputs(latest_updates(spark, f"{output_path}/answers", ["partition", "offset"]))


def read_enriched(spark: SparkSession, output_path: str) -> DataFrame:
    """Rows written by the enrichment replay: output, partition, offset, key, value."""
    return spark.read.parquet(f"{output_path}/enriched").select("output", "partition", "offset", "key", "value")


def start_log_scan_stream(
    spark: SparkSession,
    app_name: str,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    binary: bool = False,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Deliver each record of a log once, as a stream, to Parquet files in ``<output>/<app name>``.

    The envelope schema is enforced at read; copies are dropped by record id
    with streaming state; the file sink's own log makes each micro-batch's
    files visible exactly once, so restarts neither skip nor repeat records.
    """
    use_rocksdb_state(spark)
    log = read_log_stream(spark, input_path, binary=binary, max_files_per_trigger=max_files_per_trigger)
    delivered = records(log, ["key", "value", "partition", "offset", "timestamp"])
    w = (
        delivered.writeStream.queryName(f"{app_name}-scan")
        .outputMode("append")
        .format("parquet")
        .option("path", f"{output_path}/{app_name}")
        .option("checkpointLocation", f"{checkpoint_path}/{app_name}/scan")
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=TRIGGER_INTERVAL)
    return w.start()


def _running_updates_writer(
    path: str, keys: list[str], order: list[str], aggs: list[tuple[str, str, Column | str]], columns: list[str]
):
    """A ``foreachBatch`` function that writes the totals of a key after each of its rows.

    Totals within the micro-batch come from the chunked running aggregate, which
    spreads a frequent key over all tasks. The key's totals of earlier batches, kept in
    the update log ``<path>/totals``, are added.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        running = running_aggregate(df, keys=keys, order=order, aggs=aggs)
        before = latest_updates(spark, f"{path}/totals", keys, before=batch_id)
        if before is not None:
            old = before.select(*keys, *[F.col(name).alias(f"_old_{name}") for name, *_ in aggs])
            added = {
                name: F.greatest(name, f"_old_{name}") if kind == "max" else F.col(name) + F.coalesce(f"_old_{name}", F.lit(0))
                for name, kind, _ in aggs
            }
            running = running.join(old, keys, "left").withColumns(added)
        write_batch(running.select(*columns), batch_id, f"{path}/updates")
        # The last row of a key has its totals; they are read from what was just written.
        written = spark.read.parquet(f"{path}/updates/{BATCH_COLUMN}={batch_id}")
        last = F.max_by(F.struct(*[name for name, *_ in aggs]), F.col(aggs[0][0])).alias("_last")
        write_batch(written.groupBy(*keys).agg(last).select(*keys, "_last.*"), batch_id, f"{path}/totals")
        compact_updates(spark, f"{path}/totals", keys, batch_id)

    return write


def start_word_updates_stream(
    spark: SparkSession,
    app_name: str,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    alphabet: str = "unicode",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Emit every intermediate word count as lines stream in: one row per token occurrence.

    Rows of a micro-batch are counted in (timestamp, partition, offset, position) order,
    so the stream equals the batch updates when micro-batches follow line time.
    Output: ``<output>/<app name>/updates/batch_id=<n>`` with partition, offset,
    position, word, count.
    """
    use_rocksdb_state(spark)
    log = read_log_stream(spark, input_path, max_files_per_trigger=max_files_per_trigger,
        max_bytes_per_trigger=max_bytes_per_trigger)
    lines = records(log, ["value", "timestamp"]).where(F.col("value").isNotNull())
    tokens = lines.select("timestamp", "partition", "offset", F.posexplode(words("value", alphabet)).alias("position", "word"))
    writer = _running_updates_writer(
        f"{output_path}/{app_name}", ["word"], ["timestamp", "partition", "offset", "position"],
        [("count", "count", F.lit(1))], ["partition", "offset", "position", "word", "count"])
    return _start(tokens, f"{app_name}-updates", f"{checkpoint_path}/{app_name}/updates", writer, "append", available_now)


def start_balance_updates_stream(
    spark: SparkSession,
    app_name: str,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Every intermediate account balance as transactions stream in.

    Every counted transaction emits its account's count, balance and greatest event time
    after it, in offset order within the account, to
    ``<output>/<app name>/updates/batch_id=<n>``. Bad records go to
    ``<output>/<app name>/quarantine`` from a second query.
    """
    use_rocksdb_state(spark)
    log = read_log_stream(spark, input_path, max_files_per_trigger=max_files_per_trigger,
        max_bytes_per_trigger=max_bytes_per_trigger)
    given = log.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    counted = _counted(given)
    writer = _running_updates_writer(
        f"{output_path}/{app_name}", ["key"], ["partition", "offset"],
        [("count", "count", F.lit(1)), ("balance", "sum", "amount"), ("time", "max", "event_time")],
        ["partition", "offset", "key", "count", "balance", "time"])
    q1 = _start(counted, f"{app_name}-updates", f"{checkpoint_path}/{app_name}/updates", writer, "append", available_now)
    return [q1, _bad_transactions_query(given, app_name, output_path, checkpoint_path, available_now)]
