"""All pipelines over one feed of many topics, kept current as a stream.

Each micro-batch adds its records to the pipelines' tables and hands on the output
records that changed. After a crash it does the same again under the same batch id.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.functions.codecs import decimal_text, long_bytes, utf8_bytes
from keyflow.functions.enrich import format_enriched
from keyflow.functions.times import iso_instant
from keyflow.functions.transactions import balance_json
from keyflow.operators.joins import lookup_join
from keyflow.plans import applications as A
from keyflow.plans.balances import balance_totals, counted_transactions
from keyflow.plans.preferences import accepted_votes
from keyflow.plans.words import word_totals
from keyflow.session import adaptive, read_if_there
from keyflow.sources.logs import unseen_records
from keyflow.streaming.merges import added
from keyflow.streaming.queries import _start, use_rocksdb_state
from keyflow.streaming.sinks import BATCH_COLUMN, latest_updates, merge_updates, update_log_writer, write_batch


def _newest(name: str, old: Column, new: Column) -> Column:
    """Of two structs that start with a record's place in the log, the later one."""
    return F.greatest(old, new)


class _Tables:
    """The tables behind the output topics: update logs under one folder."""

    def __init__(self, spark: SparkSession, path: str, batch_id: int):
        self.spark, self.path, self.batch_id = spark, path, batch_id

    def merged(self, name: str, keys: list[str], batch: DataFrame, combine) -> DataFrame:
        """Merge a batch into a table and return the rows that it wrote."""
        merge_updates(f"{self.path}/{name}", keys, batch, self.batch_id, combine)
        return self.written(name)

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        write_batch(rows, self.batch_id, f"{self.path}/{name}")
        return self.written(name)

    def written(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}/{BATCH_COLUMN}={self.batch_id}")

    def current(self, name: str, keys: list[str], before: bool = False) -> DataFrame | None:
        """A table with this batch, or as it was ``before`` it."""
        return latest_updates(self.spark, f"{self.path}/{name}", keys, self.batch_id + (not before))


def _table_records(rows: DataFrame, topic: str, key: str, value: Column) -> DataFrame:
    key = utf8_bytes(key)
    return rows.select(F.lit(topic).alias("topic"), key.alias("id"), key.alias("key"), value.alias("value"), F.lit(False).alias("deleted"))


def _colour_counts(tables: _Tables, votes: DataFrame) -> DataFrame:
    """Colours whose count changed; a colour that was ever chosen keeps its row."""
    users = tables.current("votes", ["user"])
    before = tables.current("colours", ["colour"], before=True)
    known = votes.select("colour") if before is None else votes.select("colour").unionByName(before.select("colour"))
    counts = users.groupBy(F.col("vote.colour").alias("colour")).agg(F.count("*").alias("n"))
    now = known.distinct().join(counts, "colour", "left").select("colour", F.coalesce("n", F.lit(0)).alias("n"))
    return now if before is None else now.join(before, ["colour", "n"], "left_anti")


def _orders(tables: _Tables, purchases: DataFrame, changes: DataFrame) -> DataFrame:
    """New purchases with the current profiles, and earlier ones of users whose profile just changed."""
    earlier = read_if_there(tables.spark, f"{tables.path}/purchases")
    tables.write("purchases", purchases)
    profile = lambda users: users.select(F.col("key").alias("user"), F.col("change.value").alias("info"))
    joined = lookup_join(tables.written("purchases"), profile(tables.current("users", ["key"])), "key", "user")
    if earlier is not None:
        earlier = earlier.where(F.col(BATCH_COLUMN) < tables.batch_id).drop(BATCH_COLUMN)
        # A change that came after a newer one of its user leaves the profile as it was.
        newest = changes.select("key", "change.offset")
        changed = tables.written("users").withColumn("offset", F.col("change.offset")).join(newest, ["key", "offset"], "left_semi")
        joined = joined.unionByName(lookup_join(earlier, profile(changed), "key", "user", "inner"))
    value = utf8_bytes(format_enriched(F.col("value"), F.col("info"), F.col("info").isNotNull()))
    # The output of matched purchases loses those whose user was deleted.
    outputs = F.array(F.struct(F.lit(A.ENRICHED_ALL).alias("topic"), F.lit(False).alias("deleted")),
                      F.struct(F.lit(A.ENRICHED).alias("topic"), F.col("info").isNull().alias("deleted")))
    place = utf8_bytes(F.concat_ws("-", "partition", "offset"))
    return joined.select(F.inline(outputs), place.alias("id"), utf8_bytes("key").alias("key"), value.alias("value"))


def start_applications(
    feed: DataFrame,
    app_name: str,
    output_path: str,
    checkpoint_path: str,
    write: Callable[[DataFrame, int], None] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Run all pipelines over a streaming feed (see :mod:`keyflow.plans.applications`).

    Each micro-batch hands the output records it changed to ``write(records, batch_id)``:
    ``topic``, ``id`` (names the record within its topic), ``key``, ``value`` and
    ``deleted``. A batch may come again after a crash, with the same id. By default they
    go to the update log ``<output>/<app name>/records``; :func:`current_records` reads
    it. Bad records go to ``<output>/<app name>/quarantine``, the pipelines' tables to
    ``<output>/<app name>/tables``.

    Votes count in the order (timestamp, partition, offset) and profile changes by
    offset, however the feed is cut into micro-batches.
    """
    use_rocksdb_state(feed.sparkSession)
    base = f"{output_path}/{app_name}"
    deliver = write or update_log_writer(f"{base}/records", keys=["topic", "id"])

    def refresh(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        # Kept as a table: a micro-batch must not be read from its stream twice. Each pipeline reads the files of its topic.
        kept = f"{base}/feed/{BATCH_COLUMN}={batch_id}"
        df.write.mode("overwrite").partitionBy("topic").parquet(kept)
        with adaptive(spark):
            hand_on(spark.read.schema(df.schema).parquet(kept), batch_id)

    def hand_on(part: DataFrame, batch_id: int) -> None:
        spark = part.sparkSession
        tables = _Tables(spark, f"{base}/tables", batch_id)
        lines, purchases, users = (A.topic_log(part, t) for t in (A.LINES, A.ORDERS, A.PROFILES))

        ascii_words = tables.merged("words", ["word"], word_totals(lines), added)
        unicode_words = tables.merged("unicode_words", ["word"], word_totals(lines, "unicode"), added)
        balances = tables.merged("balances", ["key"], balance_totals(counted_transactions(A.topic_log(part, A.PAYMENTS))), added)
        votes = accepted_votes(A.topic_log(part, A.VOTES))
        latest = votes.groupBy("user").agg(F.max(F.struct("timestamp", "partition", "offset", "colour")).alias("vote"))
        voters = tables.merged("votes", ["user"], latest, _newest)
        colours = tables.write("colours", _colour_counts(tables, votes))
        changes = users.where("key is not null").groupBy("key").agg(F.max(F.struct("offset", "value")).alias("change"))
        tables.merged("users", ["key"], changes, _newest)
        orders = _orders(tables, purchases.where("key is not null and value is not null").select("partition", "offset", "key", "value"), changes)

        write_batch(A.feed_quarantine(part), batch_id, f"{base}/quarantine")
        deliver(reduce(DataFrame.unionByName, [
            _table_records(ascii_words, A.WORDS, "word", utf8_bytes(decimal_text("count"))),
            _table_records(unicode_words, A.WORDS_LONG, "word", long_bytes("count")),
            _table_records(voters, A.VOTES_BY_USER, "user", utf8_bytes("vote.colour")),
            _table_records(colours, A.COLOURS, "colour", utf8_bytes(decimal_text("n"))),
            _table_records(balances, A.ACCOUNTS, "key", utf8_bytes(balance_json("count", "balance", iso_instant("time")))),
            orders,
        ]), batch_id)

    new = unseen_records(feed.select("topic", "key", "value", "partition", "offset", "timestamp"), ["topic", "partition"])
    return _start(new, f"{app_name}-applications", f"{checkpoint_path}/{app_name}/applications", refresh, "append", available_now)


def current_records(spark: SparkSession, output_path: str) -> DataFrame:
    """The current records of every output topic, from the default output: topic, key, value."""
    return latest_updates(spark, f"{output_path}/records", ["topic", "id"]).select("topic", "key", "value")
