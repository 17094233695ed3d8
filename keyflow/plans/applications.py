"""All pipelines over one feed of many topics, as a broker delivers it.

A feed has the columns of Spark's Kafka source: ``topic``, ``key``, ``value`` (bytes),
``partition``, ``offset`` and ``timestamp``. It may come from anywhere. The result has
``topic``, ``key`` and ``value``, ready to be written to a broker or to files.
:mod:`keyflow.streaming.applications` keeps the same records current as a stream.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.codecs import long_bytes, utf8_bytes
from keyflow.plans.balances import ACCOUNT_BALANCES_SQL, account_balances, transaction_quarantine
from keyflow.plans.enrichment import PURCHASE_ENRICHMENT_INNER_SQL, PURCHASE_ENRICHMENT_LEFT_SQL, purchase_enrichment
from keyflow.plans.preferences import (
    CURRENT_COLOUR_BY_USER_SQL, PREFERENCE_COUNTS_SQL, current_colour_by_user, preference_counts, vote_quarantine)
from keyflow.plans.words import WORD_COUNT_SQL, WORD_COUNT_UNICODE_SQL, line_quarantine, word_count, word_count_unicode

# Input topics.
LINES, VOTES, PAYMENTS, PROFILES, ORDERS = "lines-in", "votes-in", "payments-in", "profiles", "orders-in"
INPUT_TOPICS = (LINES, VOTES, PAYMENTS, PROFILES, ORDERS)
# Output topics.
WORDS, WORDS_LONG, VOTES_BY_USER, COLOURS = "word-totals", "word-totals-long", "votes-by-user", "colour-totals"
ACCOUNTS, ENRICHED, ENRICHED_ALL = "account-totals", "orders-enriched", "orders-enriched-all"


def topic_log(feed: DataFrame, topic: str) -> DataFrame:
    """The log of one topic, keys and values as text."""
    text = lambda name: F.col(name).cast("string").alias(name)
    return feed.where(F.col("topic") == topic).select(text("key"), text("value"), "partition", "offset", "timestamp")


def _records(df: DataFrame, topic: str | Column, key: str, value: Column) -> DataFrame:
    name = F.lit(topic) if isinstance(topic, str) else topic
    return df.select(name.alias("topic"), utf8_bytes(key).alias("key"), value.alias("value"))


def output_records(feed: DataFrame) -> DataFrame:
    """The current records of every output topic: one per key of a table, one per enriched purchase."""
    lines, votes = topic_log(feed, LINES), topic_log(feed, VOTES)
    enriched = purchase_enrichment(topic_log(feed, ORDERS), topic_log(feed, PROFILES))
    return reduce(DataFrame.unionByName, [
        _records(word_count(lines), WORDS, "word", utf8_bytes("count")),
        _records(word_count_unicode(lines), WORDS_LONG, "word", long_bytes("count")),
        _records(current_colour_by_user(votes), VOTES_BY_USER, "user", utf8_bytes("colour")),
        _records(preference_counts(votes), COLOURS, "colour", utf8_bytes("count")),
        _records(account_balances(topic_log(feed, PAYMENTS)), ACCOUNTS, "key", utf8_bytes("value")),
        _records(enriched, F.when(F.col("output") == "inner", ENRICHED).otherwise(ENRICHED_ALL), "key", utf8_bytes("value")),
    ])


def feed_quarantine(feed: DataFrame) -> DataFrame:
    """Records that no pipeline can read: topic, partition, offset, reason."""
    found = [(LINES, line_quarantine), (VOTES, vote_quarantine), (PAYMENTS, transaction_quarantine)]
    return reduce(DataFrame.unionByName, [
        bad(topic_log(feed, topic)).select(F.lit(topic).alias("topic"), "partition", "offset", "reason") for topic, bad in found])


def _sql(topic: str, key: str, value: str, rows: str) -> str:
    return f"SELECT '{topic}' AS topic, encode({key}) AS key, {value} AS value FROM ({rows})"


# Expected-result SQL (DuckDB) over the views of all five logs.
OUTPUT_RECORDS_SQL = " UNION ALL ".join([
    _sql(WORDS, "word", "encode(count)", WORD_COUNT_SQL),
    _sql(WORDS_LONG, "word", "unhex(printf('%016x', count))", WORD_COUNT_UNICODE_SQL),
    _sql(VOTES_BY_USER, "user", "encode(colour)", f'SELECT "user", colour FROM ({CURRENT_COLOUR_BY_USER_SQL})').replace("encode(user)", 'encode("user")'),
    _sql(COLOURS, "colour", "encode(count)", PREFERENCE_COUNTS_SQL),
    _sql(ACCOUNTS, "key", "encode(value)", ACCOUNT_BALANCES_SQL),
    _sql(ENRICHED, "key", "encode(value)", PURCHASE_ENRICHMENT_INNER_SQL),
    _sql(ENRICHED_ALL, "key", "encode(value)", PURCHASE_ENRICHMENT_LEFT_SQL),
])
