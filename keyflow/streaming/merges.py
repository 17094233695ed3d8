"""Adding a batch of new records to an existing table of totals, once per batch id.

The tables are update logs (see :mod:`keyflow.streaming.sinks`): a batch writes the rows
it changes, and applying it again changes nothing. These functions serve
``foreachBatch`` of a stream as well as scheduled loads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.times import iso_instant
from keyflow.functions.transactions import balance_json
from keyflow.plans.balances import balance_totals, counted_transactions, transaction_quarantine
from keyflow.plans.words import word_count_unicode
from keyflow.streaming.sinks import latest_updates, merge_updates


def added(name: str, old: Column, new: Column) -> Column:
    """Counts and sums add up; of two times the later one stays."""
    return F.greatest(old, new) if name == "time" else (F.coalesce(old, F.lit(0)) + F.coalesce(new, F.lit(0))).cast("long")


def merge_word_counts(path: str, lines: DataFrame, batch_id: int) -> None:
    """Add the Unicode word counts of a batch of text records to the table at ``path`` (word, count)."""
    merge_updates(path, ["word"], word_count_unicode(lines), batch_id, added)


def merge_balances(path: str, transactions: DataFrame, batch_id: int, quarantine_path: str | None = None) -> None:
    """Add a batch of transactions to the balance table at ``path``; its bad records go to quarantine."""
    if quarantine_path:
        transaction_quarantine(transactions).write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
    merge_updates(path, ["key"], balance_totals(counted_transactions(transactions)), batch_id, added)


def balance_values(spark: SparkSession, path: str) -> DataFrame:
    """The balance table at ``path`` as published: (key, compact JSON)."""
    return latest_updates(spark, path, ["key"]).select("key", balance_json("count", "balance", iso_instant("time")).alias("value"))
