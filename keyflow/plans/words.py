"""Word frequencies over a text log.

The text log's records are lines; keys are ignored. Lines are lower-cased and
cut into words (ASCII or Unicode word characters, see
:mod:`keyflow.functions.text`); every token counts, including the empty word
that an empty line or a leading separator produces. Null lines cannot be read
and go to quarantine.

Plan shape of the counts: scan → tokenise and explode → partial count → exchange on the
word → final count. Only record ids are exchanged to find redelivered copies. Hot words
cost nothing extra because partial counts are combined before the exchange.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.codecs import decimal_text, long_bytes, utf8_bytes
from keyflow.functions.text import words
from keyflow.functions.times import utc_day
from keyflow.operators.aggregates import running_aggregate
from keyflow.operators.sketches import approx_distinct, heavy_hitters
from keyflow.plans.logs import COUNT_CHANGELOG_CURRENT_SQL, count_changelog_current, count_value_quarantine, publish_log
from keyflow.sources.logs import few_tasks, read_log, records, repeated_records, write_log

NULL_LINE = "null value"
#: From this time on a takeover counts the lines itself.
CUT_OVER = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)


def line_records(text_log: DataFrame, with_time: bool = False) -> DataFrame:
    """Readable lines, one per record: value, partition, offset (and timestamp)."""
    cols = ["value", "timestamp"] if with_time else ["value"]
    return records(text_log, cols).where(F.col("value").isNotNull())


def line_quarantine(text_log: DataFrame) -> DataFrame:
    """Records the word counts cannot read (null lines), with the reason."""
    return (
        records(text_log, ["key", "value", "timestamp"])
        .where(F.col("value").isNull())
        .select("partition", "offset", "timestamp", "key", F.lit(NULL_LINE).alias("reason"))
    )


def word_tokens(text_log: DataFrame, alphabet: str = "ascii", drop_empty: bool = False) -> DataFrame:
    """One row per token: partition, offset, timestamp, position, word."""
    return line_records(text_log, with_time=True).select(
        "partition",
        "offset",
        "timestamp",
        F.posexplode(words("value", alphabet, drop_empty)).alias("position", "word"),
    )


def word_totals(text_log: DataFrame, alphabet: str = "ascii", drop_empty: bool = False) -> DataFrame:
    """(word, count BIGINT) over the whole log.

    All lines are counted where they are scanned, and the words of surplus copies are
    subtracted. A log that is scanned in few tasks is dealt out without copies instead.
    """
    each_word = F.explode(words("value", alphabet, drop_empty)).alias("word")
    if few_tasks(text_log):
        return line_records(text_log).select(each_word).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    lines = text_log.where(F.col("value").isNotNull()).select("partition", "offset", "value")
    counted = lines.select("value", F.lit(1).cast("long").alias("n")).unionByName(
        repeated_records(lines).select("value", (-F.col("surplus")).alias("n")))
    return counted.select("n", each_word).groupBy("word").agg(F.sum("n").alias("count"))


def word_count(text_log: DataFrame, drop_empty: bool = False) -> DataFrame:
    """ASCII word count with the count as decimal text: (word, count STRING)."""
    return word_totals(text_log, "ascii", drop_empty).select("word", decimal_text("count").alias("count"))


def word_count_unicode(text_log: DataFrame) -> DataFrame:
    """Unicode word count: (word, count BIGINT)."""
    return word_totals(text_log, "unicode")


def word_count_takeover(count_log: DataFrame, text_log: DataFrame, cut_over: dt.datetime = CUT_OVER) -> DataFrame:
    """Go on with another application's Unicode word counts: (word, count BIGINT).

    The totals come from its binary changelog as of ``cut_over``; only lines from
    then on are counted and added.
    """
    restored = count_changelog_current(count_log.where(F.col("timestamp") < F.lit(cut_over)))
    later = word_totals(text_log.where(F.col("timestamp") >= F.lit(cut_over)), "unicode")
    return restored.unionByName(later).groupBy("word").agg(F.sum("count").alias("count"))


def word_count_records(counts: DataFrame) -> DataFrame:
    """Counts as a keyed log payload: UTF-8 word bytes, 8-byte big-endian count."""
    return counts.select(utf8_bytes("word").alias("key"), long_bytes("count").alias("value"))


def word_count_updates(text_log: DataFrame, alphabet: str = "unicode") -> DataFrame:
    """Every intermediate count: one row per token, in (timestamp, partition, offset, position) order.

    The running count per word uses the chunked running aggregate, so the most
    frequent words are spread over all tasks instead of one.
    """
    tokens = word_tokens(text_log, alphabet)
    running = running_aggregate(
        tokens,
        keys=["word"],
        order=["timestamp", "partition", "offset", "position"],
        aggs=[("count", "count", F.lit(1))],
    )
    return running.select(
        "partition", "offset", F.col("position").cast("int").alias("position"), "word", F.col("count").cast("long")
    )


def top_words(text_log: DataFrame, n: int = 100, alphabet: str = "unicode") -> DataFrame:
    """The ``n`` most frequent words (count descending, then word in code-point order).

    ``orderBy().limit()`` plans a per-task top-n and a merge of the task
    results, so only ``n`` rows per task move; ranks are numbered on those.
    """
    top = word_totals(text_log, alphabet).orderBy(F.desc("count"), F.asc("word")).limit(n)
    return top.select(
        F.row_number().over(_rank_window()).cast("int").alias("rank"), "word", "count"
    )


def _rank_window():
    from pyspark.sql import Window

    return Window.orderBy(F.desc("count"), F.asc("word"))


def approx_distinct_words(text_log: DataFrame, alphabet: str = "unicode", rsd: float = 0.005) -> DataFrame:
    """One row: estimated number of distinct words, in one pass with fixed memory."""
    tokens = line_records(text_log).select(F.explode(words("value", alphabet)).alias("word"))
    return approx_distinct(tokens, "word", rsd).withColumnRenamed("distinct", "distinct_words")


def approx_heavy_words(
    text_log: DataFrame, support: float = 0.001, capacity: int = 40_000, alphabet: str = "unicode"
) -> DataFrame:
    """Words holding at least ``support`` of all tokens, with estimated counts."""
    tokens = line_records(text_log).select(F.explode(words("value", alphabet)).alias("word"))
    return heavy_hitters(tokens, "word", support, capacity).withColumnRenamed("item", "word")


def word_count_changes_daily(text_log: DataFrame, alphabet: str = "unicode") -> DataFrame:
    """The count table's changes batch by batch, one batch per UTC day of line time.

    Per (day, word) counts, then a running sum over days per word: a word has at
    most one row per day, so that window stays small however frequent the word.
    """
    from pyspark.sql import Window

    tokens = line_records(text_log, with_time=True).select(
        utc_day("timestamp").alias("day"), F.explode(words("value", alphabet)).alias("word")
    )
    daily = tokens.groupBy("day", "word").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("word").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("day", "word", F.sum("n").over(w).cast("long").alias("count"))


def run_word_count(
    spark: SparkSession,
    app_name: str,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    alphabet: str = "ascii",
    partitions: int = 2,
    on_error: str = "quarantine",
) -> None:
    """Batch word-count job.

    Reads the text log at ``input_path`` from its earliest record with the
    envelope schema, writes null lines to ``<output>/quarantine`` and the
    current count table to ``<output>/table`` (ASCII: count as decimal text;
    Unicode: also ``<output>/published``, a compacted log of ``partitions``
    partitions keyed by the UTF-8 word with 8-byte big-endian counts).
    ``checkpoint_path`` holds the job's intermediate data. ``on_error`` is
    ``"quarantine"`` or ``"fail"`` (stop at the first null line).
    """
    spark.sparkContext.setJobGroup(app_name, f"word count ({alphabet})")
    log = read_log(spark, input_path)
    if on_error == "fail":
        from keyflow.operators.records import fail_on_bad

        fail_on_bad(line_quarantine(log), "reason", "line")
    else:
        line_quarantine(log).write.mode("overwrite").parquet(f"{output_path}/quarantine")
    if alphabet == "ascii":
        word_count(log).write.mode("overwrite").parquet(f"{output_path}/table")
    else:
        _write_and_publish(word_count_unicode(log), output_path, partitions)


def _write_and_publish(counts: DataFrame, output_path: str, partitions: int) -> None:
    """Write the counts to ``<output>/table`` and publish that table to ``<output>/published``."""
    table = f"{output_path}/table"
    counts.write.mode("overwrite").parquet(table)
    payload = word_count_records(counts.sparkSession.read.parquet(table)).withColumn("timestamp", F.current_timestamp())
    write_log(publish_log(payload, partitions, order=["key"]), f"{output_path}/published", "overwrite")


def run_word_count_takeover(
    spark: SparkSession,
    app_name: str,
    changelog_path: str,
    input_path: str,
    output_path: str,
    cut_over: dt.datetime,
    partitions: int = 2,
) -> None:
    """Batch job of :func:`word_count_takeover`, with the outputs of the Unicode word-count job.

    Null lines go to ``<output>/quarantine``, changelog values that are no counts
    to ``<output>/changelog-quarantine``.
    """
    spark.sparkContext.setJobGroup(app_name, "word count takeover")
    count_log, text_log = read_log(spark, changelog_path, binary=True), read_log(spark, input_path)
    count_value_quarantine(count_log.where(F.col("timestamp") < F.lit(cut_over))).write.mode("overwrite").parquet(
        f"{output_path}/changelog-quarantine")
    line_quarantine(text_log.where(F.col("timestamp") >= F.lit(cut_over))).write.mode("overwrite").parquet(f"{output_path}/quarantine")
    _write_and_publish(word_count_takeover(count_log, text_log, cut_over), output_path, partitions)


# Expected-result SQL (DuckDB) for the counts above, over a view named text_lines.

# Word-final capital sigma lower-cases to final sigma under full Unicode case
# mapping; DuckDB maps characters one by one, so the SQL applies that rule first.
_LOWERED = r"""lower(regexp_replace(value, '(\p{L}\p{M}*)Σ(\P{L}|$)', '\1ς\2', 'g'))"""

_TOKENS = """
WITH lines AS (SELECT DISTINCT "partition", "offset", value FROM text_lines WHERE value IS NOT NULL),
low AS (SELECT {lowered} AS t FROM lines),
tok AS (
  SELECT CASE
    WHEN t = '' THEN ['']
    WHEN regexp_full_match(t, '{sep}') THEN []::VARCHAR[]
    WHEN regexp_matches(t, '^{sep}') THEN list_concat([''], list_filter(regexp_split_to_array(t, '{sep}'), lambda x: x <> ''))
    ELSE list_filter(regexp_split_to_array(t, '{sep}'), lambda x: x <> '')
  END AS ws FROM low)
"""

_ASCII_SEP = "[^A-Za-z0-9_]+"
_UNICODE_SEP = r"[^\p{L}\p{M}\p{Nd}\p{Pc}\x{200C}\x{200D}]+"

WORD_COUNT_SQL = (
    _TOKENS.format(lowered=_LOWERED, sep=_ASCII_SEP)
    + "SELECT w AS word, CAST(count(*) AS VARCHAR) AS count FROM (SELECT unnest(ws) AS w FROM tok) GROUP BY w"
)

WORD_COUNT_NO_EMPTY_SQL = (
    _TOKENS.format(lowered=_LOWERED, sep=_ASCII_SEP)
    + "SELECT w AS word, CAST(count(*) AS VARCHAR) AS count FROM (SELECT unnest(ws) AS w FROM tok) "
    + "WHERE w <> '' GROUP BY w"
)

WORD_COUNT_UNICODE_SQL = (
    _TOKENS.format(lowered=_LOWERED, sep=_UNICODE_SEP)
    + "SELECT w AS word, CAST(count(*) AS BIGINT) AS count FROM (SELECT unnest(ws) AS w FROM tok) GROUP BY w"
)

WORD_COUNT_TAKEOVER_SQL = f"""
WITH count_changelog AS (SELECT * FROM main.count_changelog WHERE "timestamp" < TIMESTAMPTZ '{CUT_OVER}'),
text_lines AS (SELECT * FROM main.text_lines WHERE "timestamp" >= TIMESTAMPTZ '{CUT_OVER}')
SELECT word, CAST(sum(count) AS BIGINT) AS count
FROM (SELECT * FROM ({COUNT_CHANGELOG_CURRENT_SQL}) UNION ALL SELECT * FROM ({WORD_COUNT_UNICODE_SQL})) GROUP BY word
"""

TOP_WORDS_SQL = (
    _TOKENS.format(lowered=_LOWERED, sep=_UNICODE_SEP)
    + """, c AS (SELECT w AS word, CAST(count(*) AS BIGINT) AS count FROM (SELECT unnest(ws) AS w FROM tok) GROUP BY w)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word ASC) AS INTEGER) AS rank, word, count
FROM c ORDER BY count DESC, word ASC LIMIT 100"""
)

LINE_QUARANTINE_SQL = """
SELECT DISTINCT "partition", "offset", "timestamp", key, 'null value' AS reason
FROM text_lines WHERE value IS NULL
"""

WORD_COUNT_CHANGES_DAILY_SQL = (
    """
WITH lines AS (SELECT DISTINCT "partition", "offset", value, "timestamp" FROM text_lines WHERE value IS NOT NULL),
low AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, {lowered} AS t FROM lines),
tok AS (
  SELECT day, CASE
    WHEN t = '' THEN ['']
    WHEN regexp_full_match(t, '{sep}') THEN []::VARCHAR[]
    WHEN regexp_matches(t, '^{sep}') THEN list_concat([''], list_filter(regexp_split_to_array(t, '{sep}'), lambda x: x <> ''))
    ELSE list_filter(regexp_split_to_array(t, '{sep}'), lambda x: x <> '')
  END AS ws FROM low),
d AS (SELECT day, w AS word, count(*) AS n FROM (SELECT day, unnest(ws) AS w FROM tok) GROUP BY day, w)
SELECT day, word, CAST(sum(n) OVER (PARTITION BY word ORDER BY day) AS BIGINT) AS count FROM d
""".format(lowered=_LOWERED, sep=_UNICODE_SEP)
)


# Queries over a folder of log tables (<tables_dir>/text_lines.parquet).
def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    from keyflow.sources.logs import log_table

    return log_table(spark, tables_dir, "text_lines")


def word_count_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_count(_lines(spark, tables_dir))


def word_count_no_empty_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_count(_lines(spark, tables_dir), drop_empty=True)


def word_count_unicode_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_count_unicode(_lines(spark, tables_dir))


def word_count_unicode_updates_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_count_updates(_lines(spark, tables_dir))


def word_count_takeover_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    from keyflow.sources.logs import log_table

    return word_count_takeover(log_table(spark, tables_dir, "count_changelog"), _lines(spark, tables_dir))


def top_words_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_words(_lines(spark, tables_dir))


def approx_distinct_words_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_words(_lines(spark, tables_dir))


def approx_heavy_words_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_heavy_words(_lines(spark, tables_dir))


def line_quarantine_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_quarantine(_lines(spark, tables_dir))


def word_count_changes_daily_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_count_changes_daily(_lines(spark, tables_dir))

WORD_COUNT_UNICODE_UPDATES_SQL = (
    """
WITH lines AS (SELECT DISTINCT "partition", "offset", value, "timestamp" FROM text_lines WHERE value IS NOT NULL),
low AS (SELECT "partition", "offset", "timestamp", {lowered} AS t FROM lines),
tok AS (
  SELECT "partition", "offset", "timestamp", CASE
    WHEN t = '' THEN ['']
    WHEN regexp_full_match(t, '{sep}') THEN []::VARCHAR[]
    WHEN regexp_matches(t, '^{sep}') THEN list_concat([''], list_filter(regexp_split_to_array(t, '{sep}'), lambda x: x <> ''))
    ELSE list_filter(regexp_split_to_array(t, '{sep}'), lambda x: x <> '')
  END AS ws FROM low),
u AS (SELECT "partition", "offset", "timestamp", unnest(ws) AS word, generate_subscripts(ws, 1) - 1 AS position FROM tok)
SELECT "partition", "offset", CAST(position AS INTEGER) AS position, word,
  count(*) OVER (PARTITION BY word ORDER BY "timestamp", "partition", "offset", position
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM u
""".format(lowered=_LOWERED, sep=_UNICODE_SEP)
)
