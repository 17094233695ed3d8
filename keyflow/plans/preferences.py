"""How many users currently prefer each allowed colour.

Votes are ``user,colour`` lines (see :mod:`keyflow.functions.votes`); keys are
ignored and the vote order is ``(timestamp, partition, offset)``. The allow
filter comes before the upsert: a user's current colour is the colour of their
last *accepted* vote, so a later vote for another colour changes nothing. A
changed vote leaves the old colour and joins the new one, and a colour that
lost all its users keeps a row with count 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.codecs import decimal_text
from keyflow.functions.times import utc_day
from keyflow.functions.votes import accepted_colour, bad_vote, vote_colour, vote_user
from keyflow.operators.aggregates import running_aggregate
from keyflow.operators.tables import latest_per_key, signed_changes, table_count
from keyflow.sources.logs import read_log, read_written_log, records

VOTE_ORDER = ["timestamp", "partition", "offset"]


def decode_votes(colour_log: DataFrame, one_per_record: bool = True) -> DataFrame:
    """Typed votes: partition, offset, timestamp, user, colour, accepted, bad.

    ``one_per_record=False`` keeps redelivered copies, for consumers that are
    unaffected by them (latest vote per user, set of colours) and so can skip
    the exchange that removes them.
    """
    cols = ["value", "timestamp", "partition", "offset"]
    recs = records(colour_log, cols) if one_per_record else colour_log.select(*cols)
    bad = bad_vote("value")
    return recs.select(
        "partition",
        "offset",
        "timestamp",
        F.when(bad.isNull(), vote_user("value")).alias("user"),
        F.when(bad.isNull(), vote_colour("value")).alias("colour"),
        F.when(bad.isNull(), accepted_colour(vote_colour("value"))).otherwise(F.lit(False)).alias("accepted"),
        bad.alias("bad"),
    )


def vote_quarantine(colour_log: DataFrame) -> DataFrame:
    """Lines that are not votes: partition, offset, value, reason."""
    recs = records(colour_log, ["value"])
    bad = bad_vote("value")
    return recs.where(bad.isNotNull()).select("partition", "offset", "value", bad.alias("reason"))


def accepted_votes(colour_log: DataFrame, one_per_record: bool = True) -> DataFrame:
    """Votes for an allowed colour: user, colour, timestamp, partition, offset."""
    return (
        decode_votes(colour_log, one_per_record)
        .where(F.col("accepted"))
        .select("user", "colour", "timestamp", "partition", "offset")
    )


def current_colour_by_user(colour_log: DataFrame) -> DataFrame:
    """Each user's current colour, with the partition and offset of that vote.

    A copy of a vote has the same position in the log order, so copies need
    not be removed before taking the latest vote.
    """
    votes = accepted_votes(colour_log, one_per_record=False)
    return latest_per_key(votes, "user", VOTE_ORDER, ["user", "colour", "partition", "offset"])


def preference_counts(colour_log: DataFrame, keep_zero: bool = True) -> DataFrame:
    """(colour, count as decimal text); emptied colours keep ``'0'`` unless ``keep_zero`` is off."""
    # Latest vote per user and the set of colours ever chosen are both
    # unchanged by redelivered copies: no de-duplication exchange is needed.
    votes = accepted_votes(colour_log, one_per_record=False)
    counts = table_count(votes, "user", "colour", VOTE_ORDER, keep_zero=keep_zero)
    return counts.select("colour", decimal_text("count").alias("count"))


def rejected_colours(colour_log: DataFrame) -> DataFrame:
    """Parsed votes for colours outside the allow-list, by exact colour text."""
    rejected = decode_votes(colour_log).where(F.col("bad").isNull() & ~F.col("accepted"))
    return rejected.groupBy("colour").agg(
        F.count(F.lit(1)).alias("votes"), F.count_distinct("user").alias("users")
    )


def preference_count_updates(colour_log: DataFrame) -> DataFrame:
    """The count changes caused by each accepted vote, in vote order.

    Signed changes per user (the previous colour from a chunked running
    ``last``), then a chunked running sum per colour: with three colours a
    plain window would put a third of all votes into one task.
    """
    changes = signed_changes(accepted_votes(colour_log), "user", "colour", VOTE_ORDER)
    running = running_aggregate(
        changes.select("timestamp", "partition", "offset", "colour", "delta"),
        keys=["colour"],
        order=VOTE_ORDER,
        aggs=[("count", "sum", "delta")],
    )
    return running.select("partition", "offset", "colour", F.col("count").cast("long").alias("count"))


def preference_counts_daily(colour_log: DataFrame) -> DataFrame:
    """Count changes batch by batch, one batch per UTC day of vote time, zeros included.

    Each user's colour at the end of each day they voted, the previous such
    colour (at most one row per user and day, so that window stays small),
    net changes per (day, colour), and a running sum over days per colour.
    """
    acc = accepted_votes(colour_log, one_per_record=False).withColumn("day", utc_day("timestamp"))
    end_of_day = acc.groupBy("user", "day").agg(
        F.max_by("colour", F.struct(*[F.col(c) for c in VOTE_ORDER])).alias("colour")
    )
    w = Window.partitionBy("user").orderBy("day")
    with_prev = end_of_day.withColumn("prev", F.lag("colour").over(w)).where(
        F.col("prev").isNull() | (F.col("prev") != F.col("colour"))
    )
    deltas = with_prev.select(
        "day",
        F.inline(
            F.when(F.col("prev").isNull(), F.array(F.struct(F.col("colour").alias("c"), F.lit(1).alias("d")))).otherwise(
                F.array(
                    F.struct(F.col("prev").alias("c"), F.lit(-1).alias("d")),
                    F.struct(F.col("colour").alias("c"), F.lit(1).alias("d")),
                )
            )
        ),
    )
    net = deltas.groupBy("day", F.col("c").alias("colour")).agg(F.sum("d").alias("net"))
    running = Window.partitionBy("colour").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return net.select("day", "colour", F.sum("net").over(running).cast("long").alias("count"), "net").where(
        F.col("net") != 0
    ).drop("net")


def run_preference_counts(
    spark: SparkSession,
    app_name: str,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    partitions: int = 3,
    on_error: str = "quarantine",
) -> None:
    """Batch colour-count job.

    Bad vote lines go to ``<output>/quarantine``. Accepted votes are re-keyed
    by user and appended to an intermediate log, compacted to the last vote per
    user, at ``<checkpoint>/<app_name>/votes-by-user``; that log is read back as
    the user table and the counts are written to ``<output>/table``.
    ``on_error`` is ``"quarantine"`` or ``"fail"`` (stop at the first bad line).
    """
    from keyflow.plans.logs import publish_log
    from keyflow.operators.tables import log_compact

    spark.sparkContext.setJobGroup(app_name, "preference counts")
    log = read_log(spark, input_path)
    if on_error == "fail":
        from keyflow.operators.records import fail_on_bad

        fail_on_bad(vote_quarantine(log), "reason", "vote")
    else:
        vote_quarantine(log).write.mode("overwrite").parquet(f"{output_path}/quarantine")
    by_user = accepted_votes(log).select(
        F.col("user").alias("key"), F.col("colour").alias("value"), "timestamp", "partition", "offset"
    )
    rekeyed = publish_log(by_user, partitions, order=VOTE_ORDER)
    intermediate = f"{checkpoint_path}/{app_name}/votes-by-user"
    log_compact(rekeyed).write.mode("overwrite").parquet(intermediate)
    table = read_written_log(spark, intermediate)
    counts = table_count(
        table.select(F.col("key").alias("user"), F.col("value").alias("colour"), "offset", "partition"),
        "user",
        "colour",
        ["offset"],
    )
    # Colours emptied before the last votes still count as known colours; a set
    # is unchanged by copies, so this pass skips the de-duplication exchange.
    known = accepted_votes(log, one_per_record=False).select("colour").distinct()
    out = known.join(counts, "colour", "left").select(
        "colour", decimal_text(F.coalesce("count", F.lit(0))).alias("count")
    )
    out.write.mode("overwrite").parquet(f"{output_path}/table")


def run_decode_votes(spark: SparkSession, app_name: str, input_path: str, output_path: str) -> None:
    """Write the typed vote table (bad lines flagged) to ``output_path``."""
    spark.sparkContext.setJobGroup(app_name, "decode votes")
    decode_votes(read_log(spark, input_path)).write.mode("overwrite").parquet(output_path)


# Expected-result SQL (DuckDB) over a view named colour_votes.
_PARSED_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", "timestamp", value FROM colour_votes),
p AS (
  SELECT *, split_part(value, ',', 1) AS usr, split_part(value, ',', 2) AS colour FROM r
  WHERE value IS NOT NULL AND instr(value, ',') > 0
    AND length(replace(substr(value, instr(value, ',') + 1), ',', '')) > 0),
a AS (SELECT * FROM p WHERE colour IN ('blue', 'green', 'red'))
"""

PREFERENCE_COUNTS_SQL = _PARSED_SQL + """,
cur AS (SELECT usr, colour FROM a
        QUALIFY row_number() OVER (PARTITION BY usr ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1),
ever AS (SELECT DISTINCT colour FROM a)
SELECT e.colour, CAST(count(c.usr) AS VARCHAR) AS count
FROM ever e LEFT JOIN cur c ON e.colour = c.colour GROUP BY e.colour
"""

PREFERENCE_COUNTS_NO_ZERO_SQL = _PARSED_SQL + """,
cur AS (SELECT usr, colour FROM a
        QUALIFY row_number() OVER (PARTITION BY usr ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1)
SELECT colour, CAST(count(*) AS VARCHAR) AS count FROM cur GROUP BY colour
"""

CURRENT_COLOUR_BY_USER_SQL = _PARSED_SQL + """
SELECT usr AS "user", colour, "partition", "offset" FROM a
QUALIFY row_number() OVER (PARTITION BY usr ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
"""

DECODE_VOTES_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", "timestamp", value FROM colour_votes),
b AS (
  SELECT *, CASE WHEN value IS NULL THEN 'null value'
                 WHEN NOT (instr(value, ',') > 0
                           AND length(replace(substr(value, instr(value, ',') + 1), ',', '')) > 0)
                 THEN 'missing colour' END AS bad FROM r)
SELECT "partition", "offset", "timestamp",
  CASE WHEN bad IS NULL THEN split_part(value, ',', 1) END AS "user",
  CASE WHEN bad IS NULL THEN split_part(value, ',', 2) END AS colour,
  coalesce(bad IS NULL AND split_part(value, ',', 2) IN ('blue', 'green', 'red'), false) AS accepted,
  bad
FROM b
"""

VOTE_QUARANTINE_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", value FROM colour_votes)
SELECT "partition", "offset", value,
  CASE WHEN value IS NULL THEN 'null value' ELSE 'missing colour' END AS reason
FROM r
WHERE value IS NULL OR NOT (instr(value, ',') > 0
                            AND length(replace(substr(value, instr(value, ',') + 1), ',', '')) > 0)
"""

REJECTED_COLOURS_SQL = _PARSED_SQL + """
SELECT colour, count(*) AS votes, count(DISTINCT usr) AS users FROM p
WHERE colour NOT IN ('blue', 'green', 'red') GROUP BY colour
"""

PREFERENCE_COUNT_UPDATES_SQL = _PARSED_SQL + """,
w AS (SELECT *, lag(colour) OVER (PARTITION BY usr ORDER BY "timestamp", "partition", "offset") AS prev FROM a),
d AS (
  SELECT "timestamp", "partition", "offset", colour, CASE WHEN prev = colour THEN 0 ELSE 1 END AS delta FROM w
  UNION ALL
  SELECT "timestamp", "partition", "offset", prev AS colour, -1 AS delta FROM w
  WHERE prev IS NOT NULL AND prev <> colour)
SELECT "partition", "offset", colour,
  CAST(sum(delta) OVER (PARTITION BY colour ORDER BY "timestamp", "partition", "offset"
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS count
FROM d
"""

PREFERENCE_COUNTS_DAILY_SQL = _PARSED_SQL + """,
e AS (SELECT usr, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
             arg_max(colour, ("timestamp", "partition", "offset")) AS colour
      FROM a GROUP BY ALL),
w AS (SELECT *, lag(colour) OVER (PARTITION BY usr ORDER BY day) AS prev FROM e),
d AS (
  SELECT day, colour, 1 AS delta FROM w WHERE prev IS NULL OR prev <> colour
  UNION ALL
  SELECT day, prev AS colour, -1 AS delta FROM w WHERE prev IS NOT NULL AND prev <> colour),
n AS (SELECT day, colour, sum(delta) AS net FROM d GROUP BY ALL),
c AS (SELECT day, colour, net, sum(net) OVER (PARTITION BY colour ORDER BY day) AS count FROM n)
SELECT day, colour, CAST(count AS BIGINT) AS count FROM c WHERE net <> 0
"""


# Queries over a folder of log tables (<tables_dir>/colour_votes.parquet).
def _votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    from keyflow.sources.logs import log_table

    return log_table(spark, tables_dir, "colour_votes")


def preference_counts_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preference_counts(_votes(spark, tables_dir))


def preference_counts_no_zero_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preference_counts(_votes(spark, tables_dir), keep_zero=False)


def preference_count_updates_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preference_count_updates(_votes(spark, tables_dir))


def current_colour_by_user_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_colour_by_user(_votes(spark, tables_dir))


def vote_quarantine_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vote_quarantine(_votes(spark, tables_dir))


def rejected_colours_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejected_colours(_votes(spark, tables_dir))


def decode_votes_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_votes(_votes(spark, tables_dir))


def preference_counts_daily_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preference_counts_daily(_votes(spark, tables_dir))
