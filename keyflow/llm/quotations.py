"""Link messages to the messages they quote, and order them as conversations.

Quoted lines are told from own ones by their markers, level by level. The lines and
the sentences of every level are normalised and hashed, so a quotation is found
whole, in part, and with other line breaks. A quoted passage points to the latest
earlier message of its forum that wrote it. The message with most of the quoted
text is the parent; inner quotations count only where no outer one is known. Chains
of parents give every message the root of its conversation and its depth, and the
text that remains has no quotes.

Quotations and passages are walked in the order sent, so a line that a third of
all messages share adds one row for each message, not one for each pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.joins import asof_join
from keyflow.session import materialize

#: Quote markers at the start of a line: one ">" for each level, with or without spaces.
MARKERS = r"^[ \t]*(?:>[ \t]?)+"
#: Where a sentence ends in joined lines.
SENTENCE_BREAKS = r"(?<=[.!?…।])\s+|(?<=[。！？])|\s{2,}"
#: Lines that introduce a quotation, such as "On Monday, X wrote:".
ATTRIBUTION = r"(?i)^[^>]*\b(?:wrote|writes|schrieb|a écrit|escribió)\s*:\s*$"


def quote_level(line: Column) -> Column:
    """How many quotations a line is nested in; 0 for own text."""
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKERS, 0), r"[^>]", ""))


def passages(text: Column) -> Column:
    """The lines of a text as ``level`` and ``line`` (without markers), lines that introduce quotations left out."""
    lines = F.split(F.coalesce(text, F.lit("")), r"\r?\n")
    introduces = lambda x, i: x.rlike(ATTRIBUTION) & (quote_level(F.coalesce(F.get(lines, i + 1), F.lit(""))) > 0)
    return F.transform(F.filter(lines, lambda x, i: ~introduces(x, i)), lambda x: F.struct(
        quote_level(x).alias("level"), F.regexp_replace(x, MARKERS, "").alias("line")))


def normalised(text: Column) -> Column:
    """Letters and digits without case; mail programs change the rest."""
    return F.lower(F.regexp_replace(text, r"[^\p{L}\p{M}\p{N}]+", ""))


def units(lines: Column) -> Column:
    """The distinct lines and sentences of every quote level as ``level`` and ``words`` (normalised).

    A sentence may run over lines; an empty line ends it.
    """
    def of_level(level: Column) -> Column:
        own = F.transform(F.filter(lines, lambda x: x["level"] == level), lambda x: F.trim(x["line"]))
        sentences = F.split(F.array_join(own, " "), SENTENCE_BREAKS)
        words = F.array_distinct(F.transform(F.concat(own, sentences), normalised))
        return F.transform(F.filter(words, lambda x: x != ""), lambda x: F.struct(level.alias("level"), x.alias("words")))

    return F.flatten(F.transform(F.array_distinct(F.transform(lines, lambda x: x["level"])), of_level))


def link_quotations(messages: DataFrame) -> DataFrame:
    """The parent of each message of ``messages`` (``forum``, ``message``, ``text``), and its text without quotes.

    ``message`` numbers the messages of a forum in the order sent. A parent is
    always earlier; of several, the one quoted at the outermost level, then with most
    quoted characters, then the latest. Messages that quote nothing known have no parent. Rows that repeat a
    message are one message.
    """
    lines = materialize(
        messages.groupBy("forum", "message").agg(F.min("text").alias("text"))
        .withColumn("passages", passages(F.col("text"))).drop("text"), "messages")
    said = lines.select("forum", "message", F.explode(units(F.col("passages"))).alias("p")).select(
        "forum", "message", "p.level", F.length("p.words").alias("chars"), F.xxhash64("forum", "p.words").alias("passage"))
    written = said.where("level = 0").select("passage", "message", F.col("message").alias("sent")).distinct()
    # A message does not quote itself.
    quoted = said.where("level > 0").groupBy("forum", "message", "passage").agg(
        F.min("level").alias("level"), F.first("chars").alias("chars")).withColumn("sent", F.col("message") - 1)
    parents = (
        asof_join(quoted, written, "passage", "sent", ["message"], ["message"], ["message"])
        .withColumn("parent", F.col("version.message")).where("parent is not null")
        .groupBy("forum", "message", "level", "parent").agg(F.sum("chars").alias("chars"))
        .groupBy(F.col("forum").alias("in_forum"), F.col("message").alias("reply")).agg(
            F.max(F.struct(-F.col("level"), "chars", "parent")).alias("best"))
    )
    own = F.array_join(F.transform(F.filter("passages", lambda p: p["level"] == 0), lambda p: p["line"]), "\n")
    return lines.join(parents, F.col("forum").eqNullSafe(F.col("in_forum")) & (F.col("message") == F.col("reply")), "left").select(
        "forum", "message", F.col("best.parent").alias("parent"), F.trim(own, F.lit(" \n\t")).alias("text"))


def conversations(messages: DataFrame) -> DataFrame:
    """Messages with ``parent``, ``root`` and ``depth``; sorted by root, depth and message a conversation reads in reply order.

    Roots are found by doubling: each round follows twice as many parents as the
    last, so a chain of a thousand replies takes ten.
    """
    linked = materialize(link_quotations(messages), "replies")
    up = materialize(linked.select("forum", "message", F.coalesce("parent", "message").alias("root"),
                                   F.col("parent").isNotNull().cast("long").alias("depth")), "roots")
    while True:
        above = up.select(F.col("forum").alias("of"), F.col("message").alias("via"), F.col("root").alias("top"), F.col("depth").alias("more"))
        up = materialize(
            up.join(above, F.col("forum").eqNullSafe(F.col("of")) & (F.col("root") == F.col("via")))
            .select("forum", "message", F.col("top").alias("root"), (F.col("depth") + F.col("more")).alias("depth"), "more"), "roots")
        if up.where("more > 0").isEmpty():
            break
        up = up.drop("more")
    named = up.select(F.col("forum").alias("of"), F.col("message").alias("via"), "root", "depth")
    return linked.join(named, F.col("forum").eqNullSafe(F.col("of")) & (F.col("message") == F.col("via"))).select(
        "forum", "root", "depth", "message", "parent", "text")
