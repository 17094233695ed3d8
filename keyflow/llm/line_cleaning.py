"""Clean documents line by line, then reject those that lose too much text.

Everything is computed inside the row with built-in array functions: a document
never leaves its partition, so groups of copies and frequent lines cost nothing
extra. Word windows are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that end a sentence, a heading or a list entry, in any script.
SENTENCE_ENDS = r"[.!?:;…。！？؟۔।॥።፧។။།։\"'»”’)\]]\s*$"
#: Scripts that are written without spaces between words, some of them without sentence ends.
UNSPACED = r"[\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsHan}\p{IsHiragana}\p{IsKatakana}]"
#: So many letters of these scripts are prose, as ``SHORT_LINE_WORDS`` are elsewhere.
SHORT_LINE_LETTERS = 30
#: A verse has so many words or more, and often ends with one of these marks.
VERSE_WORDS = 4
VERSE_ENDS = r"[,،、，—–-]\s*$"
#: Marks between the entries of menus and link lists.
MENU_MARKS = r"(?<!\S)[|›•·→](?!\S)"
#: A line is a menu if it has two marks or more, and one for every so many words.
MENU_ENTRY_WORDS = 6
#: Text is wrapped at a width between these; shorter lines are entries of lists, longer ones whole paragraphs.
WRAPPED_COLUMNS = (40, 100)
#: Phrases of page furniture; a short line with one of them is not prose.
BOILERPLATE = (
    r"(?i)(all rights reserved|privacy policy|terms of (use|service)|cookie|javascript|log ?in|sign ?up|"
    r"subscribe|newsletter|share (this|on)|click here|read more|skip to content|powered by|lorem ipsum)"
)
#: A paragraph of fewer words is judged by its ending and its phrases; longer ones are prose.
SHORT_LINE_WORDS = 12
#: A document that keeps a smaller share of its word characters is rejected.
LEAST_KEPT = 0.5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20

SPACES = r"[\x20\x09-\x0D]+"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed a single time per row, also where lambdas read it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """Words between ASCII white space."""
    return F.filter(F.split(text, SPACES), lambda w: w != "")


def repeated_window_words(words: Column, length: int = 5) -> Column:
    """How many words lie in windows of ``length`` words that occur twice or more, the first included."""
    def covered(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(w) - (length - 1))
        hashed = F.transform(starts, lambda i: F.struct(
            F.xxhash64(*(F.element_at(w, i + k) for k in range(length))).alias("h"), i.alias("i")))
        return once(F.sort_array(hashed), repeated)

    def repeated(s: Column) -> Column:
        # Equal windows are neighbours once sorted.
        same = F.zip_with(F.slice(s, 1, F.size(s) - 1), F.slice(s, 2, F.size(s)), lambda a, b: a["h"] == b["h"])
        def positions(eq: Column) -> Column:
            return F.sort_array(F.transform(
                F.filter(F.transform(s, lambda x, k: F.struct(x["i"].alias("i"), (
                    F.coalesce(F.get(eq, k), F.lit(False)) | F.coalesce(F.get(eq, k - 1), F.lit(False))).alias("hit"))),
                    lambda x: x["hit"]),
                lambda x: x["i"]))
        return once(same, lambda eq: once(positions(eq), total))

    def total(p: Column) -> Column:
        # Each window adds the words up to the next one.
        steps = F.zip_with(p, F.slice(p, 2, F.size(p) + 1), lambda a, b: F.least(F.coalesce(b - a, F.lit(length)), F.lit(length)))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    return F.when(F.size(words) > length, once(words, covered)).otherwise(F.lit(0)).cast("long")


def count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))


def menu_line(line: Column) -> Column:
    """Whether a line is a row of short entries with marks between them."""
    return once(F.regexp_count(line, F.lit(MENU_MARKS)), lambda n: (n >= 2) & (n * MENU_ENTRY_WORDS >= count_words(line)))


def failed_paragraph(text: Column) -> Column:
    """Whether a paragraph is boilerplate or a fragment without an ending.

    Lines without words never fail: they hold paragraphs apart.
    """
    return once(count_words(text), lambda n: (n > 0) & (n < SHORT_LINE_WORDS) & (~text.rlike(SENTENCE_ENDS) | text.rlike(BOILERPLATE))
                & (F.regexp_count(text, F.lit(UNSPACED)) < SHORT_LINE_LETTERS))


def paragraphs(lines: Column) -> Column:
    """The lines in groups: those of a wrapped paragraph or a stanza together, every other line alone.

    A line is wrapped if the first word of the next one had no room in it, given
    the width of the lines around. Two lines are verses of a stanza if one of the
    four lines around their break ends with a mark. Menus and boilerplate are never
    part of either.
    """
    least, most = WRAPPED_COLUMNS

    def grouped(x: Column) -> Column:
        def wrapped(i: Column) -> Column:
            line, below = F.get(x, i), F.get(x, i + 1)
            width = lambda of: F.when(~of["alone"], of["width"])
            room = F.greatest(F.lit(least), width(F.get(x, i - 1)), width(line), width(below))
            return ~line["alone"] & ~below["alone"] & (line["width"] + 1 + below["opening"] > room)

        def in_stanza(i: Column) -> Column:
            marks = sum((F.coalesce(F.get(x, i + k)["marked"].cast("int"), F.lit(0)) for k in (-1, 0, 1, 2)), F.lit(0))
            return F.get(x, i)["verse"] & F.get(x, i + 1)["verse"] & (marks > 0)

        starts = F.filter(F.sequence(F.lit(0), F.size(x) - 1), lambda i: (i == 0) | ~(wrapped(i - 1) | in_stanza(i - 1)))
        return once(starts, lambda s: F.transform(s, lambda first, k: F.transform(
            F.slice(x, first + 1, F.coalesce(F.get(s, k + 1), F.size(x)) - first), lambda y: y["line"])))

    described = F.transform(lines, lambda x: F.struct(
        x.alias("line"), F.length(x).alias("width"), F.length(F.regexp_extract(x, r"^\s*\S+", 0)).alias("opening"),
        (~x.rlike(r"[^\x20\x09-\x0D]") | (F.length(x) > most) | menu_line(x)).alias("alone")))
    verses = F.transform(described, lambda x: x.withField(
        "verse", ~x["alone"] & (count_words(x["line"]) >= VERSE_WORDS) & ~x["line"].rlike(BOILERPLATE)))
    return once(F.transform(verses, lambda x: x.withField(
        "marked", x["verse"] & (x["line"].rlike(SENTENCE_ENDS) | x["line"].rlike(VERSE_ENDS)))), grouped)


def clean_lines(docs: DataFrame) -> DataFrame:
    """Judge every row of ``docs`` (``row``, ``text``) and remove its failed lines.

    Adds the counts of the whole text, ``base_failed``, ``clean_text`` (the
    lines that pass, in order), ``kept_share`` of the word characters, and
    ``kept``. Null and empty texts have no words, so they fail.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.split(text, "\n")
    chars = lambda x: F.length(F.regexp_replace(x, SPACES, ""))
    full_lines = F.filter(lines, lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return (
        docs.withColumn("words", words_of(text))
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("n_repeat_words", repeated_window_words(F.col("words")))
        .drop("words")
        .withColumn("word_chars", chars(text).cast("long"))
        .withColumn("n_symbols", F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"))
        .withColumn("n_dup_lines", once(full_lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
        .withColumn("base_failed", (F.col("n_words") < LEAST_WORDS)
                    | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
        .withColumn("clean_text", F.array_join(F.flatten(F.filter(
            paragraphs(lines), lambda x: ~menu_line(x[0]) & ~failed_paragraph(F.array_join(x, " ")))), "\n"))
        .withColumn("kept_share", F.when(F.col("word_chars") > 0, chars(F.col("clean_text")) / F.col("word_chars")).otherwise(0.0))
        .withColumn("kept", ~F.col("base_failed") & (F.col("kept_share") >= LEAST_KEPT))
    )
