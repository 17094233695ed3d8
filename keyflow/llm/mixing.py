"""Mix the documents of several sources to target shares by repeating or thinning them.

The words of every source are summed once; a source's target divided by its size
is its repetition rate. A document is then emitted floor(rate) times, plus one
more copy with the probability of the fraction: if a hash of the document, read as a
number from 0 to 1, is low enough. Where that ends is close to the fraction, and set for
each source so that its words meet the target to within a document; chance alone would
miss it by far in small sources. Reruns give the same mix.

The limits come from sums over steps of the hash, so a source with a third of all rows
is no harder than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from keyflow.operators.joins import replicated
from keyflow.session import materialize

WEIGHTS = (3, 1, 2)
#: Words of the whole mix, as a multiple of the words of all sources.
TOTAL_SHARE = 1.5
#: Most times that a source, and so a document, may be repeated.
MOST_REPEATS = 2.0
#: Width of a document's draw, and of the two steps in which a source's limit is found.
DRAW_BITS = 48
STEP_BITS = 12


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    most_repeats: float = MOST_REPEATS,
) -> DataFrame:
    """The target of every source, from one row (``source``, ``source_size``) for each.

    Sources in code point order, null last, take ``weights`` in turn. A target
    above ``most_repeats`` times the source's size stops there and the rest is
    shared again by weight. That ends at targets ``min(limit, level * weight)``
    for one common level, found here by adding sources in the order in which a
    rising level reaches their limits. Sources without words get nothing.
    """
    ranked = sizes.withColumn("place", F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("place") % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(most_repeats))
    filled = W.orderBy("reach", "place").rowsBetween(W.unboundedPreceding, -1)
    unfilled = W.orderBy("reach", "place").rowsBetween(0, W.unboundedFollowing)
    everything = W.orderBy("reach", "place").rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    levels = (
        ranked.withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("reach", F.col("limit") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) * F.lit(float(total_share))
                              - F.coalesce(F.sum("limit").over(filled), F.lit(0.0))) / F.sum("weight").over(unfilled))
    )
    # The first source that its level does not fill sets the level of all that follow.
    unmet = F.when(F.col("level") <= F.col("reach"), F.struct("reach", "place", "level"))
    final = F.min(unmet).over(everything)["level"]
    target = F.when(final.isNull(), F.col("limit")).otherwise(F.least("limit", final * F.col("weight")))
    return levels.select("source", "source_size", target.alias("target"))


def _step(drawn: DataFrame, bits: int, wanted: DataFrame) -> DataFrame:
    """Of each source the step of the draw, ``bits`` wide, in which its words reach those wanted.

    ``wanted`` has ``of_source``, ``extra``, the words still to come, and ``within``, the
    wider step that is searched. Returns it with the step found, its words and what is left
    before it.
    """
    steps = drawn.join(replicated(wanted), F.col("source").eqNullSafe(F.col("of_source")) & (
        F.shiftrightunsigned("draw", bits + STEP_BITS) == F.col("within")))
    sums = steps.groupBy("of_source", "extra", F.shiftrightunsigned("draw", bits).alias("step")).agg(F.sum("size").alias("words"))
    reached = F.sum("words").over(W.partitionBy("of_source").orderBy("step"))
    return sums.withColumn("reached", reached).where("reached >= extra").groupBy("of_source").agg(
        F.min(F.struct("step", "words", (F.col("extra") - F.col("reached") + F.col("words")).alias("left"))).alias("f")).select("of_source", "f.*")


def draw_limits(drawn: DataFrame, targets: DataFrame) -> DataFrame:
    """The draw below which the documents of a source (``of_source``) get one more copy: ``draw_limit``.

    ``drawn`` has ``source``, ``size`` and ``draw`` of every document, ``targets`` has
    ``of_source``, ``source_size`` and ``target``. No limit: no source has words to add.
    """
    rate = F.col("target") / F.col("source_size")
    extra = (rate - F.floor(rate)) * F.col("source_size")
    wanted = targets.where("source_size > 0").select("of_source", extra.alias("extra"), F.lit(0).cast("long").alias("within")).where("extra > 0")
    bits = DRAW_BITS
    for _ in range(2):
        bits -= STEP_BITS
        found = materialize(_step(drawn, bits, wanted), "draw-steps")
        wanted = found.select("of_source", F.col("left").alias("extra"), F.col("step").alias("within"))
    # The last step, mostly one document, counts if that comes closer.
    closer = (F.col("words") < 2 * F.col("left")).cast("long")
    return found.select("of_source", F.shiftleft(F.col("step") + closer, bits).alias("draw_limit"))


def plan_mix(docs: DataFrame, seed: int = 0, **shares) -> DataFrame:
    """Size, source size, target and ``copies`` for each row of ``docs`` (``row``, ``doc_id``, ``source``, ``text``).

    Null and empty texts have size 0. Equal rows share one decision.
    """
    sized = docs.withColumn("size", word_count(F.col("text"))).withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - DRAW_BITS))
    drawn = materialize(sized.select("source", "size", "draw"), "draws")
    sizes = drawn.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(source_targets(sizes, **shares).withColumnRenamed("source", "of_source"), "source-targets")
    limits = draw_limits(drawn, targets).withColumnRenamed("of_source", "limited")
    limited = targets.join(limits, F.col("of_source").eqNullSafe(F.col("limited")), "left").drop("limited")
    joined = sized.join(replicated(limited), F.col("source").eqNullSafe(F.col("of_source")), "left")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    copies = F.floor(rate) + F.coalesce(F.col("draw") < F.col("draw_limit"), F.lit(False)).cast("long")
    return joined.withColumn("copies", copies.cast("long")).drop("of_source", "draw", "draw_limit")


def emit_copies(planned: DataFrame) -> DataFrame:
    """Every row as often as its ``copies`` say; rows with none go."""
    return planned.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
