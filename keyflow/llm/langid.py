"""Identify the language of texts with character models trained on labelled rows.

Every language gets an interpolated Kneser-Ney model of the letters in its words.
The n-grams of all languages lie in one sorted array of 64-bit hashes beside a
matrix of log probabilities, so one lookup serves all languages. A text goes to
the language with the lowest cross-entropy per letter, and is rejected if even
that is far above what texts of this language cost when the model was fitted.

The model is fitted on a sample of labelled texts of bounded size and applied to
whole texts inside each partition: no shuffle moves text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.hashing import mix

ORDER = 5
#: Characters of each language that the model is fitted on; a larger language is sampled by hash.
SAMPLE_CHARS = 2_000_000
#: One labelled text in this many sets the rejection limit instead of counting.
CALIBRATION_SHARE = 10
#: A text is rejected beyond this multiple of the costliest texts (99.9th percentile) of its language.
REJECTION_MARGIN = 1.8
#: Steps in which the sample of a language grows, for each doubling of its share.
DRAW_STEPS = 16
#: Texts with fewer letters are too short to reject.
LEAST_REJECTED_LETTERS = 40
#: Letters that count as evidence in the score, so that long texts do not all score 1.
SCORE_LETTERS = 20
UNDETERMINED = "und"
SYMBOLS = 1 << 12

#: Runs of letters, and of signs like ½ and ² that only count beside a letter.
LETTERS = re.compile(r"[^\W\d_]+")
PREDICTIONS = "lang_pred string, score double, cross_entropy double, rejected boolean"


class Model(NamedTuple):
    languages: list[str]
    grams: np.ndarray
    log_prob: np.ndarray
    contexts: np.ndarray
    log_backoff: np.ndarray
    log_unseen: np.ndarray
    limits: np.ndarray


def words_of(text: str | None) -> Counter:
    """The lower-cased words of a text, with a letter at least, and how often each occurs."""
    found = Counter(LETTERS.findall(text.lower())) if text else Counter()
    for word in [w for w in found if not w.isalpha() and not any(map(str.isalpha, w))]:
        del found[word]
    return found


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words, a space before each and one after the last; and where words start."""
    codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    return codes, np.flatnonzero(codes == 32)[:-1]


def _grams(codes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``length`` letters that end at each position, and whether they lie in one padded word."""
    hashes = np.full(len(codes), length, dtype=np.uint64)
    inside = np.ones(len(codes), dtype=bool)
    inside[: length - 1] = False
    for back in reversed(range(length)):
        shifted = np.concatenate([np.zeros(back, dtype=np.uint64), codes])[: len(codes)]
        hashes = mix(hashes * np.uint64(0x9E3779B97F4A7C15) + shifted)
        if 0 < back < length - 1:
            inside &= shifted != 32
    if length > 1:
        inside[0] = False
    return hashes, inside


def _counts(words: list[str], weights: np.ndarray) -> list[dict[str, np.ndarray]]:
    """For each order the distinct n-grams with count, context, shorter n-gram and whether they open a word."""
    codes, starts = _letters(words)
    owner = np.zeros(len(codes), dtype=np.int64)
    owner[starts[1:] + 1] = 1
    weight = weights[np.minimum(np.cumsum(owner), len(weights) - 1)]
    by_order, hashes = [], {0: np.zeros(len(codes), dtype=np.uint64)}
    for k in range(1, ORDER + 1):
        hashes[k], inside = _grams(codes, k)
        at = np.flatnonzero(inside & (np.arange(len(codes)) > 0))
        gram, first, which = np.unique(hashes[k][at], return_index=True, return_inverse=True)
        place = at[first]
        by_order.append({
            "gram": gram, "count": np.bincount(which, weights=weight[at], minlength=len(gram)),
            "context": hashes[k - 1][place - 1], "shorter": hashes[k - 1][place], "opens": codes[place - k + 1] == 32,
        })
    # Below the highest order, count the different letters before an n-gram, unless it opens a word.
    for lower, higher in zip(by_order, by_order[1:]):
        before = np.bincount(np.searchsorted(lower["gram"], higher["shorter"]), minlength=len(lower["gram"]))
        lower["count"] = np.where(lower["opens"] & (lower["count"] > 0) & (before == 0), lower["count"], before)
    return by_order


def fit(words: pa.Table) -> Model:
    """Fit the models from a table of ``lang``, ``word`` and ``n``."""
    languages = sorted(set(words["lang"].to_pylist()))
    lang, word, n = np.array(words["lang"].to_pylist()), np.array(words["word"].to_pylist(), dtype=object), words["n"].to_numpy()
    counted = [_counts(word[lang == x].tolist(), n[lang == x].astype(float)) for x in languages]
    grams, probs, contexts, backoffs = [np.zeros(0, np.uint64)], [np.zeros((0, len(languages)))], [], []
    unseen = np.full((1, len(languages)), 1.0 / SYMBOLS)
    for k in range(ORDER):
        every = np.unique(np.concatenate([c[k]["gram"] for c in counted] or [grams[0]]))
        context, shorter = np.zeros(len(every), np.uint64), np.zeros(len(every), np.uint64)
        count = np.zeros((len(every), len(languages)))
        for l, c in enumerate(counted):
            at = np.searchsorted(every, c[k]["gram"])
            context[at], shorter[at], count[at, l] = c[k]["context"], c[k]["shorter"], c[k]["count"]
        own, of = np.unique(context, return_inverse=True)
        once, twice = (count == 1).sum(axis=0), (count == 2).sum(axis=0)
        discount = np.where(once > 0, once / np.maximum(once + 2 * twice, 1), 0.5)
        total, kinds = np.zeros((len(own), len(languages))), np.zeros((len(own), len(languages)))
        np.add.at(total, of, count)
        np.add.at(kinds, of, count > 0)
        backoff = np.where(total > 0, np.minimum(np.minimum(discount, 1) * kinds / np.maximum(total, 1), 1), 1.0)
        backoff = np.maximum(backoff, 1e-6)
        lower = unseen if k == 0 else probs[-1][np.searchsorted(grams[-1], shorter)]
        prob = np.maximum(count - discount, 0) / np.maximum(total[of], 1) + backoff[of] * lower
        if k == 0:
            unseen = unseen * backoff[:1] if len(own) else unseen
        grams.append(every)
        probs.append(prob)
        contexts.append(own)
        backoffs.append(backoff)
    joined, order = np.concatenate(grams), np.argsort(np.concatenate(grams))
    after, place = np.concatenate(contexts), np.argsort(np.concatenate(contexts))
    return Model(languages, joined[order], np.log(np.concatenate(probs)[order]).astype(np.float32), after[place],
                 np.log(np.concatenate(backoffs)[place]).astype(np.float32), np.log(unseen[0]), np.full(len(languages), np.inf))


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), max(len(table) - 1, 0))
    return at, table[at] == keys if len(table) else np.zeros(len(keys), dtype=bool)


def word_costs(model: Model, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Negative log probability of every word in every language, and the letters predicted (its end included)."""
    codes, starts = _letters(words)
    cost = np.zeros((len(codes), len(model.languages)))
    hashes = {k: _grams(codes, k) for k in range(1, ORDER + 1)}
    open_ = np.arange(1, len(codes))
    for k in range(ORDER, 0, -1):
        todo = open_[hashes[k][1][open_]]
        at, found = _find(model.grams, hashes[k][0][todo])
        cost[todo[found]] -= model.log_prob[at[found]]
        missed = todo[~found]
        if k > 1:
            at, known = _find(model.contexts, hashes[k - 1][0][missed - 1])
            cost[missed[known]] -= model.log_backoff[at[known]]
        else:
            cost[missed] -= model.log_unseen
        left = np.ones(len(codes), dtype=bool)
        left[todo[found]] = False
        open_ = open_[left[open_]]
    return np.add.reduceat(cost[1:], starts, axis=0), np.diff(np.append(starts, len(codes) - 1))


def score_texts(model: Model, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Cross-entropy of each text in each language, and its letters (0: none)."""
    entropy, letters = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts))
    first = 0
    while first < len(texts):
        # Words repeat, so each is scored once for a run of texts; only its words are in memory.
        number: dict[str, int] = {}
        rows, words, times, last = [], [], [], first
        while last < len(texts) and len(number) < 100_000:
            for word, n in words_of(texts[last]).items():
                rows.append(last)
                words.append(number.setdefault(word, len(number)))
                times.append(n)
            last += 1
        if number:
            cost, size = word_costs(model, list(number))
            times = np.array(times, dtype=float)
            np.add.at(entropy, rows, cost[words] * times[:, None])
            np.add.at(letters, rows, size[words] * times)
        first = last
    return entropy / np.maximum(letters, 1)[:, None], letters


def train(labelled: DataFrame, sample_chars: int = SAMPLE_CHARS) -> Model:
    """Fit and calibrate on ``labelled`` (``doc_id``, ``text``, ``lang``); rows without letters or label are left out.

    Of each language texts are taken in the order of a hash of id and text until
    they have ``sample_chars`` characters; the first one is always fitted on. The
    driver gets the word counts of this sample only.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 12)
    # Steps are narrow where draws are low, so the last one adds little to the sample of a large language.
    step = F.floor(F.log2(draw + F.lit(1)) * DRAW_STEPS)
    sizes: dict[str, list] = {}
    for r in labelled.groupBy("lang", step.alias("step")).agg(
            F.sum(F.length("text")).alias("n"), F.min(draw).alias("first")).orderBy("lang", "step").collect():
        taken = sizes.setdefault(r["lang"], [0, r["step"], r["first"]])
        if taken[0] < sample_chars:
            taken[:2] = taken[0] + r["n"], r["step"]
    of_language = lambda i: F.coalesce(*(F.when(F.col("lang") == x, F.lit(taken[i])) for x, taken in sizes.items()), F.lit(-1))
    sample = labelled.where(step <= of_language(1)).withColumn(
        "held", (F.pmod(F.xxhash64("text", "doc_id"), F.lit(CALIBRATION_SHARE)) == 0) & (draw != of_language(2))).select("lang", "text", "held")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, Counter] = {}
            for lang, text, held in zip(*(c.to_pylist() for c in batch.columns)):
                if not held:
                    found.setdefault(lang, Counter()).update(words_of(text))
            rows = [(lang, word, n) for lang, words in found.items() for word, n in words.items()]
            columns = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))], names=["lang", "word", "n"])

    words = sample.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    model = fit(words.orderBy("lang", "word").toArrow())
    if not model.languages:
        return model
    shared = labelled.sparkSession.sparkContext.broadcast(tuple(model))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(*shared.value)
        for batch in batches:
            entropy, letters = score_texts(model, batch.column(1).to_pylist())
            own = np.array([model.languages.index(x) if x in model.languages else -1 for x in batch.column(0).to_pylist()], dtype=int)
            used = (letters >= LEAST_REJECTED_LETTERS) & (own >= 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(own[used]), pa.array(entropy[used, own[used]])], names=["language", "entropy"])

    costly = {r["language"]: r["limit"] for r in sample.where("held").select("lang", "text").mapInArrow(
        measure, "language long, entropy double").groupBy("language").agg(F.percentile("entropy", F.lit(0.999)).alias("limit")).collect()}
    worst = max(costly.values(), default=np.inf)
    return model._replace(limits=np.array([costly.get(i, worst) * REJECTION_MARGIN for i in range(len(model.languages))]))


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Predict the language of each row of ``docs`` (``row``, ``text``), whole texts included.

    Without a column ``text``, the texts are those in ``row``, which then move only once.

    Null texts and texts without a letter get ``und``, score 0, and are rejected.
    Ties go to the language that sorts first. A model without languages gives
    ``und`` and score 0 to all texts, and rejects none that has letters.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    apart = "text" in docs.columns
    schema = ", ".join([f"row {docs.schema['row'].dataType.simpleString()}", PREDICTIONS])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(*shared.value)
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            texts = batch.column(1) if apart else pc.struct_field(batch.column(0), "text")
            entropy, letters = score_texts(model, texts.to_pylist())
            if model.languages:
                best = entropy.argmin(axis=1)
                lowest = entropy[np.arange(len(best)), best]
                evidence = np.minimum(letters, SCORE_LETTERS)[:, None]
                score = 1 / np.exp((lowest[:, None] - entropy) * evidence).sum(axis=1)
                rejected = (lowest > model.limits[best]) & (letters >= LEAST_REJECTED_LETTERS)
            else:
                best, lowest, score, rejected = np.zeros(len(letters), int), letters * 0.0, letters * 0.0, letters < 0
            blank = (letters == 0) | (len(model.languages) == 0)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(names[np.where(blank, len(model.languages), best)].tolist(), pa.string()),
                pa.array(np.where(blank, 0.0, score)), pa.array(lowest), pa.array(rejected | (letters == 0)),
            ], names=["row", "lang_pred", "score", "cross_entropy", "rejected"])

    return docs.select("row", *(["text"] if apart else [])).mapInArrow(predict, schema)
