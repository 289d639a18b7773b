"""Toxic passages as maximum-scoring segments.

Words and stems that mark toxic text are learned from labelled documents by
their log-odds under Dirichlet priors.  Reading a text, each such word adds its
log-odds and every word takes a small toll, so a toxic passage is a segment
of maximal sum.  One linear scan finds them all.

In long texts high sums arise by chance.  By extreme-value theory the chance
that some segment of n ordinary words reaches a sum s falls as k n exp(-rate s),
so ``rate s - log(k n)`` compares texts of all lengths.  A logistic curve of it,
of the total over all significant passages and of their number gives the
probability that the text is toxic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinklake.llm.samples import fit_logistic, in_fold, labelled_sample, logistic, stored
from rinklake.llm.text import NON_LETTER, Words, mix, span_hashes, word_blocks
from rinklake.sources.tables import read_table

TOLL = 0.5

#: Share of a text's words at which a chance segment can start anew; extreme-value theory puts it near a tenth.
STARTS = 0.1

#: A word is also known by its first bytes, as many as given here, so that all forms of a stem count together.
STEMS = (4, 5, 6)
STEM_MARK, NO_MARK = np.uint64(0xA5A5A5A5A5A5A5A5), np.uint64(0)

MASK = np.uint64((1 << 20) - 1)

Passage = tuple[int, int, float]


def segments(places: list[int], gains: list[float], toll: float) -> list[Passage]:
    """All maximal-scoring segments, as (first word, word after the last, sum), left to right.

    ``places`` and ``gains`` give the words that gain more than the ``toll``,
    which every word costs.  Each segment found so far is kept with the running
    sums before and after it, and a link to the nearest earlier segment with a
    lower sum before it.  A new word joins that one if the sum has risen since
    its end, and else stands alone.  Following the links keeps the scan linear.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total, at = 0.0, 0
    for place, gain in zip(places, gains):
        start, low = place, total - toll * (place - at)
        total, at = low + gain - toll, place + 1
        k = len(found) - 1
        while k >= 0:
            if found[k][2] >= low:
                k = found[k][4]
            elif found[k][3] >= total:
                break
            else:
                start, _, low, _, link = found[k]
                del found[k:]
                k = link
        found.append((start, at, low, total, k))
    return [(start, end, high - low) for start, end, low, high, _ in found]


def forms(w: Words) -> list[np.ndarray]:
    """Hashes of each word and of its stems; a word too short for a stem stands for it."""
    return [w.hashes] + [
        span_hashes(w.data, w.starts, np.minimum(w.ends, w.starts + n)) ^ np.where(w.ends - w.starts > n, STEM_MARK, NO_MARK)
        for n in STEMS
    ]


@dataclass
class ToxicityModel:
    """Hashes of the marking words in order, their log-odds, the decay rate of chance sums and the curve's weights."""

    words: np.ndarray
    gains: np.ndarray
    rate: float
    weights: np.ndarray


def class_counts(sample: DataFrame) -> DataFrame:
    """For each word and half of the sample, in how many toxic and other texts it occurs, as (half, word, toxic, other).

    Texts are counted rather than occurrences, since one text may repeat a word
    a thousand times.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False) == 1
            half = batch.column(2).to_numpy(zero_copy_only=False)
            for w in word_blocks(batch.column(0), NON_LETTER, lower=True):
                text, hashes = np.tile(w.text_of_word(), 1 + len(STEMS)), np.concatenate(forms(w))
                _, one = np.unique(mix(hashes + text.astype(np.uint64)), return_index=True)
                for k in (0, 1):
                    own = one[half[w.lo + text[one]] == k]
                    words, place = np.unique(hashes[own], return_inverse=True)
                    marked = toxic[w.lo + text[own]]
                    counts = [np.bincount(place[m], minlength=len(words)) for m in (marked, ~marked)]
                    columns = [np.full(len(words), k, dtype=np.int32), words.view(np.int64), *counts]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["half", "word", "toxic", "other"])

    counted = sample.select("text", "label", "half").mapInArrow(count, "half int, word long, toxic long, other long")
    return counted.groupBy("half", "word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def marking_words(counts: DataFrame, prior: float, caution: float, most: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Words that are surely more frequent in toxic texts, by their log-odds under Dirichlet priors.

    The prior adds ``prior`` texts to each word's count in each class.  A word
    counts with a cautious estimate, ``caution`` standard deviations below its
    log-odds, so that words seen in few texts weigh little.  Returns the words'
    hashes in order, their estimates, and the decay rate of chance sums.
    """
    words = counts.groupBy("word").agg(*((F.sum(k) + prior).alias(k) for k in ("toxic", "other")))
    toxic, other = (x or 1.0 for x in words.agg(F.sum("toxic"), F.sum("other")).first())
    odds = F.log(F.col("toxic") / (toxic - F.col("toxic"))) - F.log(F.col("other") / (other - F.col("other")))
    gain = odds - caution * F.sqrt(1 / F.col("toxic") + 1 / F.col("other"))
    found = words.select("word", gain.alias("gain"), (F.col("other") / other).alias("share")).where(F.col("gain") > 2 * TOLL)
    found = found.orderBy(F.desc("gain"), "word").limit(most).toPandas()
    hashes, gains = found["word"].to_numpy(dtype=np.int64).view(np.uint64), found["gain"].to_numpy(dtype=float)
    order = np.argsort(hashes)
    return hashes[order], gains[order], chance_rate(gains, found["share"].to_numpy(dtype=float))


def chance_rate(gains: np.ndarray, shares: np.ndarray) -> float:
    """The positive rate at which exp(rate x step) averages 1 over ordinary words."""
    low, high = 1e-6, 50.0
    for _ in range(60):
        rate = (low + high) / 2
        mean = (shares * np.exp(np.minimum(rate * (gains - TOLL), 700))).sum() + (1 - shares.sum()) * np.exp(-rate * TOLL)
        low, high = (rate, high) if mean < 1 else (low, rate)
    return low


def scanner(words: np.ndarray, gains: np.ndarray, rate: float) -> Callable[[pa.Array], list[list[Passage]]]:
    """Function that gives each text's significant passages with their strength, ``rate`` x sum - log(chances)."""

    maybe = np.zeros(int(MASK) + 1, dtype=bool)
    maybe[words & MASK] = True

    def scan(text: pa.Array) -> list[list[Passage]]:
        out: list[list[Passage]] = [[] for _ in range(len(text))]
        for w in word_blocks(text, NON_LETTER, lower=True) if len(words) else ():
            gain = np.zeros(len(w.hashes))
            for form in forms(w):
                near = np.flatnonzero(maybe[form & MASK])
                at = np.minimum(np.searchsorted(words, form[near]), len(words) - 1)
                gain[near] = np.maximum(gain[near], np.where(words[at] == form[near], gains[at], 0.0))
            hit = np.flatnonzero(gain)
            value, bounds = gain[hit], np.searchsorted(hit, w.first)
            for i in np.flatnonzero(np.diff(bounds)):
                a, b = bounds[i], bounds[i + 1]
                found = segments((hit[a:b] - w.first[i]).tolist(), value[a:b].tolist(), TOLL)
                strong = [(start, end, rate * total - float(np.log(STARTS * w.counts[i]))) for start, end, total in found]
                out[w.lo + i] = [p for p in strong if p[2] > 0]
        return out

    return scan


def curve_inputs(found: list[list[Passage]]) -> np.ndarray:
    """For each text, the strength of its best passage, that of all together, and their number, the last two as logarithms."""
    rows = [(max(p[2] for p in x), np.log1p(sum(p[2] for p in x)), np.log1p(len(x))) if x else (0.0, 0.0, 0.0) for x in found]
    return np.array(rows, dtype=float).reshape(-1, 3)


def fit(
    documents: DataFrame,
    labels: DataFrame,
    sample: int = 16_000,
    prior: float = 0.5,
    caution: float = 1.6,
    most: int = 50_000,
) -> ToxicityModel:
    """Learn from about ``sample`` labelled documents: ``labels`` has (doc_id, toxic 0 or 1).

    The model has at most ``most`` marking words.  For the curve, each half of
    the sample is scanned with words learned from the other half alone, since
    a text would always show the words it has itself contributed.
    """
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)).cast("int")
    chosen = labelled_sample(documents, labels, "toxic", sample).dropDuplicates(["text"]).withColumn("half", half)
    chosen = stored(chosen, "toxicity-sample")
    counts = stored(class_counts(chosen), "toxicity-words")
    x, y = [], []
    for k in (0, 1):
        scan = scanner(*marking_words(counts.where(F.col("half") == 1 - k), prior, caution, most))

        @F.arrow_udf("array<double>")
        def inputs(text: pa.Array) -> pa.Array:
            return pa.array(list(curve_inputs(scan(text))), type=pa.list_(pa.float64()))

        rows = chosen.where(F.col("half") == k).select(inputs("text").alias("x"), "label").toPandas()
        x.append(np.array(rows["x"].tolist(), dtype=float).reshape(-1, 3))
        y.append(rows["label"].to_numpy(dtype=float))
    weights = fit_logistic(np.concatenate(x), np.concatenate(y))
    return ToxicityModel(*marking_words(counts, prior, caution, most), weights)


def toxicity(model: ToxicityModel) -> Column:
    """Function of a text column that gives (score, passages).

    ``score`` is the probability, from 0 to 1, that the text is toxic.
    ``passages`` lists the significant ones by their first word and the word
    after the last, counted from 0 among the text's runs of letters, with their
    strength.  A null or empty text has none.
    """
    scan = scanner(model.words, model.gains, model.rate)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("strength", pa.float64())]))

    @F.arrow_udf("struct<score: double, passages: array<struct<start: int, end: int, strength: double>>>")
    def judge(text: pa.Array) -> pa.Array:
        found = scan(text)
        score = logistic(curve_inputs(found) @ model.weights[:-1] + model.weights[-1])
        passages = [[{"start": a, "end": b, "strength": s} for a, b, s in x] for x in found]
        return pa.StructArray.from_arrays([pa.array(score), pa.array(passages, type=kind)], ["score", "passages"])

    return judge


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fifth."""
    documents = read_table(spark, root, "documents")
    held_out = in_fold("doc_id", 5, 0)
    model = fit(documents, read_table(spark, root, "labels").where(~held_out))
    scored = documents.select("doc_id", toxicity(model)("text").alias("found"))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("found.score").alias("score"),
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
        F.col("found.passages").alias("passages"),
    )
