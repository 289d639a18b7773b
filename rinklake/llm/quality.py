"""Quality classification by compression.

Two zstandard dictionaries are built, one from good and one from bad labelled
text.  Text compresses better with the dictionary that resembles it, so the
difference of the compressed sizes, over the size of the text, tells the
classes apart.  A logistic curve of that difference and of the smaller
compressed size gives the probability of good quality.

Texts are compressed in blocks of a few kilobytes.  Otherwise a long text would
soon serve as its own dictionary and hide the difference.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinklake.llm.samples import fit_logistic, in_fold, labelled_sample, logistic, stored
from rinklake.llm.text import text_bytes
from rinklake.sources.tables import read_table

BLOCK = 4096
LEVEL = 3


@dataclass
class QualityModel:
    """Dictionaries of good and bad text, and the weights of the logistic curve."""

    good: bytes
    bad: bytes
    weights: np.ndarray


def sizes(good: bytes, bad: bytes) -> Callable[[pa.Array], np.ndarray]:
    """Function that gives for each text the difference of its compressed sizes and the smaller one, over its length."""
    state: list[zstandard.ZstdCompressor] = []

    def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
        data = zstandard.ZstdCompressionDict(dictionary)
        data.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_dict_id=False)

    def measure(text: pa.Array) -> np.ndarray:
        if not state:
            state.extend([compressor(good), compressor(bad)])
        data, offsets = text_bytes(text)
        out = np.zeros((len(text), 2))
        for i, (lo, hi) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            if hi > lo:
                a, b = (sum(len(c.compress(data[k : min(k + BLOCK, hi)])) for k in range(lo, hi, BLOCK)) for c in state)
                out[i] = (b - a) / (hi - lo), min(a, b) / (hi - lo)
        return out

    return measure


def curve_inputs(measured: np.ndarray) -> np.ndarray:
    """Both measures, and their squares and product, by which the curve can bend."""
    return np.column_stack([measured, measured**2, measured[:, 0] * measured[:, 1]])


def text_blocks(sample: DataFrame, most: int) -> list[bytes]:
    """Up to ``most`` different blocks from anywhere in the sampled texts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            for lo, hi in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                blocks = [data[k : min(k + BLOCK, hi)].tobytes() for k in range(lo, hi, BLOCK)]
                yield pa.RecordBatch.from_arrays([pa.array(blocks, type=pa.binary())], ["block"])

    blocks = sample.select("text").mapInArrow(cut, "block binary").distinct()
    return [bytes(r.block) for r in blocks.orderBy(F.xxhash64("block")).limit(most).collect()]


def dictionary(blocks: list[bytes], size: int) -> bytes:
    """A trained dictionary; too few blocks to train on serve as they are."""
    try:
        return zstandard.train_dictionary(size, blocks).as_bytes()
    except zstandard.ZstdError:
        return (b"\n".join(blocks) or b"\n" * 8)[:size]


def fit(
    documents: DataFrame, labels: DataFrame, sample: int = 12_000, blocks: int = 1_500, size: int = 65_536
) -> QualityModel:
    """Learn from about ``sample`` labelled documents: ``labels`` has (doc_id, quality 0 or 1).

    Half of them give up to ``blocks`` blocks of each class for dictionaries of
    ``size`` bytes; the other half, which the dictionaries have not seen,
    sets the curve.
    """
    chosen = stored(labelled_sample(documents, labels, "quality", sample), "quality-sample")
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)) == 0
    good, bad = (dictionary(text_blocks(chosen.where(half & (F.col("label") == k)), blocks), size) for k in (1, 0))
    measure = sizes(good, bad)

    @F.arrow_udf("array<double>")
    def measured(text: pa.Array) -> pa.Array:
        return pa.array(list(measure(text)), type=pa.list_(pa.float64()))

    rows = chosen.where(~half).select(measured("text").alias("x"), "label").toPandas()
    x = np.array(rows["x"].tolist()).reshape(-1, 2)
    return QualityModel(good, bad, fit_logistic(curve_inputs(x), rows["label"].to_numpy(dtype=float)))


def quality(model: QualityModel) -> Column:
    """Function of a text column: the probability, from 0 to 1, that the text is good.  A null counts as empty."""
    measure = sizes(model.good, model.bad)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        x = curve_inputs(measure(text))
        return pa.array(logistic(x @ model.weights[:-1] + model.weights[-1]))

    return score


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out quarter; good from 0.7."""
    documents = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(~in_fold("doc_id", 4, 2))
    scored = documents.select("doc_id", quality(fit(documents, labels))("text").alias("score"))
    return scored.select(
        "doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
