"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word can be cut into pieces in many ways; its probability in a language is
the sum over all of them, found by the forward algorithm.  The probabilities
are learned by expectation maximisation over the same lattice.  A text's
probability is the product over its words.

Words are runs of letters with A-Z in lower case, and carry a leading space as
the vocabulary's own word pieces do.  A run of more than 32 bytes is cut.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinklake.llm.samples import in_fold
from rinklake.llm.text import BYTE_VALUES, NON_LETTER, Memo, Runs, sums_by_text, word_blocks
from rinklake.sources.tables import read_table

LONGEST_WORD = 32
UNKNOWN = "und"
VOCABULARY = "byte_bpe_multi_50k.tiktoken"


class Pieces:
    """The vocabulary's pieces that fit into a word and the space before it, found by hash."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            words = [base64.b64decode(line.split()[0]) for line in lines if line.strip()]
        words = [w for w in words if len(w) <= LONGEST_WORD + 1]
        self.longest = max(map(len, words))
        ends = np.cumsum([len(w) for w in words])
        runs = Runs(BYTE_VALUES[np.frombuffer(b"".join(words), dtype=np.uint8)])
        self.hashes = np.unique(runs.hashes(np.append(0, ends[:-1]), ends))
        self.maybe = np.zeros(1 << 22, dtype=bool)
        self.maybe[self.hashes & np.uint64((1 << 22) - 1)] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Number of the piece with each hash, or ``len(self)`` where there is none."""
        out = np.full(len(hashes), len(self), dtype=np.int32)
        near = np.flatnonzero(self.maybe[hashes & np.uint64((1 << 22) - 1)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[near]), len(self) - 1)
        hit = self.hashes[at] == hashes[near]
        out[near[hit]] = at[hit]
        return out


def lattices(
    pieces: Pieces, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, most: int = 20_000
) -> Iterator[tuple[np.ndarray, list[list[np.ndarray]]]]:
    """Groups of words of one length, with the pieces that fit at each place.

    Yields the words' positions and ``ids``, where ``ids[i][m - 1]`` numbers,
    for every word, the piece that covers the ``m`` bytes before place ``i``.
    """
    lengths = ends - starts
    for length in np.unique(lengths):
        same = np.flatnonzero(lengths == length)
        for k in range(0, len(same), most):
            words = same[k : k + most]
            letters = np.full((len(words), length + 1), ord(" "), dtype=np.uint8)
            letters[:, 1:] = data[starts[words][:, None] + np.arange(length)]
            runs = Runs(BYTE_VALUES[letters].ravel())
            rows = np.arange(len(words)) * (length + 1)
            yield words, [
                [pieces.find(runs.hashes(rows + i - m, rows + i)) for m in range(1, min(i, pieces.longest) + 1)]
                for i in range(length + 2)
            ]


def forward(ids: list[list[np.ndarray]], chances: np.ndarray) -> list[np.ndarray]:
    """For each place, every word's probability up to there in each language, over all segmentations."""
    sums = [np.ones((len(ids[1][0]), chances.shape[1]))]
    for i in range(1, len(ids)):
        sums.append(sum(sums[i - m] * chances[piece] for m, piece in enumerate(ids[i], 1)))
    return sums


@dataclass
class LanguageModel:
    """``chances``: a row for each piece and one of zeros for no piece, a column for each language."""

    languages: list[str]
    shares: np.ndarray
    pieces: Pieces
    chances: np.ndarray


def learn_pieces(pieces: Pieces, data, starts, ends, counts: np.ndarray, rounds: int = 4) -> np.ndarray:
    """Piece probabilities in each language from words and their counts (a column for each language)."""
    chances = np.zeros((len(pieces) + 1, counts.shape[1]))
    chances[:-1] = 1 / len(pieces)
    groups = list(lattices(pieces, data, starts, ends))
    for _ in range(rounds):
        seen = np.full(chances.shape, 0.05)
        for words, ids in groups:
            before = forward(ids, chances)
            after = [None] * len(ids)
            after[-1] = counts[words] / before[-1]
            for i in range(len(ids) - 1, 0, -1):
                for m, piece in enumerate(ids[i], 1):
                    right = after[i] * chances[piece]
                    after[i - m] = right if after[i - m] is None else after[i - m] + right
                    used = right * before[i - m]
                    for j in range(chances.shape[1]):
                        seen[:, j] += np.bincount(piece, used[:, j], len(seen))
        seen[-1] = 0
        chances = seen / seen.sum(axis=0)
    return chances


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs in each language's texts, as (lang, word, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            codes = langs.indices.to_numpy(zero_copy_only=False).astype(np.uint64)
            for w in word_blocks(batch.column(1), NON_LETTER, lower=True, longest=LONGEST_WORD):
                lang = np.repeat(codes[w.lo : w.hi], w.counts)
                keys, at, n = np.unique(w.hashes + lang, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        langs.dictionary.take(pa.array(lang[at].astype(np.int64))),
                        pa.array([w.word(i) for i in at], type=pa.binary()),
                        pa.array(n),
                    ],
                    ["lang", "word", "n"],
                )

    counted = texts.select("lang", "text").mapInArrow(count, "lang string, word binary, n long")
    return counted.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def sample_by_language(known: DataFrame, sizes: dict[str, int], most: int) -> DataFrame:
    """About ``most`` texts of each language, or all if they are fewer, chosen by a hash of their id."""
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, int(min(1.0, most / n) * (1 << 20)))))
    return known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")])


def fit(texts: DataFrame, vocabulary: str, sample: int = 4_000, words: int = 40_000) -> LanguageModel:
    """Learn from about ``sample`` texts of each language, (doc_id, text, lang).

    Each language's ``words`` most frequent words in that sample come to the
    session's own process, where the pieces are learned.  So a rare language is
    learned as well as a common one, whatever the size of the corpus.
    """
    known = texts.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    counted = word_counts(sample_by_language(known, sizes, sample) if sizes else known)
    top = counted.withColumn("rank", rank).where(F.col("rank") <= words).drop("rank").toPandas()
    pieces = Pieces(vocabulary)
    languages = sorted(top["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros(0), pieces, np.zeros((len(pieces) + 1, 0)))
    distinct, row = np.unique(top["word"].to_numpy(dtype=object), return_inverse=True)
    counts = np.zeros((len(distinct), len(languages)))
    counts[row, np.searchsorted(languages, top["lang"])] = top["n"]
    ends = np.cumsum([len(w) for w in distinct])
    data = np.frombuffer(b"".join(distinct), dtype=np.uint8)
    chances = learn_pieces(pieces, data, np.append(0, ends[:-1]), ends, counts)
    shares = np.array([sizes[lang] for lang in languages], dtype=float)
    return LanguageModel(languages, shares / shares.sum(), pieces, chances)


def language(model: LanguageModel) -> Column:
    """Function of a text column that gives (lang_pred string, score double).

    ``score`` is the predicted language's share of the probability.  A text
    that is null or has no letter is ``und`` with score 0, as is every text
    when nothing was learned.
    """

    def logs(new: np.ndarray, w, at) -> np.ndarray:
        out = np.zeros((len(new), len(model.languages)))
        for words, ids in lattices(model.pieces, w.data, w.starts[at[new]], w.ends[at[new]]):
            out[words] = np.log(forward(ids, model.chances)[-1])
        return out

    known = Memo(logs)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def identify(text: pa.Array) -> pa.Array:
        best, score = np.full(len(text), len(model.languages)), np.zeros(len(text))
        for w in word_blocks(text, NON_LETTER, lower=True, longest=LONGEST_WORD) if model.languages else ():
            hashes, at, place = np.unique(w.hashes, return_index=True, return_inverse=True)
            total = sums_by_text(known(hashes, w, at)[place], w.first) + np.log(model.shares)
            share = np.exp(total - total.max(axis=1, keepdims=True))
            share /= share.sum(axis=1, keepdims=True)
            some = w.counts > 0
            best[w.lo : w.hi][some] = share.argmax(axis=1)[some]
            score[w.lo : w.hi][some] = share.max(axis=1)[some]
        names = pa.array([*model.languages, UNKNOWN]).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(score)], ["lang_pred", "score"])

    return identify


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of each document's whole text, as (doc_id, lang_pred, score)."""
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    text = F.when(has_letter, F.col("text"))
    return documents.select("doc_id", language(model)(text).alias("found")).select("doc_id", "found.*")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from those outside the held-out quarter."""
    documents = read_table(spark, root, "documents")
    held_out = in_fold("doc_id", 4, 2)
    model = fit(documents.where(~held_out), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return identify_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
