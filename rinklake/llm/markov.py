"""A hidden Markov language model.

Latent states, learned by Baum-Welch over the whole corpus, follow one another
and emit the words of a text.  The frequent words have a chance of their own in
every state.  All other words share one symbol there, and are told apart by how
often each occurs in the corpus.  A text's likelihood is the exact sum over all
state sequences, by the forward recursion with scaling.

Word counts grow with the corpus, so they never leave the tables: frequent
words, of which there is a fixed number, go to every task, and the rest is
joined to the texts that have them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinklake.llm.samples import bounded_sample, in_fold, stored, summed
from rinklake.llm.text import Words, sums_by_text, word_blocks
from rinklake.sources.tables import read_table

STATES = 8
#: So many words have a chance of their own in each state.
FREQUENT = 20_000

#: The counts of so many words go to every task.
COUNTED = 300_000

#: Occurrences of each word, spread over all states, that are assumed beforehand.
PRIOR = 20.0

#: For learning, texts are cut into sequences of so many symbols, taken so many at a time.
SEGMENT = 256
LANES = 2048


@dataclass
class Chain:
    """First-state, transition and emission probabilities; the last two symbols are any other word and the text's end."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def word_counts(texts: DataFrame) -> DataFrame:
    """Occurrences of every word in all texts, as (word, n); a word is known by its hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [w.hashes for w in word_blocks(batch.column(0), lower=True)]
            words, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``most`` of the most frequent words, as hashes in order, and their counts.

    Words with about the same count are taken together or not at all, so a few
    sums tell where to stop and no task sorts the words.
    """
    level = F.floor(16 * F.log2("n"))
    levels = counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect()
    total = np.cumsum([r.words for r in levels])
    kept = int(np.searchsorted(total, most, side="right"))
    if not kept:
        return np.zeros(0, dtype=np.uint64), np.zeros(0)
    top = counts.where(level >= levels[kept - 1].level).toArrow()
    hashes, number = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy().astype(np.float64)
    order = np.argsort(hashes)
    return hashes[order], number[order]


def symbols(w: Words, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's symbols with its end, all in a row, and where each text's begin."""
    at = np.minimum(np.searchsorted(frequent, w.hashes), max(0, len(frequent) - 1))
    known = frequent[at] == w.hashes if len(frequent) else np.zeros(len(at), dtype=bool)
    row = np.insert(np.where(known, at, len(frequent)), w.first[1:], len(frequent) + 1)
    return row, w.first + np.arange(len(w.first))


def likelihood(chain: Chain, row: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Natural logarithm of each text's probability; all texts advance together, one symbol a step."""
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begin, active = first[:-1][order], np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    out, state = np.zeros(len(lengths)), np.repeat(chain.start[None], len(lengths), axis=0)
    for t, n in enumerate(active.tolist()):
        state = (state[:n] @ chain.move if t else state) * chain.emit[row[begin[:n] + t]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        out[:n] += np.log(scale)
    back = np.empty_like(out)
    back[order] = out
    return back


def expected(chain: Chain, row: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Expected counts of first states, moves and emissions over all state sequences, in one array."""
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    at = np.append(0, np.cumsum(active))
    step = np.repeat(np.arange(len(active)), active)
    symbol = row[first[:-1][order][np.arange(at[-1]) - at[step]] + step]
    chance, before = chain.emit[symbol], np.empty((len(symbol), len(chain.start)))
    state = np.repeat(chain.start[None], len(lengths), axis=0)
    for t, n in enumerate(active.tolist()):
        now = slice(at[t], at[t + 1])
        state = (state[:n] @ chain.move if t else state) * chance[now]
        chance[now] /= state.sum(axis=1, keepdims=True)
        state /= state.sum(axis=1, keepdims=True)
        before[now] = state
    moves, after = np.zeros_like(chain.move), np.ones((0, len(chain.start)))
    for t in range(len(active) - 1, -1, -1):
        now, next_ = slice(at[t], at[t + 1]), slice(at[t + 1], at[min(t + 2, len(active))])
        ahead = np.ones((active[t], len(chain.start)))
        if t + 1 < len(active):
            right = chance[next_] * after
            moves += before[now][: len(right)].T @ right
            ahead[: len(right)] = right @ chain.move.T
        after = ahead
        before[now] *= after
    emitted = np.stack([np.bincount(symbol, before[:, k], len(chain.emit)) for k in range(len(chain.start))], axis=1)
    return np.concatenate([before[: active[0]].sum(axis=0), (moves * chain.move).ravel(), emitted.ravel()])


def segments(row: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All texts cut into short sequences, a few thousand at a time."""
    runs = -(-np.diff(first) // SEGMENT)
    text = np.repeat(np.arange(len(runs)), runs)
    starts = np.append(first[:-1][text] + (np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs)) * SEGMENT, len(row))
    for k in range(0, len(text), LANES):
        own = starts[k : k + LANES + 1]
        yield row[own[0] : own[-1]], own - own[0]


def chain_of(counts: np.ndarray, states: int) -> Chain:
    """The most likely chain for expected counts.

    A word seen a few times says little about which states emit it.  So each word
    is given ``PRIOR`` more occurrences, spread as all words are over the states,
    and then scaled back to its own number.
    """
    start, move, emit = np.split(counts, [states, states + states**2])
    start, move, emit = start + 1e-2, move.reshape(states, states) + 1e-2, emit.reshape(-1, states) + 1e-3
    number = emit.sum(axis=1, keepdims=True)
    emit = number * (emit + PRIOR * emit.sum(axis=0) / emit.sum()) / (number + PRIOR)
    return Chain(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def batch_symbols(text: pa.Array, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    rows, lengths = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for w in word_blocks(text, lower=True):
        row, first = symbols(w, frequent)
        rows.append(row)
        lengths.append(np.diff(first))
    return np.concatenate(rows), np.append(0, np.cumsum(np.concatenate(lengths)))


def fit(texts: DataFrame, frequent: np.ndarray, states: int = STATES, sample: int = 2_000, rounds: int = 2) -> Chain:
    """Learn a chain by Baum-Welch; each of ``rounds`` covers all texts, every task adding up its own expected counts.

    About ``sample`` texts give the starting point, found in the session's
    process in a few quick rounds.
    """
    random = np.random.default_rng(1)
    few = bounded_sample(texts, "doc_id", sample).select("text").toArrow()
    row, first = batch_symbols(few["text"].combine_chunks(), frequent)
    each = np.bincount(row, minlength=len(frequent) + 2)[:, None] + 0.1
    move = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    chain = chain_of(np.concatenate([np.ones(states), move.ravel() * 1e3, (each * random.uniform(0.5, 1.5, (len(each), states))).ravel()]), states)
    for _ in range(20 if len(row) else 0):
        chain = chain_of(sum(expected(chain, *part) for part in segments(row, first)), states)

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(states + states**2 + chain.emit.size)
        for batch in batches:
            for part in segments(*batch_symbols(batch.column(0), frequent)):
                total += expected(chain, *part)
        return total

    for _ in range(rounds):
        counts = summed(texts.select("text"), count)
        chain = chain_of(counts, states) if len(counts) else chain
    return chain


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Likelihood of every document under a chain learned from ``training``; both have (doc_id, text).

    Columns: doc_id; ``n_tokens``, words and one end; ``n_known``, those that
    the training texts have; ``train_tokens``, how many these have in all;
    ``base_score``, the logarithm to base 10 of the probability by smoothed
    word counts alone; ``score``, that under the chain.  A-Z count as lower
    case.  A null text is an empty one, and has the end alone.
    """
    counts = stored(word_counts(training), "word-counts")
    words, kinds = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
    ends = training.count()
    hashes, number = frequent_words(counts, COUNTED)
    rank = np.empty(len(hashes), dtype=np.int64)
    rank[np.lexsort((hashes, -number))] = np.arange(len(hashes))
    frequent = hashes[rank < FREQUENT]
    chain = fit(training, frequent)
    # Of the words without a chance of their own: tokens and kinds in training, and one kind for all that it lacks.
    others = float(np.log10(max(words - number[rank < FREQUENT].sum(), 0) + 0.1 * (max(kinds - len(frequent), 0) + 1)))
    whole = float(np.log10(words + ends + 0.1 * (kinds + (ends > 0) + 1)))

    @F.arrow_udf("struct<n_tokens: long, n_known: long, base: double, score: double, rare: array<long>>")
    def score(text: pa.Array) -> pa.Array:
        row, first = batch_symbols(text, frequent)
        chance = likelihood(chain, row, first) / np.log(10)
        known, base, lists = [], [], [np.zeros(0, np.uint64)]
        sizes, done = [], 0
        for w in word_blocks(text, lower=True):
            at = np.minimum(np.searchsorted(hashes, w.hashes), max(0, len(hashes) - 1))
            hit = hashes[at] == w.hashes if len(hashes) else np.zeros(len(at), dtype=bool)
            value = np.where(hit, np.log10(number[at] + 0.1), 0.0) if len(hashes) else np.zeros(len(at))
            other = row[first[w.lo] : first[w.hi]] == len(frequent)
            other = np.delete(other, w.first[1:] + np.arange(len(w.counts)))
            sums = sums_by_text(np.column_stack([hit, value, np.where(other, value - others, 0.0)]), w.first)
            known.append(sums[:, 0])
            base.append(sums[:, 1])
            chance[w.lo : w.hi] += sums[:, 2]
            lists.append(w.hashes[~hit])
            sizes.append(np.diff(np.append(0, np.cumsum(~hit))[w.first]))
        tokens = np.diff(first)
        known, base = (np.concatenate([np.zeros(0), *x]) for x in (known, base))
        edges = np.append(0, np.cumsum(np.concatenate([np.zeros(0, np.int64), *sizes]))).astype(np.int32)
        return pa.StructArray.from_arrays(
            [
                pa.array(tokens),
                pa.array(known.astype(np.int64) + (ends > 0)),
                pa.array(base + np.log10(ends + 0.1) - tokens * whole),
                pa.array(chance),
                pa.ListArray.from_arrays(pa.array(edges), pa.array(np.concatenate(lists).view(np.int64))),
            ],
            ["n_tokens", "n_known", "base", "score", "rare"],
        )

    scored = documents.select("doc_id", score("text").alias("s")).select(F.monotonically_increasing_id().alias("row"), "doc_id", "s.*")
    scored = stored(scored, "scored")
    rare = scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    rare = rare.join(counts, "word", "left").withColumn("value", F.log10(F.coalesce("n", F.lit(0)) + 0.1))
    rare = rare.groupBy("row").agg(
        F.sum(F.col("times") * F.col("value")).alias("value"),
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("known"),
    )
    more = lambda c: F.coalesce(c, F.lit(0))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + more("known")).alias("n_known"),
        F.lit(words + ends).cast("long").alias("train_tokens"),
        (F.col("base") + more("value")).alias("base_score"),
        (F.col("score") + more("value")).alias("score"),
    )


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Likelihood of every document, learned from those outside the held-out tenth."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score_texts(documents, documents.where(~in_fold("doc_id", 10, 0)))
    return scored.select("doc_id", in_fold("doc_id", 10, 0).alias("held_out"), *scored.columns[1:])
