"""Encodes texts as a SentencePiece model of the byte-pair kind does, and decodes them.

Such a model joins neighbouring pieces, the best pair first, until no pair is
in its vocabulary.  The same ids come from a table that is filled from left to
right.  Every prefix of a text has one last piece, and a piece that ends a
prefix is that one if joining would leave it and the last piece of what is
before it apart.  An automaton finds the pieces that end at each place, so the
time grows with the length of a text, however long it is.  The ids are then read
backwards from the end of the table.

No piece has a space after another character, so words are encoded one by one
and remembered.
"""

from __future__ import annotations

import codecs
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rinklake.llm.text import BLOCK_BYTES, PartEncoder, blocks, gather, text_bytes, tokenizer_file
from rinklake.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
#: How vocabularies write a space.
SPACE = "\u2581"
#: What is decoded for the id of unknown text.
UNKNOWN = " \u2047 "
#: So many pairs of pieces are remembered before they are tested again.
REMEMBERED_PAIRS = 1_000_000
#: Stands before the first piece of a text, and for a character that no piece has.
ALONE = -1


class Vocabulary:
    """The pieces of a model, with spaces written as spaces."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.piece = {i: model.id_to_piece(i).replace(SPACE, " ") for i in plain}
        self.score = {self.piece[i]: model.get_score(i) for i in plain}
        self.end = model.eos_id()
        self.unknown = model.unk_id()
        self.size = len(ids)


class PieceEncoder(PartEncoder):
    """Token ids of texts by the table of last pieces."""

    def __init__(self, path: str, size: int = 1_000_000):
        super().__init__(size)
        self.vocabulary = v = Vocabulary(path)
        self.pieces = dict(v.piece)
        # Characters that occur in pieces but are none themselves can be joined; alone they are spelled in bytes.
        parts = sorted({c for piece in v.score for c in piece} - set(v.score))
        self.pieces.update(enumerate(parts, v.size))
        self.automaton = ahocorasick.Automaton()
        for token, piece in self.pieces.items():
            self.automaton.add_word(piece, (len(piece), token))
        self.automaton.make_automaton()
        self.apart: dict[int, bool] = {}
        self.words = not any(" " in piece.lstrip(" ") for piece in v.score)

    def joined(self, text: str) -> list[str]:
        """Pieces that are left when the best neighbours are joined again and again, the first of equal ones."""
        score, parts = self.vocabulary.score, list(text)
        while len(parts) > 1:
            pairs = [score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(pairs)
            if best == -np.inf:
                break
            k = pairs.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def stay_apart(self, before: int, token: int) -> bool:
        """Whether the two pieces, one after the other, are what joining makes of their text."""
        if len(self.apart) >= REMEMBERED_PAIRS:
            self.apart.clear()
        want = [self.pieces[t] for t in (before, token) if t != ALONE]
        found = self.apart[before << 20 | token] = self.joined("".join(want)) == want
        return found

    def encode(self, text: str) -> list[int]:
        """Ids of one text, in which spaces are as the model sees them."""
        last, size = [ALONE] * (len(text) + 1), [1] * (len(text) + 1)
        known, done = self.apart.get, 0
        for at, (length, token) in self.automaton.iter(text):
            if at >= done:
                before = last[at + 1 - length]
                apart = known(before << 20 | token)
                if apart or apart is None and self.stay_apart(before, token):
                    done = at + 1
                    last[done], size[done] = token, length
        vocabulary, ids, end = self.vocabulary, [], len(text)
        while end:
            token, start = last[end], end - size[end]
            if 0 <= token < vocabulary.size:
                ids.append(token)
            else:
                ids += [vocabulary.bytes.get(b, vocabulary.unknown) for b in reversed(text[start:end].encode())]
            end = start
        return ids[::-1]

    def cuts(self, data: np.ndarray, texts: np.ndarray) -> np.ndarray:
        cut = np.zeros(len(data), dtype=bool)
        if self.words:
            cut[1:] = (data[1:] == 32) & (data[:-1] != 32)
        cut[texts] = True
        return np.flatnonzero(cut)

    def encode_parts(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        text = data.tobytes()
        found = [self.encode(text[a:b].decode()) for a, b in zip(starts.tolist(), ends.tolist())]
        counts = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        ids = np.fromiter((i for part in found for i in part), dtype=np.uint32, count=counts.sum())
        return ids, np.column_stack([np.cumsum(counts) - counts, counts])


@lru_cache(maxsize=1)
def encoder(path: str) -> PieceEncoder:
    """One encoder for all tasks of a worker process, so that it meets a word for the first time once."""
    return PieceEncoder(path)


def with_spaces(text: pa.Array) -> pa.Array:
    """Texts as the model sees them: a space before each that is not empty, and its sign for a space read as one."""
    text = pc.replace_substring(text.cast(pa.large_string()).fill_null(""), SPACE, " ")
    spaced = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), text, pa.scalar("", pa.large_string()))
    return pc.if_else(pc.equal(pc.binary_length(text), 0), text, spaced)


def encode(path: str) -> Column:
    """Function of a text column: the ids of each whole text, closed by the end id.

    A null text is an empty one and has the end id alone.
    """

    @F.arrow_udf("array<int>")
    def ids_of(text: pa.Array) -> pa.Array:
        encode_texts = encoder(path)
        data, offsets = text_bytes(with_spaces(text))
        parts, sizes = [np.zeros(0, dtype=np.uint32)], [np.zeros(1, dtype=np.int64)]
        for lo, hi in blocks(offsets, BLOCK_BYTES):
            ids, first = encode_texts(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
            parts.append(np.insert(ids, first[1:], encode_texts.vocabulary.end))
            sizes.append(np.diff(first) + 1)
        ends = np.cumsum(np.concatenate(sizes)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts).view(np.int32)))

    return ids_of


def replace_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    """Each byte that is part of no character becomes one replacement character."""
    return "\ufffd", error.start + 1


class PieceDecoder:
    """Texts of token ids."""

    def __init__(self, path: str):
        v = Vocabulary(path)
        spelled = [b""] * v.size
        for i, piece in v.piece.items():
            spelled[i] = piece.encode()
        for value, i in v.bytes.items():
            spelled[i] = bytes([value])
        spelled[v.unknown] = UNKNOWN.encode()
        self.data = np.frombuffer(b"".join(spelled), dtype=np.uint8)
        self.ends = np.cumsum([len(s) for s in spelled])
        self.starts = self.ends - [len(s) for s in spelled]
        self.spaced = np.array([v.piece.get(i, "").startswith(" ") for i in range(v.size)])
        self.silent = np.array([not s for s in spelled])
        codecs.register_error("replace-byte", replace_byte)

    def __call__(self, ids: np.ndarray) -> str:
        """The text without the space that encoding puts before it."""
        text = gather(self.data, self.starts[ids], self.ends[ids])[0].tobytes()
        said = np.flatnonzero(~self.silent[ids])
        return text[len(said) and int(self.spaced[ids[said[0]]]) :].decode(errors="replace-byte")


@lru_cache(maxsize=1)
def decoder(path: str) -> PieceDecoder:
    return PieceDecoder(path)


def decode(path: str) -> Column:
    """Function of a column of id arrays: their texts; null for a null array."""

    @F.arrow_udf("string")
    def text_of(ids: pa.Array) -> pa.Array:
        text = decoder(path)
        return pa.array([None if row is None else text(row) for row in rows_of(ids)], pa.string())

    return text_of


def rows_of(lists: pa.Array) -> list[np.ndarray | None]:
    """The arrays of a list column."""
    values, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
    valid = lists.is_valid().to_numpy(zero_copy_only=False)
    return [values[a:b] if v else None for a, b, v in zip(ends[:-1], ends[1:], valid)]


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """How many ids each document has, with digests of the ids and of the text decoded from them."""
    path = tokenizer_file(MODEL)
    ids = read_table(spark, root, "documents").select("doc_id", encode(path)("text").alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode(path)("ids"), 256).alias("decoded_sha256"),
    )
