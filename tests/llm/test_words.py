"""Pieces, phrases and spellings against plain Python versions, on small made-up rows that include odd ones."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from rinklake.llm import phrases, spelling, subwords
from rinklake.llm.text import text_bytes, tokenizer_file

DOCUMENTS = "doc_id long, text string, lang string, word string, phrase string, ids string, n string"


def documents_of(spark, texts, langs=("en", "fr", None)):
    """Texts with a language each, and other columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, langs[i % len(langs)], *"wpin") for i, t in enumerate(texts)], DOCUMENTS)


def odd_texts(count: int) -> list[str | None]:
    draw = random.Random(1)
    signs = ["a", "b", " ", "  ", "\n", "\t", "é", "▁", "☃", "\x00", "漢", "the", "ing", " the", ".", "12", "😀", "　", "</s>", "<0x0A>", "aaaa", "    "]
    texts = ["".join(draw.choice(signs) for _ in range(draw.randint(0, 30))) for _ in range(count)]
    return [None, "", " ", "a" * 3000, " " * 3000, "ab " * 9000, *texts, *texts[:20]]


def test_pieces_equal_those_of_the_library(spark):
    path, texts = tokenizer_file(subwords.MODEL), odd_texts(1500)
    plain = SentencePieceProcessor(model_file=path)
    ids = documents_of(spark, texts).select("doc_id", subwords.encode(path)("text").alias("found"))
    got = {r.doc_id: r for r in ids.select("*", subwords.decode(path)("found").alias("decoded")).collect()}
    for i, text in enumerate(texts):
        want = [*plain.encode(text or ""), plain.eos_id()]
        assert (got[i].found, got[i].decoded) == (want, plain.decode(want)), repr(text)


def test_any_ids_are_decoded_as_the_library_does():
    path, draw = tokenizer_file(subwords.MODEL), random.Random(2)
    plain, decode = SentencePieceProcessor(model_file=path), subwords.PieceDecoder(path)
    some = [0, 1, 2, 5, 130, 200, 233, 259, 300, 28705]
    for _ in range(3000):
        ids = [draw.choice([*some, draw.randrange(plain.vocab_size())]) for _ in range(draw.randint(0, 6))]
        assert decode(np.array(ids, dtype=int)) == plain.decode(ids), ids


def test_an_encoder_that_forgets_gives_the_same_ids():
    path, texts = tokenizer_file(subwords.MODEL), odd_texts(300)
    data, offsets = text_bytes(subwords.with_spaces(pa.array(texts)))
    few, many = subwords.PieceEncoder(path, size=10), subwords.PieceEncoder(path)
    for a, b in zip(offsets[:-1], offsets[1:]):
        span = data[a:b], np.array([0, b - a])
        assert few(*span)[0].tolist() == many(*span)[0].tolist()


def plain_collocations(rows, threshold, percent, most):
    counts, total = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i : i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = []
    often = {p: a for p, a in counts.items() if a >= threshold}
    for (lang, phrase), a in often.items():
        longer = [often.get((lang, p), 0) for other, p in often if other == lang and len(p) == len(phrase) + 1 and phrase in (p[1:], p[:-1])]
        if len(phrase) > 1 and 100 * max(longer, default=0) < percent * a:
            cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
            score, _, (left, right) = min((1000 * a * total[lang] // (x * y), k, (x, y)) for k, (x, y) in enumerate(cuts))
            found.append((lang, -score, -a, " ".join(phrase).encode(), left, right, total[lang]))
    ranked = []
    for lang in sorted(total):
        own = sorted(f for f in found if f[0] == lang)[:most]
        ranked += [(lang, k, p.decode(), -a, x, y, n, -s) for k, (_, s, a, p, x, y, n) in enumerate(own, 1)]
    return ranked


@pytest.mark.parametrize("threshold, percent, most", [(4, 100, 2000), (3, 60, 25)])
def test_collocations(spark, threshold, percent, most):
    draw = random.Random(3)
    known = ["the", "of", "New", "new", "york", "été", "a\xa0b", "in", "x" * 300, "und"]
    texts = [None, "", " ,. ", "new york, new\nyork new\tyork"] + [
        "".join(draw.choice(known) + draw.choice([" ", " ", "  ", "\t", ", ", ".", "\n", "\r "]) for _ in range(draw.randint(1, 80))) for _ in range(150)
    ]
    texts += [texts[5]] * 10
    documents = documents_of(spark, texts, ("en", "fr", None, "und"))
    got = phrases.collocations(documents, threshold, percent, most).orderBy("lang", "rank").collect()
    assert [tuple(r) for r in got] == plain_collocations(documents.select("text", "lang").collect(), threshold, percent, most)


def test_summaries_keep_all_that_is_frequent():
    draw = np.random.default_rng(4)
    grams = np.concatenate([np.repeat(np.arange(20), 60), draw.integers(100, 5000, 30_000)]).astype(np.uint64)
    draw.shuffle(grams)
    summary = phrases.Summary(len(grams) // 50 + 1)
    for part in np.array_split(grams, 90):
        summary.add(*np.unique(part, return_counts=True))
        assert len(summary.grams) <= summary.capacity
    assert set(range(20)) <= set(summary.at_least(50).tolist())
    assert summary.error < 50


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


@pytest.mark.parametrize("part_words", [spelling.PART_WORDS, 7])
def test_spellings(spark, monkeypatch, part_words):
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)
    draw = random.Random(5)
    words = ["".join(draw.choice("abÀé") for _ in range(draw.randint(3, 8))) for _ in range(250)] + ["x" * 5000, "x" * 5001, "×÷×÷×"]
    texts = [None, "", "1 2", "漢" * 9] + [draw.choice(" -1漢\n").join(draw.choices(words, k=90)) for _ in range(60)]
    texts += [texts[6]] * 5
    counts = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = crc32(f"{i}:{run}".encode())
            counts[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 7 == 0 else run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    forms, want = {}, {}
    for w, n in counts.items():
        others = sorted((-counts[x], x) for x in counts if near(w, x))
        forms[w] = others[0][1] if others and -others[0][0] >= 2 * n else None
        want[w] = [n, len(others), -others[0][0] if forms[w] else None]
    for w in counts:
        root = w
        while forms[root]:
            root = forms[root]
        want[w] = (forms[w], root, *want[w])
    found = spelling.spelling_variants(spelling.word_counts(documents_of(spark, texts), slips=7)).collect()
    assert len(found) == len(want)
    assert {r.word: tuple(r)[1:] for r in found} == want


def test_words_of_empty_tables(spark):
    empty = documents_of(spark, ["a"]).where("false")
    path = tokenizer_file(subwords.MODEL)
    assert empty.select(subwords.encode(path)("text")).count() == 0
    assert phrases.collocations(empty).count() == 0
    assert spelling.spelling_variants(spelling.word_counts(empty)).count() == 0


def test_digests_of_pieces(spark, data_root):
    got = subwords.document_pieces(spark, f"{data_root}/sf0.001").collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    plain = SentencePieceProcessor(model_file=tokenizer_file(subwords.MODEL))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in got:
        ids = [*plain.encode(texts[r.doc_id] or ""), plain.eos_id()]
        assert tuple(r)[1:] == (len(ids), digest(" ".join(map(str, ids))), digest(plain.decode(ids)))
    assert len(got) == len(texts)
