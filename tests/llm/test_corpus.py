"""Corpus operators against plain Python versions, on small made-up rows that include odd ones."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rinklake.llm import benchmarks, components, language, markov, ngrams, packing, passages, personal, quality, toxicity, vectors
from rinklake.llm.text import BYTE_VALUES, Runs

TEXTS = "doc_id long, text string, score string, lang string"


def sentences(seed: int, count: int, words: int = 120) -> list[str]:
    draw = random.Random(seed)
    known = ["".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 7))) for _ in range(2000)]
    return [" ".join(draw.choice(known) for _ in range(words)) for _ in range(count)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Near copies, exact copies, shared passages, and null, empty, short and long texts."""
    base = sentences(1, 12)
    texts = [None, "", " \n", "one", "One", "two words", "x" * 5000, " ".join(sentences(2, 1, 9000))]
    for text in base:
        words = text.split()
        texts += [text, text.upper(), " ".join(words[:60] + ["new"] + words[61:]), " ".join(words[20:80]), "head " + text]
    texts += [base[0]] * 20
    return [(i, t, "a column of the caller's", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, TEXTS)


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(5, 5), (9, 8)]
    got = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 100 for i in range(100, 141)} | {i: 7 for i in range(200, 260)} | {7: 7, 8: 8, 9: 8}
    assert got == want
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_similar_groups(documents, rows, size, percent):
    sets = {}
    for i, text, *_ in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in sets}
    for _ in range(len(sets)):
        before = dict(group)
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
        if group == before:
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngrams.similar_groups(documents, size, percent).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("many", [passages.MANY, 3])
def test_repeated_passages(documents, rows, many):
    words = {i: (t or "").split() for i, t, *_ in rows}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k : k + 50]), i)
    want = {}
    for i, w in words.items():
        gone = {j for k in range(len(w) - 49) if first[tuple(w[k : k + 50])] < i for j in range(k, k + 50)}
        want[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in passages.remove_repeats(documents, many=many).collect()} == want


def test_no_bucket_holds_the_texts_of_a_line_that_many_documents_have(spark):
    line = " ".join(sentences(17, 1, 30))
    texts = [(i, f"{text} {line} {text}") for i, text in enumerate(sentences(18, 300, 60))]
    found = passages.windows_by_bucket(spark.createDataFrame(texts, "doc_id long, text string"), 50, 20)
    held = found.where("packed is not null").groupBy("bucket").count().collect()
    assert max((r["count"] for r in held), default=0) <= 20
    assert found.where("window is not null").count() > 300


def test_packing_round_trip(documents, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    pieces = packing.place(packing.tokenize(documents, path), 2).collect()
    plain, found, places = Tokenizer.from_file(path), {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        assert p.start == len(found.setdefault(p.doc_id, []))
        found[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        places.setdefault(p.sequence_id, []).append((p.offset, p.length))
        assert p.piece == 0 or p.length == packing.LENGTH
    assert found == {i: [*plain.encode(t or "", add_special_tokens=False).ids, packing.END] for i, t, *_ in rows}
    for parts in places.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= packing.LENGTH


def test_encoder_agrees_with_the_tokenizer_on_odd_white_space():
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    draw, plain, encode = random.Random(4), Tokenizer.from_file(path), packing.Encoder(path)
    signs = ["a", "b", " ", "\n", "\t", "\xa0", " ", "　", "\x85", "é", "1", "'s", "!", "\r", "\x1c"]
    texts = ["".join(draw.choice(signs) for _ in range(draw.randint(0, 12))) for _ in range(2000)]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.append(0, np.cumsum([len(t.encode()) for t in texts]))
    ids, first = encode(data, offsets)
    for i, text in enumerate(texts):
        assert ids[first[i] : first[i + 1]].tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_packing_leaves_little_room():
    draw = random.Random(5)
    sizes = [draw.randint(1, 1023) for _ in range(5000)]
    packed = packing.pack_sizes(sizes, 1024)
    assert sorted(i for s in packed for i in s) == list(range(5000))
    assert max(sum(sizes[i] for i in s) for s in packed) <= 1024
    assert len(packed) <= 1.02 * sum(sizes) / 1024


def test_the_packing_search_saves_sequences_that_best_fit_needs():
    saved, draw = 0, random.Random(6)
    for sizes in [[25, 37, 50, 19, 43, 21], *([draw.randint(5, 45) for _ in range(draw.randint(6, 40))] for _ in range(400))]:
        plain = packing.best_fit(sizes, 100)
        found = packing.search([list(s) for s in plain], sizes, 100)
        assert sorted(i for s in found for i in s) == list(range(len(sizes)))
        assert max(sum(sizes[i] for i in s) for s in found) <= 100 and len(found) <= len(plain)
        saved += len(plain) - len(found)
    assert saved >= 5


def test_the_packing_search_covers_all_sequences_with_room():
    draw = random.Random(7)
    sizes = [draw.randint(200, 400) for _ in range(4000)]
    packed = packing.pack_sizes(sizes, 1024)
    assert sorted(i for s in packed for i in s) == list(range(4000))
    assert max(sum(sizes[i] for i in s) for s in packed) <= 1024
    assert len(packed) <= 1.02 * sum(sizes) / 1024


def test_sequences_with_room_wait_for_later_pieces(spark):
    # More tokens than wait at once; every later piece fits beside an earlier one.
    length = F.when(F.col("id") < 28_000, 600).otherwise(424).cast("long")
    placed = packing.place(spark.range(0, 56_000, 1, 1).select("id", length.alias("length")), 1)
    assert placed.select("sequence_id").distinct().count() == 28_000


def test_near_copies_among_vectors(spark):
    random_state = np.random.default_rng(6)
    base = random_state.standard_normal((60, 16))
    near = np.repeat(base[:20], 4, axis=0) + 0.04 * random_state.standard_normal((80, 16))
    vectors_ = [x.tolist() for x in [*base, *near, *(base[:5] * 3)]]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors_)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, vectors_[0], None), (2001, vectors_[0], 0), (2002, [1.0, 2.0], 0)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_copies(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    usable = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if i < 1000 or i == 2001}
    links = {i: [j for j in usable if j != i and usable[i][1] == usable[j][1] and usable[i][0] @ usable[j][0] >= 0.98] for i in usable}
    for i, *_ in rows:
        reached, todo = {i}, [i]
        while todo:
            more = set(links.get(todo.pop(), [])) - reached
            reached |= more
            todo += more
        assert got[i] == (len(links.get(i, [])), min(reached), min(reached) == i), i


def test_personal_data(spark):
    # Addresses and numbers here are made up for the test.
    texts = [None, "", "a@b.c%d@e.f x@y@z.w +1 2 3 4 5 6 7 8", "1.2.3.4.5.6.7.8 0001.2.3.4 256.1.1.1", "9" * 20_000 + " é me@x.org",
             "4111-1111 1111 1111 and 4111111111111112", "call +49 (30) 123-456.78)"]
    model = personal.SpanModel([], float("inf"))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in personal.find(documents, model).select("doc_id", personal.listed("fixed").alias("spans")).collect()}
    want = ["", "", "email:0:5,email:5:11,email:14:19,phone:20:36", "ip:0:7,ip:8:15,ip:16:26", "email:20003:20011", "card:0:19", "phone:5:24"]
    assert [got[i].spans for i in range(len(texts))] == want
    redacted = {r.doc_id: r.text for r in personal.redact(documents, model).collect()}
    assert redacted[0] is None and redacted[5] == "[card] and 4111111111111112" and redacted[6] == "call [phone])"


def test_personal_data_is_learned_from_all_documents(spark):
    # Card and order numbers are made up for the test.  Only documents with a high hash have any.
    some = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) > 0.9 * (1 << 20)
    text = F.when(some, "pay by card 4111 1111 1111 1111 for order 2024-118-7").otherwise("nothing here")
    documents = spark.range(30_000).toDF("doc_id").withColumn("text", text)
    model = personal.fit(documents)
    assert model.trees and model.least < float("inf")


def test_spans_found_before_give_the_same_personal_data(spark):
    # The address and the number are made up for the test.
    documents = spark.createDataFrame([(1, "write to a.b@example.org"), (2, "call +49 30 1234567 now"), (3, None)], "doc_id long, text string")
    model, spans = personal.SpanModel([], float("inf")), personal.with_spans(documents)
    assert personal.find(spans.drop("text"), model).select("doc_id", "personal").collect() == personal.find(documents, model).select("doc_id", "personal").collect()
    assert personal.redact(spans, model).collect() == personal.redact(documents, model).collect()


def test_benchmark_passages(spark):
    items = sentences(8, 6, 40)
    filler = sentences(9, 60, 200)
    words = items[1].split()
    texts = [None, "", *filler, f"{filler[0]} {items[0].upper()} {filler[1]}", f"{filler[2]} {' '.join(words[:20] + ['other'] + words[22:])}"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = spark.createDataFrame([*enumerate(items), (77, None), (78, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in benchmarks.find_passages(documents, known).collect()}
    assert got == {(62, 0), (63, 1)}


def test_copies_from_a_large_benchmark(spark):
    items = sentences(11, 2000, 40)
    filler = sentences(12, 100, 100)
    documents = spark.createDataFrame([(i, f"{text} {items[i * 20]} {text}") for i, text in enumerate(filler)], "doc_id long, text string")
    known = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in benchmarks.find_passages(documents, known).collect()}
    assert got == {(i, i * 20) for i in range(100)}


@pytest.mark.parametrize("count, copies", [(90, 30), (5, 1)])
def test_benchmark_passages_in_many_documents_and_in_small_tables(spark, count, copies):
    item = sentences(13, 1, 40)[0]
    texts = [f"{text} {item} {text}" if i < copies else text for i, text in enumerate(sentences(14, count, 60))]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = benchmarks.find_passages(documents, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted(r.doc_id for r in got.collect()) == list(range(copies))


def test_changed_benchmark_passages_of_all_lengths(spark):
    """Every passage is found with as many words replaced as the rule allows, at any place in a text."""
    draw, items, rows = random.Random(15), [], []
    for i, text in enumerate(sentences(16, 180, 200)):
        words = text.split()
        size = (3, 6, 9, 10, 17, 25, 40, 47, 64)[i % 9]
        item, rest = words[:size], words[size:]
        ending = size // 4 if i % 2 else 0  # with the last sentence whole, half of the words will do
        items.append(" ".join(item[: size - ending]) + ". " + " ".join(item[size - ending :]))
        free = range(size - ending)
        changed = set(draw.sample(free, size // 2 if ending else size // 5))
        at = draw.randrange(60)
        rows.append((i, " ".join([*rest[:at], *("unlike" if k in changed else w for k, w in enumerate(item)), *rest[at:]])))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in benchmarks.find_passages(documents, known).collect()}
    assert {(i, i) for i in range(len(items))} <= got


def labelled(spark):
    """Texts with a made-up marking word in a fifth of them, and noise in another fifth."""
    texts = sentences(10, 600, 60)
    rows = []
    for i, text in enumerate(texts):
        toxic, bad = i % 5 == 0, i % 5 == 1
        text = text.replace(" ", " zzblarg ", 3) if toxic else "!! ".join(text.upper().split()) if bad else text
        rows.append((i, text, int(toxic), int(not bad)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    return table.select("doc_id", "text"), table.where("doc_id % 3 != 0").drop("text"), rows


def test_toxicity_and_quality_on_held_out_texts(spark):
    documents, labels, rows = labelled(spark)
    odd = documents.union(spark.createDataFrame([(900, None), (901, "")], documents.schema))
    scored = odd.select("doc_id", toxicity.toxicity(toxicity.fit(documents, labels))("text")["score"].alias("t"), quality.quality(quality.fit(documents, labels))("text").alias("q"))
    got = {r.doc_id: r for r in scored.collect()}
    held = [r for r in rows if r[0] % 3 == 0]
    assert sum((got[i].t >= 0.5) == t for i, _, t, _ in held) >= 0.97 * len(held)
    assert sum((got[i].q >= 0.5) == q for i, _, _, q in held) >= 0.97 * len(held)
    assert 0 <= got[900].t <= 1 and got[900].q == got[901].q


def test_languages(spark):
    one, two = ("the cat and the dog went there with them", "le chat et la souris sont dans une maison")
    draw = random.Random(3)
    rows = [(i, " ".join(draw.sample((one if i % 2 else two).split(), 6)), "en" if i % 2 else "fr") for i in range(200)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(known, os.path.join(os.environ["TOKENIZER_DIR"], language.VOCABULARY))
    texts = spark.createDataFrame([(1, "the dog"), (2, "une souris"), (3, None), (4, "12 !"), (5, "")], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language.identify_languages(texts, model).collect()}
    assert got == {1: "en", 2: "fr", 3: "und", 4: "und", 5: "und"}


def test_a_rare_language_is_learned(spark):
    rows = [(i, "the cat and the dog went there", "en") for i in range(3000)] + [(i, "une souris dans la maison", "fr") for i in (3000, 3001)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(known, os.path.join(os.environ["TOKENIZER_DIR"], language.VOCABULARY), sample=20, words=6)
    assert model.languages == ["en", "fr"]
    assert [r.lang_pred for r in language.identify_languages(known.where("doc_id = 3000"), model).collect()] == ["fr"]


def test_word_probability_is_the_sum_over_all_segmentations(tmp_path):
    # A made-up vocabulary, with one piece that is as long as a word of many bytes.
    words = [b" ", b"a", b"b", b"ab", b" a", b"ba", b" ab", b" abababababab", b"abababababab"]
    path = tmp_path / "pieces"
    path.write_bytes(b"".join(base64.b64encode(w) + b" %d\n" % i for i, w in enumerate(words)))
    pieces = language.Pieces(str(path))
    chances = np.vstack([np.random.default_rng(1).random((len(pieces), 2)), np.zeros((1, 2))])
    number = {w: pieces.find(Runs(BYTE_VALUES[np.frombuffer(w, np.uint8)]).hashes(np.array([0]), np.array([len(w)])))[0] for w in words}

    def plain(rest: bytes) -> np.ndarray:
        return sum((chances[number[w]] * plain(rest[len(w):]) for w in words if rest.startswith(w)), np.zeros(2)) if rest else np.ones(2)

    texts = [b"abababababab", b"abba", b"a", b"xa"]
    ends = np.cumsum([len(t) for t in texts])
    for at, ids in language.lattices(pieces, np.frombuffer(b"".join(texts), np.uint8), np.append(0, ends[:-1]), ends):
        assert np.allclose(language.forward(ids, chances)[-1], [plain(b" " + texts[i]) for i in at])


def test_likelihood_is_the_sum_over_all_state_sequences():
    draw = np.random.default_rng(2)
    part = lambda *size: (lambda x: x / x.sum(axis=-1, keepdims=True))(draw.random(size))
    chain = markov.Chain(part(2), part(2, 2), part(2, 5).T)
    texts = [[0, 3, 4], [4], [1, 1, 2, 0, 4]]
    row, first = np.concatenate(texts), np.append(0, np.cumsum([len(t) for t in texts]))
    for text, got in zip(texts, markov.likelihood(chain, row, first)):
        total = 0.0
        for code in range(2 ** len(text)):
            states = [code >> k & 1 for k in range(len(text))]
            chance = chain.start[states[0]] * np.prod([chain.move[a, b] for a, b in zip(states, states[1:])])
            total += chance * np.prod([chain.emit[w, s] for w, s in zip(text, states)])
        assert got == pytest.approx(np.log(total))
    assert markov.expected(chain, row, first)[6:].sum() == pytest.approx(len(row))


def test_word_scores(documents, rows):
    train = documents.where("doc_id % 2 = 0")
    words = {i: [*(t or "").encode().lower().split(), None] for i, t, *_ in rows}
    seen = [w for i in words if i % 2 == 0 for w in words[i]]
    count = {w: seen.count(w) for w in set(seen)}
    whole = np.log10(len(seen) + 0.1 * (len(count) + 1))
    for r in markov.score_texts(documents, train).collect():
        own = words[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in count for w in own), len(seen))
        assert r.base_score == pytest.approx(sum(np.log10(count.get(w, 0) + 0.1) - whole for w in own))
        assert r.score < 0


def test_empty_tables(spark, documents):
    empty = documents.where("false")
    assert ngrams.similar_groups(empty).count() == 0
    assert passages.remove_repeats(empty).count() == 0
    assert markov.score_texts(empty, empty).count() == 0
    assert vectors.near_copies(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    assert benchmarks.find_passages(empty, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert personal.find(empty, personal.fit(empty)).count() == 0
