"""The training-text operators on small rows, compared with plain versions, exact round trips or known answers."""

from __future__ import annotations

import os
import random
import re
from itertools import combinations, permutations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm import chat, decontamination, language, main_text, mixing, near_duplicates, quality, secrets, token_files, vector_search
from tidewater.llm.filters import BITS
from tidewater.llm.words import WORD_PATTERN, hash_words

DOCS = "doc_id long, text string, source string, n_shingles int, kept string"


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with copies, edited copies, nulls, empty, blank, short and long ones, and columns whose names clash with results."""
    rng = random.Random(1)
    base = [prose(rng, n) for n in (60, 80, 200, 5000)]
    texts = [*base, base[0], base[0].upper(), base[1] + " more words", None, "", " \t\n", "one", "one two", "one", "é ß 日本"]
    near = base[2].split()
    for k in range(70):
        near[rng.randrange(len(near))] = f"edit{k}"
        texts.append(" ".join(near))
    rows = [(k, t, ("a", "b", None)[k % 3], 1, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, base[1], "a", 1, "x")], DOCS).repartition(3)


def sets_of(text: str | None, n: int) -> frozenset:
    words = re.findall(WORD_PATTERN, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))) if words else frozenset()


@pytest.mark.parametrize(("similarity", "n"), [(0.85, 3), (0.8, 5)])
def test_near_duplicates_match_all_pairs(docs, similarity, n):
    rows = [(r["doc_id"], sets_of(r["text"], n)) for r in docs.collect()]
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        x, y = rows[a][1], rows[b][1]
        if x and y and len(x & y) >= similarity * len(x | y) - 1e-9:
            group = [group[a] if g == group[b] else g for g in group]
    expected = []
    for (doc, own), g in zip(rows, group, strict=True):
        first = min((r[0] for r, h in zip(rows, group, strict=True) if g == h and r[0] is not None), default=None)
        expected.append((doc, len(own), first, doc == first))
    found = [tuple(r) for r in near_duplicates.near_duplicate_groups(docs, similarity, n).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_dropping_near_duplicates_keeps_one_row_of_each_group(docs):
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    ids = [r["doc_id"] for r in left.collect()]
    assert len(ids) == len(set(ids)) and {0, 1, 2, 7, 8, 10} <= set(ids) and not {4, 5, 6, 12, None} & set(ids)


def test_mix_meets_targets_and_never_takes_a_document_more_than_twice(docs):
    mixed = mixing.mix_sources(docs, (5, 2, 1))
    rows = mixed.collect()
    assert len(rows) == docs.count() and all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    for target in {r["target"] for r in rows}:
        assert abs(sum(r["taken"] for r in rows if r["target"] == target) - target) <= mixing.BLOCK
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs, (5, 2, 1)).collect()))
    parts = mixing.mixed_documents(mixed)
    assert parts.columns == docs.columns
    assert parts.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(r["taken"] for r in rows)


def test_apportionment_gives_every_seat_to_the_highest_quotient():
    votes, seats = [53.0, 24.0, 23.0, 0.0], 7
    own = [0] * 4
    for _ in range(seats):
        own[max(range(4), key=lambda k: (votes[k] / (2 * own[k] + 1), -k))] += 1
    assert mixing.apportion(votes, seats) == own
    assert mixing.capped_targets([10, 100, 100], [5, 2, 1], 200) == pytest.approx([20, 120, 60])


def test_best_products_match_all_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SLOT", 40)
    rng = np.random.default_rng(2)
    rows = [(k, v.tolist()) for k, v in enumerate(rng.normal(size=(180, 6)) * rng.exponential(size=(180, 1)))]
    rows += [(200, [float("nan")] * 6), (201, None), (250, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (300, rows[3][1]), (350, rows[3][1]), (350, rows[3][1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    good = [(k, np.floor(256 * np.array(v))) for k, v in rows if v and None not in v and np.isfinite(v).all()]
    expected = []
    for i, (query, v) in enumerate(good):
        if query % 50 == 0:
            best = sorted((-int(v @ w), other) for j, (other, w) in enumerate(good) if i != j)[:5]
            expected += [(query, rank, other, -score) for rank, (score, other) in enumerate(best, 1)]
    found = vector_search.top_inner_products(vectors, F.col("vec_id") % 50 == 0, 5)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert vector_search.top_inner_products(vectors.limit(0), F.lit(True), 5).count() == 0


def test_leaks_are_found_when_edited_and_clean_texts_left_alone(spark):
    rng = random.Random(4)
    items = [prose(rng, 30) for _ in range(5)]
    edited = items[1].split()
    for k in range(3, 30, 6):
        edited[k] = "changed"
    around = prose(rng, 50)
    texts = [f"{around} {items[0]} {around}", f"{around} {' '.join(edited)}", items[2].upper().replace(" ", ", "), around, None, "", items[3][:40]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "")], "item_id long, text string")
    leaks = {(r["doc_id"], r["item_id"]): r["score"] for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert leaks.keys() == {(0, 0), (1, 1), (2, 2)} and leaks[0, 0] == 1 and leaks[1, 1] < 1
    assert {r["doc_id"] for r in decontamination.drop_leaks(docs, benchmark).collect()} == {3, 4, 5, 6}
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_heavily_edited_copies_are_found_beside_exact_ones(spark):
    rng = random.Random(6)
    item = prose(rng, 38)
    words = item.split()

    def replaced(every: int) -> str:
        return " ".join(f"new{k}" if k % every == every - 1 else w for k, w in enumerate(words))

    # Made-up edits: words replaced, up to every third, and a word added behind each one.
    texts = [item, *[replaced(5)] * 3, replaced(4), replaced(3), " ".join(f"{w} more{k}" for k, w in enumerate(words)), replaced(2)]
    docs = spark.createDataFrame([(k, f"{prose(rng, 90)} {t} {prose(rng, 90)}") for k, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, item), (1, "unmatchedword")], "item_id long, text string")
    found = {r["doc_id"]: r["score"] for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found.keys() == set(range(7))
    assert found[1] == pytest.approx((31 - 7 / 2) / 38)


def test_alignment_matches_the_plain_recurrence():
    rng = np.random.default_rng(0)
    pairs = [(rng.integers(2, 6, rng.integers(1, 15)).astype(np.uint64), rng.integers(2, 6, rng.integers(1, 9)).astype(np.uint64)) for _ in range(40)]
    scores, _ = decontamination.align(*map(list, zip(*pairs, strict=True)))
    for (text, item), score in zip(pairs, scores, strict=True):
        h = np.zeros((len(item) + 1, len(text) + 1))
        for i, j in product(range(len(item)), range(len(text))):
            h[i + 1, j + 1] = max(0, h[i, j] + (1 if item[i] == text[j] else -0.5), h[i, j + 1] - 0.5, h[i + 1, j] - 0.5)
        assert score == h.max()


def test_token_files_give_back_what_the_tokenizer_makes(spark, docs, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    encoder, plain = token_files.Encoder(definition), Tokenizer.from_str(definition)
    # Made-up text with every kind of border between pieces.
    odd = ["don't 'tis  x\n\n\tThe 12ab a1b !'s he'll''s", "  X 　Y  z", "a\r\nb \x1c c", "it’s été.É1é x́y", "<|endoftext|> hi", "a \n b", None, "", "one <|endoftext|> two", "x  <|endoftext|><|endoftext|>\n\ny", "<|endof", "text|>"]
    ids, ends = encoder.encode(pa.array(odd), 2)
    whole = plain.encode_batch([t or "" for t in odd], add_special_tokens=False)
    assert [x.tolist() for x in np.split(ids, ends[:-1])] == [[*x.ids, 2] for x in whole]
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path, definition, 2)
    files = spark.read.schema(token_files.SCHEMA).parquet(path)
    rows = sorted(token_files.read_documents(files).collect(), key=lambda r: r["start"])
    assert len(rows) == docs.count() and [r["start"] for r in rows] == np.cumsum([0, *(r["n_tokens"] for r in rows[:-1])]).tolist()
    text = docs.where("doc_id = 3").first()["text"]
    assert token_files.read_ids(files, 3) == [*plain.encode(text, add_special_tokens=False).ids, 2]


def test_passages_leave_in_small_batches():
    # Made-up texts that hold a known pair of words everywhere, so that their passages take more room than they do.
    texts = ["one two three four " * 500] * 400
    rows = pa.RecordBatch.from_arrays([pa.array(range(400)), pa.array(texts)], names=["doc", "text"])
    every = np.packbits(np.ones(1 << BITS, bool))
    found = list(decontamination._passages(every, 40)(iter([rows])))
    assert [doc for batch in found for doc in batch.column("doc").to_pylist()] == list(range(400))
    assert max(batch.nbytes for batch in found) < rows.nbytes


def test_accented_words_are_encoded_once_each():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    encoder, plain = token_files.Encoder(definition), Tokenizer.from_str(definition)
    words = [" été", " forêt", " Straße", " śnieg", " снег", " élan"]
    # Made-up texts: all orders of a few words, and signs that stand next to letters.
    texts = ["".join(order) for order in permutations(words, 4)]
    ids, ends = encoder.encode(pa.array(texts), 2)
    assert len(encoder.keys) == len(words)
    texts = ["é×é ÷é", "d'été l'été'll", "e\u0301te\u0301 \u0482 ñ1ñ", " \u00a0é  é\té\n\né"]
    more, stops = encoder.encode(pa.array(texts), 2)
    assert [x[:-1].tolist() for x in np.split(more, stops[:-1])] == [x.ids for x in plain.encode_batch(texts, add_special_tokens=False)]
    assert ids[:ends[0]].tolist() == [*plain.encode("".join(words[:4]), add_special_tokens=False).ids, 2]


def test_compressed_ids_expand_to_the_same_ids_anywhere():
    ids = np.random.default_rng(3).zipf(1.4, 40_000) % 300
    rules, symbols, lengths = token_files.compress(ids)
    assert len(symbols) < len(ids)
    for start, stop in ((0, len(ids)), (0, 1), (777, 12_345), (39_999, 40_000), (5, 5)):
        assert np.array_equal(token_files.expand(rules, symbols, lengths, start, stop), ids[start:stop])


def test_secrets_have_the_fixed_spans_and_learned_formats(spark):
    # Made-up credentials.
    rng = random.Random(5)
    keys = ["".join(rng.choices("0123456789ABCDEF", k=40)) for _ in range(60)]
    texts = [f"é api_key = \"{k}\" then words" for k in keys[:-1]] + [f"here {keys[-1]} alone and an extraordinarilylongword 1234567890123456", None, "", "token: short"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["spans"] for r in secrets.find_secrets(docs, secrets.learn_formats(docs)).collect()}
    assert found[0] == [("assign", 2, 53)]
    assert found[59] == [("format", 5, 45)]
    assert found[60] == found[61] == found[62] == []
    assert secrets.learn_formats(docs.where("doc_id > 59")) is None


def test_network_gradients_match_finite_differences():
    net = language.ByteNetwork.fresh(["a", "b"], 1)
    for k, name in enumerate(("tables", "recurrent", "out", "bias")):
        setattr(net, name, net.weights()[k].astype(np.float64))
    x, y = np.random.default_rng(1).integers(0, 4, (5, 3)).astype(np.uint8), np.array([0, 1, 1])
    _, grads = language.gradients(net, x, y)
    for w, g in zip(net.weights(), grads, strict=True):
        place = np.unravel_index(np.abs(g).argmax(), g.shape)
        w[place] += 1e-2
        up = language.gradients(net, x, y)[0]
        w[place] -= 2e-2
        down = language.gradients(net, x, y)[0]
        w[place] += 1e-2
        assert (up - down) / 2e-2 == pytest.approx(g[place], rel=0.02)


def test_models_hold_on_unseen_documents(spark, tables):
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    learn, rest = docs.where("doc_id % 3 != 0"), docs.where("doc_id % 3 = 0")
    found = language.identify_languages(rest, language.train(learn), [F.col("lang")]).where("lang is not null")
    assert found.where("lang = lang_pred").count() > 0.97 * found.count()
    scored = quality.score_quality(rest, quality.train(learn, labels)).join(labels, F.col("row.doc_id") == labels["doc_id"])
    assert scored.where("predicted = quality").count() > 0.95 * scored.count()


def test_models_without_labels_and_texts_without_letters(spark, docs):
    empty = spark.createDataFrame([], "text string, lang string")
    assert language.train(empty) is None
    assert {tuple(r)[1:] for r in language.identify_languages(docs, None, ["doc_id"]).collect()} == {("und", 0.0)}
    model = quality.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r["score"] for r in quality.score_quality(docs, model).collect()} == {0.5}


def test_main_text_keeps_article_blocks(spark):
    pages = [(f"<nav><li><a href='/'>home {k}</a></nav><article><h1>Title {k}</h1><p><b>First &amp; best<br>line.<p>Second   one</p></article><footer>&copy; site</footer>", f"Title {k}\n\nFirst & best line.\n\nSecond one") for k in range(20)]
    field = main_text.train(spark.createDataFrame(pages, "html string, main_text string"))
    odd = [(0, pages[0][0], 1), (1, None, 1), (2, "", 1), (3, "<script>if (a<b) x()</script><!-- <p>no</p> -->", 1), (4, "<div <p>", 1)]
    found = {r["page_id"]: r for r in main_text.extract_main_text(spark.createDataFrame(odd, "page_id long, html string, n int"), field, ["page_id"]).collect()}
    assert found[0]["text"] == pages[0][1] and found[0]["n_chars"] == len(pages[0][1])
    assert all(found[k]["text"] == "" for k in (1, 2, 3))


def test_repairs_are_the_cheapest_and_cuts_change_nothing():
    def cost(roles, path):
        state, total = chat.START, 0
        for role, to in zip(roles, path, strict=True):
            if (state, to) not in chat._STEPS:
                return None
            total += chat._STEPS[state, to][0] + chat._relabel(role, to)
            state = to
        return total + chat.INSERT * (state == 0)

    for roles in product(("system", "user", "assistant", None), repeat=4):
        least = min(c for path in product(range(3), repeat=4) if (c := cost(roles, path)) is not None)
        found, path = chat.best_roles(roles)
        assert found == least == cost(roles, path)


def test_conversations_render_whole_in_pieces_or_not(spark):
    # Made-up turns.
    turns = [(1, 0, "user", "hi"), (1, 1, "user", "there"), (1, 2, "assistant", "yes"), (2, 0, "assistant", "hello"), (3, 0, "system", None), (None, 0, "bot", "x")]
    turns += [(9, k, "user" if k % 2 == 0 else "assistant", f"turn {k}") for k in range(400)]
    done = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).orderBy("piece").collect()
    text: dict = {}
    for r in done:
        text[r["conv_id"]] = text.get(r["conv_id"], "") + r["rendered"]
    assert text[1] == "<|user|>\nhi\nthere<|end|>\n<|assistant|>\nyes<|end|>\n"
    assert text[2] == "<|user|>\n<|end|>\n<|assistant|>\nhello<|end|>\n"
    assert text[3] == "<|system|>\n<|end|>\n<|user|>\n<|end|>\n"
    assert text[None] == "<|user|>\nx<|end|>\n"
    assert text[9] == "".join(f"<|{'assistant' if k % 2 else 'user'}|>\nturn {k}<|end|>\n" for k in range(400))


def test_words_match_the_pattern():
    texts = [None, "", " a", "A b\x0bc", "x y z", "日本 語"]
    _, begin, _, _ = hash_words(pa.array(texts))
    assert np.diff(begin).tolist() == [len(re.findall(WORD_PATTERN, t or "")) for t in texts]
