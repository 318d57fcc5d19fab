"""Corpus operators against brute force, on small rows made up for these tests."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from linestats.llm import decontamination, embedding_dedup, language_id, licenses, line_dedup
from linestats.llm import packing, secrets, simhash_dedup, substring_dedup, token_counts

TOKENIZERS = os.environ["TOKENIZER_DIR"]
WORDS = [a + b for a in ("ba", "co", "du", "fe", "gi") for b in ("n", "r", "st", "lla", "mo", "ke")]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


SHARED = prose(1, 60)
TEXTS = [
    (1, prose(2, 40) + "\n" + SHARED + "\n" + prose(3, 30)),
    (2, SHARED),
    (3, SHARED),
    (3, SHARED),  # a repeated row
    (4, None),
    (5, ""),
    (6, "one"),
    (7, prose(4, 9000)),  # a very long text
    (8, "la " * 100),  # the same word over and over
    (None, prose(5, 50)),
    (9, "Ünïcödé \U0001f600 \x01, \t text.\n\n"),
]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns have names that the operators use themselves.
    rows = [(i, t, "x", 1, 2) for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, n long, row long")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("1 = 0")


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_packing_is_an_exact_round_trip(docs, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    model = Tokenizer.from_file(path)
    got = packing.pack_documents(docs, path, window=256).collect()
    want = Counter(tuple(model.encode(t or "", add_special_tokens=False).ids + [1]) for _, t in TEXTS)
    by_doc = {}
    for r in got:
        assert len(r.ids) == 4 * r.length
        by_doc.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, r.ids))
    single = {i: t for i, t in TEXTS if i not in (3,)}
    for (doc, _), parts in by_doc.items():
        if doc in single:
            ids = np.frombuffer(b"".join(x for _, x in sorted(parts)), "<u4").tolist()
            assert tuple(ids) in want
    assert sum(r.length for r in got) == sum(len(k) * n for k, n in want.items())
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    sizes = []
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        sizes.append(at)
    assert max(sizes) <= 256 and sum(s < 256 for s in sizes) <= 1
    assert packing.pack_documents(nothing, path).count() == 0


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"])
def test_spliced_counts_equal_whole_counts(name):
    encoder = token_counts.load_encoder(os.path.join(TOKENIZERS, name))
    for text in [prose(6, 900), "a" * 3000, "a  b\n" * 700, " " * 2000, "日本語 テキスト " * 200, "it's <s> </s> " * 200]:
        whole = encoder.counts([text])[0]
        assert {token_counts.spliced_count(text, encoder.starts, *size) for size in ((300, 5), (317, 40))} == {whole}


def test_token_counts(docs, nothing):
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    encoder = token_counts.load_encoder(path)
    got = token_counts.token_counts(docs, path, chunk=1000, overlap=50)
    want = Counter((i, len((t or "").encode()), n, n > 4096) for (i, t), n in zip(TEXTS, encoder.counts([t or "" for _, t in TEXTS])))
    assert Counter(map(tuple, got.collect())) == want
    assert token_counts.token_counts(nothing, path).count() == 0


def test_simhash_groups(docs, nothing):
    def slow(text):
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        parts = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    got = simhash_dedup.near_duplicates(docs).collect()
    prints = Counter((i, slow(t)) for i, t in TEXTS)
    assert Counter((r.doc_id, r.fp % (1 << 64)) for r in got) == prints
    group = {r.doc_id: r.component_id for r in got}
    assert group[2] == group[3] == 2 and group[4] == group[5] == 4
    kept = simhash_dedup.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id in (2, 3, 4, 5)) == [2, 4]
    assert simhash_dedup.near_duplicates(nothing).count() == 0


def test_one_row_of_each_group_stays_without_ids(spark):
    """Different texts without an id, or with the same id, are not each other's copies."""
    rows = [(None, prose(30, 80)), (None, prose(31, 80)), (5, prose(32, 80)), (5, prose(33, 80)), (5, prose(33, 80)), (6, prose(30, 80))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash_dedup.keep_one_of_each(docs).collect()
    assert Counter(map(tuple, kept)) == Counter([rows[1], rows[2], rows[3], rows[5]])


def test_vantage_point_search_finds_all_close_pairs():
    rng = np.random.default_rng(0)
    points = rng.integers(0, 1 << 63, 900, dtype=np.uint64)
    near = points[:300] ^ (np.uint64(1) << rng.integers(0, 63, 300, dtype=np.uint64))
    points = np.unique(np.concatenate([points, near, near ^ np.uint64(6)]))
    close = np.bitwise_count(points[:, None] ^ points[None]) <= 4

    def labels(pairs):
        label = np.arange(len(points))
        for _ in range(20):
            for a, b in pairs:
                label[a] = label[b] = min(label[a], label[b])
        return label.tolist()

    assert labels(simhash_dedup.shard_links(points, 4)) == labels(np.argwhere(close))


def test_repeated_passages(docs, nothing):
    k = 10
    windows = Counter(tuple(w[i : i + k]) for _, t in TEXTS for w in [words_of(t)] for i in range(len(w) - k + 1))
    want = Counter()
    for doc, text in TEXTS:
        words = words_of(text)
        gone = {j for i in range(len(words) - k + 1) if windows[tuple(words[i : i + k])] > 1 for j in range(i, i + k)}
        want[doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    got = substring_dedup.remove_repeated_spans(docs, k).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept.decode()) for r in got) == want
    assert substring_dedup.remove_repeated_spans(nothing).count() == 0


def test_repeated_line_chunks(spark, nothing):
    block = [prose(s, 8) for s in range(20, 50)]
    texts = [
        (1, "\n".join(block)),
        (2, "\n".join(["new first line", *block, "new last line"])),
        (3, "\n".join(block)),
        (4, "a single line"),
        (5, "a single line"),
        (6, None),
        (7, "\x01, kept \x01. as is\n\n"),
    ]
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, key long")
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_chunks(docs).collect()}
    for same in (1, 4, 5, 6, 7):
        assert got[same] == dict(texts)[same]
    assert len(got[3].split("\n")) <= 2
    left = got[2].split("\n")
    assert left[0] == "new first line" and left[-1] == "new last line" and len(left) < 12
    assert line_dedup.remove_repeated_chunks(nothing).count() == 0


def test_short_repeated_passages_go_whatever_surrounds_them(spark):
    one, two, three = (prose(s, 9) for s in (80, 81, 82))
    texts = {
        1: f"a\n{one}\n{two}\n{three}\nb",
        2: f"c\nd\n{one}\n{two}\ne",  # in the middle
        3: f"f\n{two}\n{three}",  # at the end
        4: f"{one}\n\n{two}\ng\n",  # at the start, with a blank line inside
        5: f"h\n{two}\ni\n\n{two}\n\nj",  # single lines only
        6: "k\nk\nk\nk\nk",
        7: f"\n\n{one}\n\nl",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_chunks(docs).collect()}
    assert got == texts | {2: "c\nd\ne", 3: "f", 4: "g\n", 6: "k\nk"}


def test_leaks_within_the_error_budget(spark, docs):
    item = prose(60, 30)
    changed = item.replace(item[50:53], "XYZ", 1)
    rows = [(1, "before " + item + " after"), (2, prose(61, 50) + " " + changed), (3, prose(62, 200)), (4, None), (5, item[:90])]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "short"), (9, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.errors for r in decontamination.find_leaks(texts, items).collect()}
    assert got.keys() == {(1, 7), (2, 7)} and got[1, 7] == 0 and 0 < got[2, 7] <= 3
    assert decontamination.find_leaks(texts, items.where("item_id = 9")).count() == 0


def test_short_items_leak_as_whole_words(spark):
    rows = [(1, "Q: Who  wrote Emma? A: Austen"), (2, "who wrote emmas"), (3, "Who wrote Emma"), (4, "who wrote Anna? emma")]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, "Who wrote Emma?"), (2, "who wrote Emma"), (3, " ")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.errors, r.start, r.end) for r in decontamination.find_leaks(texts, items).collect()}
    assert got == {(1, 1, 0, 3, 18), (1, 2, 0, 3, 17), (3, 2, 0, 0, 14)}


def test_leaks_against_a_search_of_all_texts(spark):
    rng = random.Random(4)

    def edited(text, edits):
        for _ in range(edits):
            at = rng.randrange(len(text))
            text = text[:at] + rng.choice(["", "q", text[at] + "z"]) + text[at + 1 :]
        return text

    items = [(i, prose(300 + i, 9 + i)) for i in range(12)] + [(50, "oak"), (51, "\U0001f600 é"), (3, prose(303, 12)), (None, "x"), (52, "")]
    texts = [prose(400 + i, 30) + " " + edited(items[i % 12][1], i % 7) + " " + prose(500 + i, 5) for i in range(40)]
    texts += ["", "oak", "oaks", "an OAK", "a \U0001f600  É b", texts[0] * 400, items[5][1][5:], "\n " + items[6][1]]
    rows = list(enumerate(texts)) + [(0, texts[0]), (None, texts[0]), (900, None)]
    want = []
    for doc, text in rows:
        for number, item in items:
            text_, item_ = decontamination.normalized(text or ""), decontamination.normalized(item)
            if number is None or not item_ or text is None:
                continue
            if len(item_) < decontamination.MIN_CHARACTERS:
                if f" {item_} " in f" {text_} ":
                    want.append((doc, number, 0))
            elif (errors := decontamination.best_match(item_, text_)[0]) <= len(item_) * 0.05:
                want.append((doc, number, errors))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted([(r.doc_id, r.item_id, r.errors) for r in got], key=str) == sorted(want, key=str)


def test_edit_distance_against_a_table():
    rng = random.Random(3)
    for _ in range(60):
        item, text = ("".join(rng.choice("abc") for _ in range(rng.randint(lo, 12))) for lo in (1, 0))
        row = [0] * (len(text) + 1)
        for i, c in enumerate(item, 1):
            new = [i]
            for j, d in enumerate(text, 1):
                new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
            row = new
        assert decontamination.best_match(item, text)[0] == min(row)


def test_secrets(spark, nothing):
    rng = random.Random(9)
    # All credentials here are random strings made up for this test.
    made_up = lambda n, letters: "".join(rng.choice(letters) for _ in range(n))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    rows = [(i, f"{prose(i, 20)} {''.join(prose(i + 500, 4).split())} password={made_up(24, letters)} end") for i in range(300)]
    ratios = secrets.learn_ratios(spark.createDataFrame(rows, "doc_id long, text string"))
    hidden = made_up(40, letters)
    rows += [(1000, f"see {hidden} here"), (1001, "Token: short"), (1002, None), (1003, "x AKIA" + "Z" * 14)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secrets.find_secrets(docs, ratios).collect()}
    assert got[1000] == [("random", 4, 44)]
    assert got[1001] == got[1002] == [] and got[1003] == [("access", 2, 20)]
    assert all([k for k, *_ in got[i]] == ["assign"] for i in range(300))
    assert secrets.learn_ratios(nothing) is None


def test_languages_on_held_out_texts(spark, nothing):
    sounds = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "ein"], "cc": ["eau", "oir", "ez"]}
    rng = random.Random(4)
    text = lambda lang, n: " ".join("".join(rng.choice(sounds[lang]) for _ in range(3)) for _ in range(n))
    rows = [(i, text(lang, 20), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 30)]
    profiles = language_id.learn_profiles(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = [(i, text(lang, 12), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 10)]
    tests += [(100, None, "und"), (101, "12 !", "und"), (102, "", "und")]
    new = spark.createDataFrame(tests, "doc_id long, text string, lang string")
    got = language_id.identify_language(new, profiles, keep=["doc_id", "lang"]).collect()
    assert len(got) == len(tests) and all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in got)
    assert language_id.identify_language(new, ([], np.zeros((language_id.GRAMS, 0), np.float32))).where("lang_pred <> 'und'").count() == 0


def test_licenses(spark, docs):
    mit = licenses.TEMPLATES["MIT"][1]
    rows = [(1, prose(70, 80) + " " + mit + " " + prose(71, 9)), (2, "Released under the MIT License."), (3, prose(72, 300)), (4, None)]
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license, r.template) for r in got} == {(1, "MIT", 1), (2, "MIT", 0)}


def test_short_and_similar_license_notices(spark):
    gnu = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    texts = {
        "Licensed under the MIT License": {"MIT"},
        "This tool is distributed under the MIT licence.": {"MIT"},
        "Available under CC BY-SA 4.0": {"CC-BY-SA-4.0"},
        "Licensed under CC BY 4.0.": {"CC-BY-4.0"},
        "It is licensed under the GNU General Public License, version 2.": {"GPL-2.0"},
        "You may use it under the terms of the GNU General Public License.": {"GPL"},
        gnu.format("", 2): {"GPL-2.0"},
        gnu.format("", 3): {"GPL-3.0"},
        gnu.format("Lesser ", 2.1): {"LGPL-2.1"},
        gnu.format("Affero ", 3): {"AGPL-3.0"},
        "SPDX-License-Identifier: MPL-2.0": {"MPL-2.0"},
        "Made available under the Eclipse Public License 2.0": {"EPL-2.0"},
        "Released under the ISC license": {"ISC"},
        "Released under CC0 1.0": {"CC0-1.0"},
        "All rights reserved.": {"All-rights-reserved"},
        "We compared the MIT License with others under the old oak.": set(),
    }
    rows = [(i, prose(i, 20) + "\n" + text + "\n" + prose(i + 50, 20)) for i, text in enumerate(texts)]
    got = {i: set() for i, _ in rows}
    for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        got[r.doc_id].add(r.license)
    assert {text: got[i] for i, text in enumerate(texts)} == texts


def test_linked_vectors(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL_VECTORS", 16)
    rng = np.random.default_rng(2)
    base = rng.standard_normal((40, 64))
    x = np.concatenate([base, base[:20] + rng.standard_normal((20, 64)) * 0.1, np.repeat(base[:1], 30, 0) + rng.standard_normal((30, 64)) * 0.05, base[:5]])
    rows = [(i, v) for i, v in enumerate(x.tolist())]
    odd = [(900, None), (901, [0.0] * 64), (902, [float("nan")] * 64), (903, [None] * 64), (904, [])]
    got = embedding_dedup.link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = ((unit @ unit.T) >= 0.9).sum(1) - 1
    links = {r.vec_id: r.n_links for r in got}
    assert [links[i] for i in range(len(x))] == want.tolist()
    assert all(r.n_links == 0 and r.component_id == r.vec_id for r in got if r.vec_id >= 900)
    assert {r.component_id for r in got if r.vec_id >= 60 and r.vec_id < 91} == {0}


def test_recall_near_the_threshold(spark):
    rng = np.random.default_rng(5)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    cosines = np.repeat([0.901, 0.91, 0.92, 0.93, 0.95], 200)
    one = unit(rng.standard_normal((len(cosines), 64)))
    side = rng.standard_normal(one.shape)
    side = unit(side - (side * one).sum(1, keepdims=True) * one)
    other = cosines[:, None] * one + np.sqrt(1 - cosines**2)[:, None] * side
    rows = [(i, v) for i, v in enumerate(np.concatenate([one, other]).tolist())]
    found = embedding_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    linked = np.array([r.n_links for r in found.orderBy("vec_id").collect()])[: len(cosines)] > 0
    recall = linked.reshape(5, 200).mean(1)
    assert recall[0] >= 0.92 and recall[1:].min() >= 0.95, recall
