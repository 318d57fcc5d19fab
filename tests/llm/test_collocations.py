"""Collocations against counting phrase by phrase, on made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from linestats.llm import collocations as module
from linestats.llm.collocations import collocations
from linestats.llm.common import HashFilter

KINDS = "doc_id long, text string, lang string, phrase string, n int"


def brute_force(rows, longest, least, top):
    counts, sizes = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts[lang, tuple(words[i : i + size])] += 1
    often = {k: a for k, a in counts.items() if a >= least and len(k[1]) > 1}
    ranked = {}
    for (lang, words), a in often.items():
        inside = [
            b for (other, longer), b in often.items()
            if other == lang and len(longer) > len(words)
            and any(longer[i : i + len(words)] == words for i in range(len(longer)))
        ]
        if any(100 * b >= 50 * a for b in inside):
            continue
        cuts = []
        for k in range(1, len(words)):
            l, r = counts[lang, words[:k]], counts[lang, words[k:]]
            cuts.append((1000000 * a * a // (l * r), k, l, r))
        score, _, l, r = min(cuts)
        ranked.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return sorted(
        (lang, i + 1, phrase.decode(), -a, l, r, sizes[lang], -score)
        for lang, found in ranked.items()
        for i, (score, a, phrase, l, r) in enumerate(sorted(found)[:top])
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["New", "york", "City", "the", "of", "a", "İ", "x y", "naïve", "*", "\U0001f600", "z" * 300]
    weights = [8, 8, 6, 20, 15, 12, 3, 3, 3, 2, 2, 1]
    made = []
    for i in range(300):
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for w in rng.choices(words, weights, k=rng.randint(0, 60)))
        made.append((text + "new york city" * (i % 5 == 0), rng.choice(["en", "en", "de", None, "und"])))
    made += [(None, "en"), ("", "en"), ("a", "xx"), ("the the the the " * 50, "de")] + made[:3]
    return made


@pytest.mark.parametrize(("longest", "least", "top", "shard"), [(3, 10, 2000, 1 << 21), (3, 4, 7, 500), (5, 6, 2000, 900), (2, 10, 2000, 900)])
def test_collocations_equal_brute_force(spark, rows, monkeypatch, longest, least, top, shard):
    monkeypatch.setattr(module, "SHARD_WORDS", shard)
    table = spark.createDataFrame([(i, t, l, "x", 1) for i, (t, l) in enumerate(rows)], KINDS)
    got = collocations(table, longest, least, top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = brute_force(rows, longest, least, top)
    assert len(want) > 5
    assert sorted(map(tuple, got.collect())) == want


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], KINDS)).count() == 0


def test_long_texts_are_cut_between_pieces():
    text = b"one two, three four. " * 30 + b"five " * 40
    parts = list(module._parts(memoryview(text), 50))
    assert b"".join(parts) == text and len(parts) > 5
    assert all(part[:1] in b",." for part in parts[1:])


def test_hash_filter_finds_all_of_its_hashes(spark):
    hashes = np.random.default_rng(1).integers(-(1 << 63), 1 << 63, 5000)
    found = HashFilter(spark.createDataFrame([(int(x),) for x in hashes], "hash long"))
    assert found.has(hashes.view(np.uint64)).all()
    others = np.random.default_rng(2).integers(0, 1 << 63, 5000).astype(np.uint64)
    assert found.has(others).mean() < 0.01
    assert not HashFilter(spark.range(0).select(F.col("id").alias("hash"))).has(others).any()
