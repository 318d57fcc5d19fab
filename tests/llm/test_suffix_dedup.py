"""Removal of repeated strings against comparing every string, on made-up texts."""

import random
from collections import Counter

import numpy as np
import pytest

from linestats.llm import suffix_dedup as module
from linestats.llm.suffix_dedup import add_batch, remove_repeated_strings


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(x[i : i + length] for x in data for i in range(len(x) - length + 1))
    rows = []
    for x in data:
        gone = bytearray(len(x))
        for i in range(len(x) - length + 1):
            if seen[x[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(c for c, g in zip(x, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        rows.append((len(x), sum(gone), kept, spans))
    return rows


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    letters = "abcdefgh ñ\U0001f600\n"
    new = lambda n: "".join(rng.choices(letters, k=n))
    passages = [new(n) for n in (60, 199, 200, 201, 260, 900)]
    made = [new(rng.randint(0, 500)) + rng.choice(passages) + new(rng.randint(0, 90)) for _ in range(70)]
    # Passages cut short at either end, so that copies agree in part only.
    for _ in range(60):
        part = rng.choice(passages[2:])
        start = rng.randint(0, len(part) // 2)
        made.append(new(rng.randint(0, 60)) + part[start : start + rng.randint(100, 400)] + new(30))
    made += [None, "", "short", "=" * 700, "=" * 350, "ab" * 400, made[0], made[0], new(30000) + passages[5]]
    return made


@pytest.mark.parametrize(("length", "together"), [(200, 4096), (200, 2), (80, 4096)])
def test_removal_equals_brute_force(spark, texts, monkeypatch, length, together):
    monkeypatch.setattr(module, "TOGETHER", together)
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(len(texts) - 4, texts[-4], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, start int").repartition(4)
    got = remove_repeated_strings(docs, length).collect()
    want = brute_force([r[1] for r in rows], length)
    assert sum(w[1] for w in want) > 10000
    found = sorted((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept), len(r.spans)) for r in got)
    assert found == sorted((r[0], *w) for r, w in zip(rows, want))


def test_long_texts_are_sampled_in_stretches(monkeypatch):
    text = np.random.default_rng(1).integers(0, 4, 5000, np.uint8)
    (_, starts, many, place, core, _), = module.sampled(text, 200)
    whole = dict(zip(np.repeat(starts - np.cumsum(many) + many, many) + np.arange(many.sum()), np.repeat(core, many)))
    monkeypatch.setattr(module, "STRETCH", 700)
    for offset, starts, many, place, core, _ in module.sampled(text, 200):
        for start, n, c in zip(starts + offset, many, core):
            assert all(whole.pop(i) == c for i in range(start, start + n))
    assert not whole


def test_no_documents(spark):
    assert remove_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_family_merges_arrays_of_equal_size(spark):
    levels, shared = {}, []
    for number in range(6):
        rows = [(number * 10 + i, 1) for i in range(5)] + [(-1, 1)] + [(-2, 2)] * (number == 3)
        levels, repeated = add_batch(levels, spark.createDataFrame(rows, "core long, n long"))
        shared.append({r.core for r in repeated.collect()})
    assert sorted(levels) == [1, 2]
    assert [levels[i].count() for i in (1, 2)] == [11, 22]
    assert shared == [set(), {-1}, {-1}, {-1, -2}, {-1}, {-1}]
