"""Token ids, secrets and the whole pipeline on made-up documents with odd rows."""

import os
import random
import string

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linestats.llm import line_dedup, secrets
from linestats.llm.packing import PackedIds

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_are_those_of_the_library():
    from tokenizers import Tokenizer

    model, rng = Tokenizer.from_file(TOKENIZER), random.Random(8)
    parts = ["<|ENDOFTEXT|>", "<|endoftext|>", "<|EndOfText|>.", "GELDİ.", "geldi\u0307.", "İ!?", "İSTANBUL,", "Straße", "ǅ.", "ΑΣ.", "ﬁ;",
             "Дом.", "北京。", "can't", "IT'S", "x1.", "12:30", "é.", "e\u0301.", "\u0130\u0130..", "Ŀ.", "\U0001f600!", "a.b", "...", "K."]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(400)] + parts
    for size in (1, 7, len(texts)):
        ids = PackedIds(TOKENIZER)
        width = int(ids.kind[-1])
        for at in range(0, len(texts), size):
            some = texts[at : at + size]
            for text, found in zip(some, ids(pa.array(some, pa.string()))):
                want = model.encode(text, add_special_tokens=False).ids
                assert [int.from_bytes(found[i : i + width], "little") for i in range(0, len(found), width)] == want, text


def test_bare_keys_are_found_and_ordinary_words_are_not(spark):
    # Made-up keys and identifiers.
    rng = random.Random(6)
    letters = string.ascii_letters + string.digits
    key = lambda n: "".join(rng.choices(letters, k=n))
    stems = ["config", "Manager", "service", "handler", "user", "Session", "value", "list", "index", "Table", "_name", "update"]
    word = lambda: "".join(rng.choices(stems, k=3))
    learned = [(i, f"token={key(24)} {word()} and {word()} {word()}") for i in range(400)]
    ratios = secrets.learn_ratios(spark.createDataFrame(learned, "doc_id long, text string"))
    # Held back from training.
    rows = [(i, f"see {key(16)} here") for i in range(200)] + [(1000 + i, f"see {word()} here") for i in range(200)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), ratios)
    hits = {r.doc_id for r in found.where(F.size("spans") > 0).collect()}
    assert len([i for i in hits if i < 1000]) >= 180
    assert not [i for i in hits if i >= 1000]


def test_a_hot_pair_of_lines_can_be_split(spark):
    rows = [(i, f"the same first line\nthe same second line\nthen {i}\nand {i}") for i in range(300)]
    found = line_dedup.repeated_pairs(spark.createDataFrame(rows, "doc_id long, text string"))
    assert len(found.collect()) == 299
    # Adaptive execution splits joins of two tables, not those with an aggregate on their key.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and "Aggregate" not in plan


@pytest.fixture()
def tables(spark, scratch):
    rng = random.Random(2)
    words = ["river", "stone", "cloud", "market", "window", "garden", "letter", "number", "silver", "winter", "planet", "bridge"]
    new = lambda n: " ".join(rng.choices(words, k=n))
    question = new(30)
    shared = "\n".join([new(12), new(12), new(12)])
    texts = [new(60) for _ in range(20)] + [f"{new(40)}\n{shared}\n{new(40)}" for _ in range(5)]
    copy = new(80)
    texts += [copy, copy, f"{new(30)} {question} {new(30)}", None, "", "12 34 !", new(9000)]
    rows = [(i, t, "en", "web", i, 0.5, "x", "k", 1) for i, t in enumerate(texts)]
    rows += [rows[0], (None, new(50), None, None, None, None, None, None, None)]
    names = "doc_id long, text string, lang string, source string, n_chars long, score double, lang_pred string, key string, `place` int"
    spark.createDataFrame(rows, names).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, question), (2, None), (None, "y")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch, rows


def test_pipeline_with_clashing_columns_and_odd_rows(spark, tables):
    import corpus_pipeline

    folder, rows = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = [docs.count()]
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns
        found.write.parquet(f"{folder}/stage-{i}")
        docs = spark.read.parquet(f"{folder}/stage-{i}")
        left.append(docs.count())
    # Without letters: 3.  No line stage removes rows.  One copy each of two texts, then the leak.
    assert left == [len(rows), len(rows) - 3, len(rows) - 3, len(rows) - 5, len(rows) - 6]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.collect()}
