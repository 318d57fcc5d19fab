import random

from pyspark.sql import functions as F

from linestats.functions.numbers import java_double_string
from linestats.operators import text as TX


def _lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, value string")


def test_whitespace_tokens_keep_case_and_punctuation(spark):
    df = _lines(spark, ["Dog dog dog.", "a--b", "x9 a_b U.S. ...", "a\x0bb", "  lead\ttab\fff\r\nx", "", "   ", None])
    words = sorted(r.word for r in TX.tokenize(df, keep=["line_id"]).collect())
    assert words == sorted(
        ["Dog", "dog", "dog.", "a--b", "x9", "a_b", "U.S.", "...", "a\x0bb", "lead", "tab", "ff", "x"]
    )


def test_no_break_space_belongs_to_token(spark):
    df = _lines(spark, ["a b c"])
    assert sorted(r.word for r in TX.tokenize(df).collect()) == ["a b", "c"]


def test_term_sequences_cut_pieces_at_line_breaks(spark):
    df = _lines(spark, [" a b ", "x\ny\r\nz\rw", "a\x0bb", "\n\nq", None, ""])
    rows = sorted((r.line_id, r.piece, list(r.terms)) for r in TX.term_sequences(df, keep=["line_id"]).collect())
    assert rows == [
        (0, 1, ["a", "b"]),
        (1, 1, ["x"]),
        (1, 2, ["y"]),
        (1, 3, ["z"]),
        (1, 4, ["w"]),
        (2, 1, ["a", "b"]),
        (3, 3, ["q"]),
    ]


def test_clean_words_rules(spark):
    df = _lines(spark, ["Dog dog dog.", "a--b", "x9 a_b U.S. ...", 'end". end."', "don't café", "& .", "a\x0bb", "", None])
    words = sorted(r.word for r in TX.clean_words(df).collect())
    assert words == sorted(["dog", "dog", "dog", "a", "b", "end", "dont", "caf", "", "", "a", "b"])


def test_word_count_and_by_source(spark):
    df = spark.createDataFrame(
        [("f1", "pat cat cat"), ("f2", "pat pat hat"), (None, "pat")], "source string, value string"
    )
    counts = {r.word: r.n for r in TX.clean_word_count(df).collect()}
    assert counts == {"pat": 4, "cat": 2, "hat": 1}
    by = {(r.source, r.word): r.n for r in TX.clean_word_count_by(df, "source").collect()}
    assert by == {("f1", "pat"): 1, ("f1", "cat"): 2, ("f2", "pat"): 2, ("f2", "hat"): 1, (None, "pat"): 1}
    summed = {}
    for (_, w), n in by.items():
        summed[w] = summed.get(w, 0) + n
    assert summed == counts
    ws = {r.word: r.n for r in TX.word_count(df).collect()}
    assert ws == {"pat": 4, "cat": 2, "hat": 1}


def test_files_read_again_replace_their_counts(spark):
    stored = spark.createDataFrame([("a", "old", 3), ("a", "cat", 9), ("b", "cat", 2), ("gone", "x", 1)], "source string, word string, n long")
    lines = spark.createDataFrame([("a", "Cat cat"), ("gone", None), ("new", "dog")], "source string, value string")
    want = [("a", "cat", 2, True), ("b", "cat", 2, False), ("new", "dog", 1, True)]
    once = TX.replace_word_counts(stored, lines)
    assert sorted(map(tuple, once.collect())) == want
    assert sorted(map(tuple, TX.replace_word_counts(once, lines).collect())) == want


def test_large_doubles_have_their_shortest_text(spark):
    rng = random.Random(5)
    values = [float(rng.randrange(2**53, 2**63) * rng.choice((1, -1))) for _ in range(5000)]
    values += [5.0, 0.333, 12345678.0, 1e16, 2.0**53, 2.0**63, 1e22]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", java_double_string(F.col("v")).alias("s"))
    for v, s in rows.collect():
        assert float(s) == v
        if abs(v) >= 2**53:
            digits = repr(v).lstrip("-").split("e")[0].removesuffix(".0").replace(".", "").rstrip("0")
            assert s.lstrip("-").split("E")[0].removesuffix(".0").replace(".", "").rstrip("0") == digits
    assert [r.s for r in rows.collect()][5000:5004] == ["5.0", "0.333", "1.2345678E7", "1.0E16"]
