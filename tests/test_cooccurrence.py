import random
import re

import pytest
from pyspark.sql import functions as F

from linestats.functions.numbers import freq_of, round_freq
from linestats.operators import cooccurrence as C
from linestats.plans import jobs, queries


def _seqs(spark, seqs):
    return spark.createDataFrame([(i, s) for i, s in enumerate(seqs)], "id long, terms array<string>")


def brute_pairs(seq):
    out = []
    for i, t in enumerate(seq):
        for j in range(i + 1, len(seq)):
            if seq[j] == t:
                break
            out.append((i, j, t, seq[j]))
    return out


FIXTURE = [["A", "B", "C", "A", "D"], ["B", "B", "A", "C", "C"]]


def test_neighbor_pairs_fixture(spark):
    rows = C.neighbor_pairs(_seqs(spark, FIXTURE), keep=["id"]).collect()
    got = sorted((r.id, r.pos, r.npos, r.term, r.neighbor) for r in rows)
    want = sorted((k, *p) for k, s in enumerate(FIXTURE) for p in brute_pairs(s))
    assert got == want
    assert len(got) == 13
    first = [(t, n) for k, i, j, t, n in got if k == 0]
    assert sorted(first) == sorted([("A", "B"), ("A", "C"), ("B", "C"), ("B", "A"), ("B", "D"), ("C", "A"), ("C", "D"), ("A", "D")])


def test_relative_frequency_fixture(spark):
    counts = C.pair_counts(_seqs(spark, FIXTURE))
    rf = {(r.term, r.neighbor): (r.n, r.total, r.freq) for r in C.relative_frequency(counts).collect()}
    assert rf == {
        ("A", "B"): (1, 5, 0.2), ("A", "C"): (3, 5, 0.6), ("A", "D"): (1, 5, 0.2),
        ("B", "A"): (2, 6, 0.333), ("B", "C"): (3, 6, 0.5), ("B", "D"): (1, 6, 0.167),
        ("C", "A"): (1, 2, 0.5), ("C", "D"): (1, 2, 0.5),
    }
    totals = {r.term: r.total for r in C.term_totals(counts).collect()}
    assert totals == {"A": 5, "B": 6, "C": 2}


def test_stripes_agree_with_pairs(spark):
    df = _seqs(spark, FIXTURE)
    counts = C.pair_counts(df)
    stripes = {r.term: dict(r.stripe) for r in C.relative_frequency_stripes(counts).collect()}
    assert stripes == {
        "A": {"B": 0.2, "C": 0.6, "D": 0.2},
        "B": {"A": 0.333, "C": 0.5, "D": 0.167},
        "C": {"A": 0.5, "D": 0.5},
    }
    occ = C.occurrence_stripes(df, keep=["id"]).collect()
    got = sorted((r.id, r.pos, r.term, sorted(r.stripe.items())) for r in occ)
    assert got == sorted([
        (0, 0, "A", [("B", 1), ("C", 1)]), (0, 1, "B", [("A", 1), ("C", 1), ("D", 1)]),
        (0, 2, "C", [("A", 1), ("D", 1)]), (0, 3, "A", [("D", 1)]),
        (1, 1, "B", [("A", 1), ("C", 2)]), (1, 2, "A", [("C", 2)]),
    ])
    merged = {r.term: dict(r.stripe) for r in C.merge_stripes(C.occurrence_stripes(df)).collect()}
    folded = {r.term: dict(r.stripe) for r in C.pairs_to_stripes(counts).collect()}
    assert merged == folded


def test_edge_lines(spark):
    cases = {
        ("a", "!", "b"): {("a", "!"): 0.5, ("a", "b"): 0.5, ("!", "b"): 1.0},
        ("a", "*", "b"): {("a", "*"): 0.5, ("a", "b"): 0.5, ("*", "b"): 1.0},
        ("x", "y"): {("x", "y"): 1.0},
        ("a", "a", "a"): {},
    }
    for seq, want in cases.items():
        rf = C.relative_frequency(C.pair_counts(_seqs(spark, [list(seq)])))
        assert {(r.term, r.neighbor): r.freq for r in rf.collect()} == want


def test_random_sequences_against_brute_force(spark):
    rnd = random.Random(7)
    seqs = [[rnd.choice("abcdeAB*!é😀") for _ in range(rnd.randint(0, 30))] for _ in range(60)]
    counts = {(r.term, r.neighbor): r.n for r in C.pair_counts(_seqs(spark, seqs)).collect()}
    want = {}
    for s in seqs:
        for _, _, t, n in brute_pairs(s):
            want[(t, n)] = want.get((t, n), 0) + 1
    assert counts == want


def test_path_pair_counts_match_array_form(spark):
    """Sequences stored one element per row (with ties only between equal
    elements) give the same matrix as the array form."""
    rnd = random.Random(11)
    rows, seqs = [], []
    for sid in range(40):
        seq = [rnd.choice("pqrst") for _ in range(rnd.randint(1, 25))]
        seqs.append(seq)
        for pos, t in enumerate(seq):
            rows.append((sid, pos, t))
    rows.append((99, 0, None))  # a null element is left out
    ev = spark.createDataFrame(rows, "sid long, pos long, term string")
    got = {(r.term, r.neighbor): r.n for r in C.path_pair_counts(ev, ["sid"], F.col("pos"), F.col("term")).collect()}
    want = {(r.term, r.neighbor): r.n for r in C.pair_counts(_seqs(spark, seqs)).collect()}
    assert got == want


def test_freq_rounding_matches_formatter(spark):
    df = spark.range(1, 401).withColumnRenamed("id", "d").crossJoin(
        spark.range(1, 401).withColumnRenamed("id", "n")).where("n <= d")
    bad = df.where(freq_of(F.col("n"), F.col("d")) != round_freq(F.col("n") / F.col("d"))).count()
    assert bad == 0
    pts = spark.createDataFrame([(1, 80), (3, 80), (1, 16), (1, 2000), (1, 3), (1, 1)], "n long, d long")
    got = [r.f for r in pts.select(freq_of(F.col("n"), F.col("d")).alias("f")).collect()]
    assert got == [0.013, 0.037, 0.062, 0.0, 0.333, 1.0]


def test_totals_of_a_very_long_line_match_its_pairs(spark):
    from linestats.operators.cooccurrence import pair_counts, term_totals, window_totals

    rows = [(["a", "b", "a", "c", "b", "a"],), (["x"],), ([],), (None,), (["d", "d", "e"],)]
    df = spark.createDataFrame(rows, "terms array<string>")
    assert sorted(map(tuple, window_totals(df).collect())) == sorted(map(tuple, term_totals(pair_counts(df)).collect()))
    long = spark.createDataFrame([([f"t{i % 1000}" for i in range(100_000)],)], "terms array<string>")
    got = dict(map(tuple, window_totals(long).collect()))
    assert got["t0"] == 100_000 - 0 - 100 and got["t999"] == 100_000 - 999 - 100


def test_term_importance_is_the_fixed_point_of_the_walk(spark):
    import numpy as np

    found = C.term_importance(spark.createDataFrame([("A", "B", 1)], "term string, neighbor string, n long"))
    assert {r.term: round(r.score, 4) for r in found.collect()} == {"A": 0.3509, "B": 0.6491}
    rng = np.random.default_rng(5)
    n = rng.integers(0, 4, (30, 30)) * (rng.random((30, 30)) < 0.2)
    n[7] = 0  # a term without neighbours
    n[3, 7] = n[7, 7] + 5
    np.fill_diagonal(n, 0)
    rows = [(f"t{i}", f"t{j}", int(n[i, j])) for i in range(30) for j in range(30) if n[i, j]]
    used = sorted({int(t[1:]) for r in rows for t in r[:2]})
    n = n[np.ix_(used, used)].astype(float)
    total = n.sum(1, keepdims=True)
    walk = np.where(total > 0, n / np.maximum(total, 1), 1 / len(used))
    want = np.linalg.solve(np.eye(len(used)) - 0.85 * walk.T, np.full(len(used), 0.15 / len(used)))
    got = {r.term: r.score for r in C.term_importance(spark.createDataFrame(rows, "term string, neighbor string, n long")).collect()}
    assert len(got) == len(used)
    assert all(abs(got[f"t{t}"] / w - 1) < 1e-3 for t, w in zip(used, want))
    assert C.term_importance(spark.createDataFrame([], "term string, neighbor string, n long")).count() == 0


def test_counts_by_part_shuffle_terms_and_no_pairs(spark):
    rnd = random.Random(3)
    seqs = [[rnd.choice("abcdeAB*!é😀") * rnd.randint(1, 9) for _ in range(rnd.randint(0, 900))] for _ in range(8)]
    df = _seqs(spark, [*seqs, [], ["x"], None, ["y", "y"]])
    counts = C.pair_counts_by_part(df)
    want = {(r.term, r.neighbor): r.n for r in C.pair_counts(df).collect()}
    assert {(r.term, r.neighbor): r.n for r in counts.collect()} == want
    assert counts.select("term", "part").distinct().count() == len({t for t, _ in want}) > counts.select("part").distinct().count() > 1
    # Folded, ranked and cut by term, the pairs stay in the tasks that counted them.
    for found in (counts.select("*"), C.pairs_to_stripes(counts), C.top_neighbors(counts), C.stripe_segments(counts)):
        assert found._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    plain = C.pair_counts(df)
    got = {(r.term, r.segment): (r.total, dict(r.stripe)) for r in C.stripe_segments(counts, 7).collect()}
    assert got == {(r.term, r.segment): (r.total, dict(r.stripe)) for r in C.stripe_segments(plain, 7).collect()}
    assert sorted(C.top_neighbors(counts, 3).collect()) == sorted(C.top_neighbors(plain, 3).collect())


def test_many_parts_are_counted_in_passes_over_few_copies(spark, monkeypatch):
    rnd = random.Random(4)
    df = _seqs(spark, [[f"t{int(rnd.paretovariate(0.7))}" for _ in range(rnd.randint(0, 90))] for _ in range(60)])
    monkeypatch.setattr(C, "PAIRS_PER_PART", 2_000)
    tasks = C._number_of_parts(df, "terms")
    assert tasks > 3 * C.FEW_PARTS
    plain = C.pair_counts(df)
    counts = C.pair_counts_by_part(df)
    assert sorted(counts.drop("part").collect()) == sorted(plain.collect())
    assert counts.select("part").distinct().count() <= C.FEW_PARTS
    maps = C.pair_counts_by_part(df, fold=C.pairs_to_stripes)
    assert {r.term: r.stripe for r in maps.collect()} == {r.term: r.stripe for r in C.pairs_to_stripes(plain).collect()}
    # All passes read the same shuffled rows, and folding shuffles nothing.
    plan = maps._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    # A reused exchange is printed with the one that it reuses.
    passes = -(-tasks // C.FEW_PARTS)
    assert (plan.count("ReusedExchange"), plan.count(" Exchange ")) == (passes - 1, passes)


def test_frequent_pairs_leave_rare_terms_out_first(spark, monkeypatch):
    rnd = random.Random(6)
    seqs = [[f"t{int(rnd.paretovariate(0.8))}" for _ in range(rnd.randint(0, 40))] for _ in range(80)]
    df = _seqs(spark, [*seqs, None, ["x"] * 500, ["y", "y", "z"]])
    counts = {(r.term, r.neighbor): r.n for r in C.pair_counts(df).collect()}
    read, count = [], C.pair_counts_by_part
    monkeypatch.setattr(C, "pair_counts_by_part", lambda df: read.append(df) or count(df))
    found = {(r.term, r.neighbor): r.n for r in C.frequent_pairs(df, one_in=200).collect()}
    assert found == {p: n for p, n in counts.items() if n * 200 >= sum(counts.values())} != {}
    left = {t for r in read[0].where("terms is not null").collect() for t in r.terms}
    assert {t for p in found for t in p} <= left and len(left) < len({t for s in seqs for t in s}) / 2
    assert C.frequent_pairs(_seqs(spark, [["x"], []])).count() == 0


def _assert_only_terms_are_shuffled(found):
    assert len(found.collect()) > 0
    plan = found._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    # One shuffle, of terms, to few parts; all passes read it.
    assert plan.count(" Exchange ") - plan.count("ReusedExchange") == 1
    assert "ReusedExchange" in plan
    assert all(int(parts) <= C.FEW_PARTS for parts in re.findall(r"direct_shuffle_partition_id\S+ (\d+)", plan))


def _write_lines(spark, folder):
    rnd = random.Random(8)
    rows = [("f", i, i, " ".join(f"t{int(rnd.paretovariate(0.7))}" for _ in range(90))) for i in range(40)]
    spark.createDataFrame(rows, "file string, line_id long, line_no long, value string").write.parquet(f"{folder}/text_lines.parquet")


@pytest.mark.parametrize("query", ["co_count_stripes", "stripe_segments", "top_pairs_per_term"])
def test_what_is_made_of_each_term_shuffles_no_pairs(spark, scratch, monkeypatch, query):
    monkeypatch.setattr(C, "PAIRS_PER_PART", 5_000)
    _write_lines(spark, scratch)
    _assert_only_terms_are_shuffled(getattr(queries, query)(spark, scratch))


def test_rows_of_the_stripes_job_shuffle_no_pairs(spark, scratch, monkeypatch):
    monkeypatch.setattr(C, "PAIRS_PER_PART", 5_000)
    _write_lines(spark, scratch)
    _assert_only_terms_are_shuffled(jobs.stripes_rows(spark.read.parquet(f"{scratch}/text_lines.parquet")))
