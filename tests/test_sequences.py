import itertools
import random

from pyspark.sql import functions as F

from linestats.operators import sequences as SQ

NAMES = ["has_no_multiples", "presence_implies", "never_both", "run_latch", "multiples_of_first", "alternates_parity"]


def java_mod(x, y):
    r = abs(x) % abs(y)
    return -r if x < 0 else r


def plain(name, a):
    """Straightforward statements of each predicate."""
    if a is None:
        return None
    a = [x for x in a if x is not None]
    if name == "has_no_multiples":
        return not any(java_mod(x, d) == 0 for x in a for d in (6, 10, 15))
    if name == "presence_implies":
        return 4 not in a or 3 in a
    if name == "never_both":
        return not (3 in a and 4 in a)
    if name == "run_latch":
        s = 0
        for x in a:
            s = (s + 1) % 5 if x == 0 else (4 if s == 4 else 0)
        return s == 4
    if name == "multiples_of_first":
        if not a:
            return None
        f = a[0]
        if f == -1:
            return False
        return all(y > 0 and f != 0 and java_mod(y, f) == 0 for y in a[1:])
    if name == "alternates_parity":
        prev = -1
        for x in a:
            r = java_mod(x, 2)
            if r == prev:
                return False
            prev = r
        return True


def _flags(spark, arrays):
    df = spark.createDataFrame([(i, a) for i, a in enumerate(arrays)], "id long, a array<int>")
    return {r.id: r for r in SQ.flag_sequences(df, "a", NAMES, keep=["id"]).collect()}


VECTORS = {
    "has_no_multiples": ([[9, 7, 8, 125, 63, 41], []], [[9, 7, 10, 125, 63, 41], [0], [-6]]),
    "presence_implies": ([[7, 6, 2, 3, 1], [7, 6, 2, 3, 4], [7, 6, 2, 4, 3], [3, 4, 2, 3, 4, 7, 4], [1, 6, 2, 8, 2, 9], []], [[4], [7, 6, 2, 4, 1], [4, 4]]),
    "never_both": ([[7, 6, 2, 3, 1], [7, 6, 2, 4, 1], [1, 6, 2, 8, 2, 9], [4], []], [[3, 6, 2, 3, 4], [3, 4, 2, 3, 4, 7, 4], [4, 1, 3]]),
    "run_latch": ([[0, 0, 0, 0], [0, 0, 0, 1, 2, 3, 0, 0, 0, 0], [0, 0, 0, 1, 0, 0, 0, 0, 0, 1, 0, 0, 0, 0], [0, 0, 0, 0, 1], [0] * 9],
                  [[0, 0, 0, 0, 0, 1, 2, 0, 0, 0, 0, 0], [0, 0, 0], [1, 2, 3], [], [0, 0, 0, 0, 1, 0], [0, 0, 0, 0, 1, 0, 0, 0, 0]]),
    "multiples_of_first": ([[3, 6, 9, 12], [1, 2, 3, 4], [2, 2, 4, 6], [0], [-2, 4]], [[3, 15, -4, 21], [3, 6, 5, 9], [3, 6, 9, 0], [-1], [0, -5], [0, 5]]),
    "alternates_parity": ([[1, 2, 3, 4], [], [1, -1]], [[1, 3, 3, 4], [-3, 2]]),
}


def test_vectors(spark):
    for name, (trues, falses) in VECTORS.items():
        flags = _flags(spark, trues + falses)
        got = [flags[i][name] for i in range(len(trues) + len(falses))]
        assert got == [True] * len(trues) + [False] * len(falses), name


def test_nulls(spark):
    flags = _flags(spark, [None, [], [None, 4, None], [None]])
    assert all(flags[0][n] is None for n in NAMES)
    assert flags[1]["multiples_of_first"] is None
    assert flags[3]["multiples_of_first"] is None
    assert flags[2]["presence_implies"] is False


def test_exhaustive_short_arrays(spark):
    values = [0, 1, 2, 3, 4, -1, -3, 6, 2147483647, -2147483648]
    arrays = [list(p) for n in range(4) for p in itertools.product(values, repeat=n)]
    rnd = random.Random(3)
    arrays += [[rnd.choice([0, 0, 0, 1, 3, 4, -2]) for _ in range(rnd.randint(4, 40))] for _ in range(300)]
    flags = _flags(spark, arrays)
    for i, a in enumerate(arrays):
        for name in NAMES:
            assert flags[i][name] == plain(name, a), (name, a)


def test_ordered_latch_matches_array_fold(spark):
    rnd = random.Random(5)
    rows, want = [], {}
    for key in range(30):
        seq = [rnd.choice([0, 0, 0, 0, 1]) for _ in range(rnd.randint(1, 200))]
        want[key] = (len(seq), plain("run_latch", seq))
        rows += [(key, i, x) for i, x in enumerate(seq)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "k long, o long, x int").repartition(7)
    got = {r.k: (r.n_events, r.ok) for r in SQ.ordered_latch(df, ["k"], ["o"], "x").collect()}
    assert got == want


def test_predicate_summary_counts(spark):
    arrays = [[1, 2], [4], None, [], [0, 0, 0, 0]]
    df = spark.createDataFrame([(i, a) for i, a in enumerate(arrays)], "id long, a array<int>")
    summary = {r.predicate: (r.n_true, r.n_false, r.n_null) for r in SQ.predicate_summary(SQ.flag_sequences(df, "a", NAMES), NAMES).collect()}
    for name in NAMES:
        vals = [plain(name, a) for a in arrays]
        assert summary[name] == (vals.count(True), vals.count(False), vals.count(None))


def test_row_stored_predicates_match_array_predicates(spark):
    rnd = random.Random(13)
    rows, arrays = [], {}
    for key in range(80):
        n = rnd.randint(0, 12)
        seq = []
        for pos in range(n):
            x = rnd.choice([None, 0, 1, 2, 3, 4, -1, -3, 6, 10, 15, 5])
            rows.append((key, pos, x))
            seq.append(x)
        if n == 0:
            rows.append((key, 0, None))
        arrays[key] = seq
    df = spark.createDataFrame(rows, "k long, o long, x int").repartition(5)
    got = {r.k: r for r in SQ.ordered_sequence_predicates(df, ["k"], ["o"], "x").collect()}
    five = ["has_no_multiples", "presence_implies", "never_both", "multiples_of_first", "alternates_parity"]
    for key, seq in arrays.items():
        for name in five:
            assert got[key][name] == plain(name, seq), (name, seq)


def test_row_stored_predicates_equal_those_of_arrays(spark):
    import random

    from linestats.operators import sequences as SQ

    rng = random.Random(12)
    made = [[rng.choice([1, 2, 3, 4, 6, 8, 12, -1, 0, -4, 7, 2147483647, None]) for _ in range(rng.randint(1, 5))] for _ in range(400)]
    made += [[2] + [rng.choice([4, 6, 8, 10]) for _ in range(rng.randint(0, 900))] for _ in range(8)]  # spread over tasks
    made += [[5, 10, 35, 15], [0], [0, 5], [-1], [-2, 4], [None, None]]
    rows = [(k, i, x) for k, xs in enumerate(made) for i, x in enumerate(xs)]
    names = ["has_no_multiples", "presence_implies", "never_both", "multiples_of_first", "alternates_parity"]
    got = SQ.ordered_sequence_predicates(spark.createDataFrame(rows, "k long, i int, x int").repartition(6), ["k"], ["i"], "x")
    arrays = spark.createDataFrame(list(enumerate(made)), "k long, a array<int>")
    want = SQ.flag_sequences(arrays, "a", names, keep=["k"])
    assert sorted(map(tuple, got.select("k", *names).collect())) == sorted(map(tuple, want.collect()))
