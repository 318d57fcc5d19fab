import os
import random

from pyspark.sql import functions as F

from linestats.operators import sketches as SK
from linestats.operators import upsert as UP


def test_upsert_applies_each_batch_once(spark, scratch):
    rows = [
        (1, "h", "2026-03-01", 10, 2), (1, "g", "2026-03-01", 5, 1),
        (2, "h", "2026-03-01", 7, 1), (3, "h", "2026-03-02", 0, 0), (3, "H", "2026-03-01", 1, 1),
    ]
    df = spark.createDataFrame(rows, "batch_id long, host string, day string, sum_bytes long, n long").withColumn("day", F.to_date("day"))
    store = os.path.join(scratch, "store")
    UP.apply_batches(spark, store, df.where("batch_id = 1"), ["host", "day"], ["sum_bytes", "n"])
    UP.apply_batches(spark, store, df.where("batch_id <= 2"), ["host", "day"], ["sum_bytes", "n"])
    # A stop after writing the next version but before its commit marker: the
    # half-written version is ignored and rewritten.
    os.makedirs(os.path.join(store, "v=2", "table"))
    out = UP.apply_batches(spark, store, df, ["host", "day"], ["sum_bytes", "n"])
    again = UP.apply_batches(spark, store, df, ["host", "day"], ["sum_bytes", "n"])
    got = {(r.host, str(r.day)): (r.sum_bytes, r.n, r.batches, r.last_batch_id) for r in out.collect()}
    assert got == {
        ("h", "2026-03-01"): (17, 3, 2, 2), ("g", "2026-03-01"): (5, 1, 1, 1),
        ("h", "2026-03-02"): (0, 0, 1, 3), ("H", "2026-03-01"): (1, 1, 1, 3),
    }
    assert sorted(again.collect()) == sorted(out.collect())
    assert UP.current_version(spark, store) == 2


def test_heavy_hitters_bounds(spark):
    # Made-up Zipf-like words for the test.
    rnd = random.Random(1)
    vocab = [f"w{i}" for i in range(5000)]
    weights = [1.0 / (i + 1) for i in range(5000)]
    lines = [[w for w in rnd.choices(vocab, weights, k=rnd.randint(1, 60))] for _ in range(3000)]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "id long, words array<string>").repartition(6)
    est = {r.item: r.est_n for r in SK.heavy_hitters(df, F.col("words"), support=0.001, eps=0.0005).collect()}
    exact = {}
    for l in lines:
        for w in l:
            exact[w] = exact.get(w, 0) + 1
    n = sum(exact.values())
    for w, c in exact.items():
        if c >= 0.001 * n:
            assert w in est
        if c < 0.0005 * n:
            assert w not in est
    for w, e in est.items():
        assert 0 <= exact[w] - e <= 0.0005 * n


def test_approx_distinct_within_five_percent(spark):
    rows = [("f1", f"t{i % 3000}") for i in range(20000)] + [("f2", f"t{i}") for i in range(40)] + [("f3", None)]
    df = spark.createDataFrame(rows, "file string, word string")
    got = {r.file: r.est_distinct for r in SK.approx_distinct(df, "file", F.col("word")).collect()}
    assert abs(got["f1"] - 3000) <= 150
    assert abs(got["f2"] - 40) <= 2
    assert got["f3"] == 0


def test_another_bucket_count_keeps_every_row(spark, scratch):
    from linestats.operators.upsert import apply_batches

    first = spark.createDataFrame([(1, f"k{i}", 1) for i in range(200)], "batch_id long, k string, n long")
    second = spark.createDataFrame([(2, f"k{i}", 1) for i in range(10)], "batch_id long, k string, n long")
    apply_batches(spark, f"{scratch}/store", first, ["k"], ["n"], buckets=16)
    got = apply_batches(spark, f"{scratch}/store", second, ["k"], ["n"], buckets=5)
    assert got.count() == 200 and got.groupBy().sum("n").first()[0] == 210
