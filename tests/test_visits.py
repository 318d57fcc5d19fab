"""Frequent patterns and sessions on made-up events."""

import datetime
import itertools
import random

from linestats.operators import visits as V


def follows(path, pattern):
    steps = iter(path)
    return all(term in steps for term in pattern)


def test_patterns_equal_brute_force(spark):
    rng = random.Random(4)
    paths = [rng.choices(["a", "b", "A", " a"], [8, 4, 2, 1], k=rng.randint(5, 12)) for _ in range(24)]
    df = spark.createDataFrame([(p,) for p in paths], "terms array<string>")
    got = {tuple(r.pattern): r.actors for r in V.frequent_patterns(df, share=0.5).collect()}
    want = {}
    for size in range(1, 13):
        for pattern in itertools.product(["a", "b", "A", " a"], repeat=size):
            if (n := sum(follows(p, pattern) for p in paths)) * 2 >= len(paths):
                want[pattern] = n
        if not any(len(p) == size for p in want):
            break
    assert got == want and max(map(len, want)) > 2


def test_sessions_go_on_over_midnight_and_split_after_a_pause(spark):
    # Made-up times in minutes; 30 minutes are no pause yet.
    minutes = [1430, 1445, 1475, 1506, 3 * 1440, 3 * 1440 + 30, 3 * 1440 + 61]
    start = datetime.datetime(2026, 3, 1)
    rows = [(1, start + datetime.timedelta(minutes=m), i, "x") for i, m in enumerate(minutes)]
    df = spark.createDataFrame(rows, "actor_id long, ts timestamp, event_id long, term string")
    got = [r.session_no for r in V.number_sessions(df).orderBy("event_id").collect()]
    assert got == [1, 1, 1, 2, 3, 3, 4]
