"""What the jobs write: lines, order, buckets, quarantine, and replacement on a rerun."""

import datetime
import os

import pytest

from linestats.operators import logs as LG
from linestats.plans import jobs as J

# Made-up log lines; the second is delivered twice.
LOG = [
    (1, "a.log", 1, 'h2 - - [01/Mar/2026:10:00:00 +0000] "GET /" 200 17'),
    (2, "a.log", 2, 'h1 - - [01/Mar/2026:10:00:01 +0000] "GET /" 200 5'),
    (2, "a.log", 2, 'h1 - - [01/Mar/2026:10:00:01 +0000] "GET /" 200 5'),
    (3, "a.log", 3, 'h1 - - [01/Mar/2026:10:00:02 +0000] "GET /" 304 -'),
    (4, "a.log", 4, "h1 x 12k"),
    (5, "a.log", 5, ""),
]
LOG_SCHEMA = "line_id long, file string, line_no long, value string"


def written(folder):
    lines = []
    for part in sorted(p for p in os.listdir(folder) if p.startswith("part-")):
        with open(os.path.join(folder, part), encoding="utf-8") as f:
            lines += f.read().splitlines()
    return lines


@pytest.fixture()
def paths(scratch):
    return [os.path.join(scratch, x) for x in ("out", "work", "quarantine")]


def test_word_count_files(spark, paths):
    out, work, _ = paths
    for text, want in [("b B b", ["B\t1", "b\t2"]), ("a", ["a\t1"])]:
        J.word_count_job(spark.createDataFrame([(text,), (None,)], "value string"), out, work)
        assert written(out) == want
        J.clean_word_count_job(spark.createDataFrame([(text,)], "value string"), out + "-clean", work)
    assert written(out + "-clean") == ["a\t1"]


def test_host_means_and_quarantine(spark, paths):
    out, work, quarantine = paths
    logs = spark.createDataFrame(LOG, LOG_SCHEMA)
    for _ in range(2):
        J.avg_bytes_per_host_job(logs, out, quarantine, work)
        assert written(out) == ["h1\t2.0", "h2\t17.0"]
        bad = spark.read.parquet(quarantine).select("line_id", "value", "reason").collect()
        assert sorted(map(tuple, bad)) == [(4, "h1 x 12k", "bad_bytes"), (5, "", "no_match")]


def test_ingested_lines_and_summary(spark, paths):
    table, summary, quarantine = paths
    logs = spark.createDataFrame(LOG, LOG_SCHEMA)
    for _ in range(2):
        J.access_log_ingest_job(logs, table, quarantine)
        J.host_day_summary_job(logs, summary)
    rows = spark.read.parquet(table).select("line_id", "host", "bytes", "status").collect()
    assert sorted(map(tuple, rows)) == [
        (1, "h2", 17, "ok"), (2, "h1", 5, "ok"), (3, "h1", 0, "ok"), (4, "h1", None, "bad_bytes"),
        (5, None, None, "no_match"),
    ]
    assert spark.read.parquet(quarantine).count() == 2
    day = datetime.date(2026, 3, 1)
    assert sorted(map(tuple, spark.read.parquet(summary).collect())) == [("h1", day, 5, 2), ("h2", day, 17, 1)]


def test_relative_frequency_buckets(spark, paths):
    out, work, _ = paths
    lines = spark.createDataFrame([("A C A D",)], "value string")
    for _ in range(2):
        J.pairs_relative_frequency_job(lines, out, work)
        J.stripes_relative_frequency_job(lines, out + "-stripes", work)
    assert written(f"{out}/bucket=0") == ["(A, C)\t0.5", "(A, D)\t0.5"]
    assert written(f"{out}/bucket=1") == ["(C, A)\t0.5", "(C, D)\t0.5"]
    assert len(written(f"{out}-stripes/bucket=0")) == len(written(f"{out}-stripes/bucket=1")) == 1


def test_strict_load(spark, paths):
    table, work, _ = paths
    hours = {1: 10, 2: 10, 3: 11, 4: 11, 5: 10}
    rows = [(*r, datetime.datetime(2026, 3, 1, hours[r[0]], 59)) for r in LOG]
    logs = spark.createDataFrame(rows, LOG_SCHEMA + ", arrived timestamp")
    with pytest.raises(J.BadByteCount, match="line 4"):
        J.strict_log_load_job(logs, table, work, strict=True)
    assert not os.path.exists(table)
    for _ in range(2):
        found = J.strict_log_load_job(logs, table, work).orderBy("hour").drop("file", "hour").collect()
        assert list(map(tuple, found)) == [(True, 2, 22, None), (False, 0, 0, 4)]
        assert sorted(map(tuple, spark.read.parquet(table).collect())) == [("h1", 5), ("h2", 17)]


def test_byte_quantiles_lie_within_one_percent_in_rank(spark):
    values = [(i * 7919) % 10007 for i in range(10007)]
    lines = spark.createDataFrame([("big", v) for v in values] + [("one", 3)], "host string, bytes long")
    found = {r.host: r for r in LG.byte_quantiles(lines.repartition(4)).collect()}
    assert tuple(found["one"]) == ("one", 1, 3, 3, 3)
    for q, name in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
        v = found["big"][name]
        assert sum(x < v for x in values) <= (q + 0.01) * len(values)
        assert sum(x <= v for x in values) >= (q - 0.01) * len(values)
