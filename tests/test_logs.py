import datetime

from pyspark.sql import functions as F

from linestats.operators import logs as LG

# Invented log lines for the test.
LINES = [
    (1, 'h1 - - "GET /a" 200 10'),
    (2, 'h1 - - "GET /b" 304 -'),
    (3, 'h1 - - "GET /c" 200 7'),
    (4, "h2  7"),
    (5, "h3 5"),
    (6, "h4 x 5 "),
    (7, " h5 x 5"),
    (8, "h6 x abc"),
    (9, "h7 x +12\r"),
    (10, "h7 x -7"),
    (11, "h8 x ٣٤"),
    (12, "h9 x 2147483648"),
    (13, "h9 x 99999999999999999999"),
    (14, "h9 x 12k"),
    (15, "h9 x 1.5"),
    (16, ""),
    (17, "-"),
    (18, "# comment line"),
    (19, "h10\tx 5 6"),
    (20, "h11 a\rb 5"),
    (21, 'h12 - - [01/Mar/2026:23:30:00 -0100] "GET /" 200 3 "-" "agent/1.0"'),
    (1, 'h1 - - "GET /a" 200 10'),
]


def _df(spark):
    return spark.createDataFrame(LINES, "line_id long, value string")


def test_classify_lines(spark):
    got = {r.line_id: (r.host, r.bytes, r.status) for r in LG.classify_lines(_df(spark), keep=["line_id"]).collect()}
    assert got[1] == ("h1", 10, "ok")
    assert got[2] == ("h1", 0, "ok")
    assert got[4] == ("h2", 7, "ok")
    assert got[5][2] == "no_match"
    assert got[6][2] == "no_match"
    assert got[7][2] == "no_match"
    assert got[8] == ("h6", None, "bad_bytes")
    assert got[9] == ("h7", 12, "ok")
    assert got[10] == ("h7", -7, "ok")
    assert got[11] == ("h8", 34, "ok")
    assert got[12] == ("h9", 2147483648, "ok")
    assert got[13][2] == got[14][2] == got[15][2] == "bad_bytes"
    assert got[16][2] == got[17][2] == "no_match"
    assert got[18] == ("#", None, "bad_bytes")
    assert got[19][2] == "no_match"
    assert got[20][2] == "no_match"
    assert got[21] == ("h12", None, "bad_bytes")


def test_truncated_and_true_means(spark):
    good = LG.good_lines(_df(spark))
    means = {r.host: r.avg_bytes for r in LG.avg_bytes_per_host(good).collect()}
    assert means["h1"] == 5.0
    assert means["h2"] == 7.0
    assert means["h7"] == 2.0
    true = {r.host: r.avg_bytes for r in LG.avg_bytes_per_host(good, truncate=False).collect()}
    assert abs(true["h1"] - 17 / 3) < 1e-12
    sc = {r.host: (r.sum_bytes, r.n) for r in LG.host_sum_count(good).collect()}
    assert sc["h1"] == (17, 3)


def test_negative_truncation_toward_zero(spark):
    df = spark.createDataFrame([(1, "h x -7"), (2, "h x 0")], "line_id long, value string")
    assert LG.avg_bytes_per_host(LG.good_lines(df)).first().avg_bytes == -3.0


def test_rejected_and_ingest_cover_every_line_once(spark):
    df = spark.createDataFrame([(i, None, 0, v) for i, v in LINES], "line_id long, file string, line_no long, value string")
    ingested = LG.ingest_lines(df).collect()
    assert len(ingested) == len({i for i, _ in LINES})
    rejected = {r.line_id: r.reason for r in LG.rejected_lines(df).collect()}
    ok = {r.line_id for r in ingested if r.status == "ok"}
    assert set(rejected) | ok == {i for i, _ in LINES}
    assert not set(rejected) & ok


def test_day_of_request_time(spark):
    rows = [
        (1, "h [01/Mar/2026:23:30:00 -0100] x 5"),
        (2, "h [01/Mar/2026:00:30:00 +0100] x 5"),
        (3, "h [31/Feb/2026:00:00:00 +0000] x 5"),
        (4, "h [01/MAR/2026:00:00:00 +0000] x 5"),
        (5, "h no-time 5"),
        (6, "h [x] [02/Mar/2026:10:00:00 +0000] 5"),
    ]
    df = spark.createDataFrame(rows, "line_id long, value string")
    days = {r.line_id: r.day for r in LG.good_lines(df, with_day=True).collect()}
    assert days == {
        1: datetime.date(2026, 3, 2),
        2: datetime.date(2026, 2, 28),
        3: None,
        4: None,
        5: None,
        6: datetime.date(2026, 3, 2),
    }
