"""Access-log parsing, status tagging and per-host byte statistics.

Redelivered lines repeat their ``line_id``.  Every operator that counts lines
first reduces the input to narrow parsed rows and only then removes repeated
``line_id`` values, so the de-duplication shuffle carries a few small columns,
not the raw text.  The shuffle is keyed by ``line_id``, which is uniform even
when one host writes a large share of the lines; per-host sums then use a
map-side partial aggregate, so a hot host costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linestats.functions import logs as L
from linestats.functions.numbers import truncated_mean
from linestats.operators.keyed import merge_means


def classify_lines(df: DataFrame, value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Parse every line: ``keep``, ``host``, ``bytes``, ``status`` and ``middle``.

    status is 'ok', 'bad_bytes' (the shape matches but the last field is not
    '-' or a signed 64-bit decimal; host set, bytes null) or 'no_match' (host
    and bytes null).
    """
    shape = L.LogShape(F.col(value))
    parts = df.select(
        *keep,
        F.coalesce(shape.matched, F.lit(False)).alias("__m"),
        shape.host.alias("__h"),
        shape.middle.alias("__mid"),
        shape.last.alias("__last"),
    )
    staged = parts.select(
        *keep,
        "__m",
        F.when(F.col("__m"), F.col("__h")).alias("host"),
        F.when(F.col("__m"), F.col("__mid")).alias("middle"),
        F.when(F.col("__m"), L.bytes_of(F.col("__last"))).alias("bytes"),
    )
    status = (
        F.when(~F.col("__m"), F.lit(L.STATUS_NO_MATCH))
        .when(F.col("bytes").isNull(), F.lit(L.STATUS_BAD_BYTES))
        .otherwise(F.lit(L.STATUS_OK))
    )
    return staged.select(*keep, "host", "bytes", status.alias("status"), "middle")


def parse_access_log(df: DataFrame, value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Good lines only: ``keep``, ``host``, ``bytes``; other lines are dropped."""
    c = classify_lines(df, value, keep)
    return c.where(F.col("status") == L.STATUS_OK).select(*keep, "host", "bytes")


def once_per_line(df: DataFrame) -> DataFrame:
    """Keep one row of each redelivered line.

    Redelivered lines are exact copies of their row, so their parsed rows are
    equal too and a plain ``distinct`` over the narrow parsed columns removes
    them.  Unlike ``dropDuplicates`` (a sort-based ``first`` aggregate over
    string columns) this is a hash aggregate with a map-side partial step.
    """
    return df.distinct()


def good_lines(log_lines: DataFrame, with_day: bool = False) -> DataFrame:
    """Distinct good lines of a ``line_id, value`` table: ``line_id``, ``host``,
    ``bytes`` and, with ``with_day``, ``day`` (UTC date of the request time)."""
    c = classify_lines(log_lines, keep=["line_id"]).where(F.col("status") == L.STATUS_OK)
    cols = ["line_id", "host", "bytes"]
    if with_day:
        c = c.withColumn("day", L.day_of_middle(F.col("middle")))
        cols.append("day")
    return once_per_line(c.select(*cols))


def host_sum_count(lines: DataFrame, keys: Sequence[str] = ("host",)) -> DataFrame:
    """Mergeable ``sum_bytes`` and ``n`` per ``keys`` over parsed good lines."""
    return lines.groupBy(*keys).agg(
        F.sum("bytes").cast("long").alias("sum_bytes"), F.count(F.lit(1)).alias("n")
    )


def avg_bytes_per_host(lines: DataFrame, truncate: bool = True) -> DataFrame:
    """``host``, ``avg_bytes``: mean response size per host over parsed good lines.

    ``truncate`` divides the integer sum by the count before widening, so the
    mean truncates toward zero (17 over 3 gives 5.0); otherwise the true mean.
    """
    s = host_sum_count(lines)
    if truncate:
        mean = truncated_mean(F.col("sum_bytes"), F.col("n"))
    else:
        mean = F.col("sum_bytes") / F.col("n")
    return s.select("host", mean.alias("avg_bytes"))


def ingest_lines(log_lines: DataFrame) -> DataFrame:
    """The typed line table: one row per ``line_id`` with ``file``, ``line_no``,
    ``host``, ``bytes`` and ``status``."""
    c = classify_lines(log_lines, keep=["line_id", "file", "line_no"])
    return once_per_line(c.select("line_id", "file", "line_no", "host", "bytes", "status"))


def parsed_lines(log_lines: DataFrame) -> DataFrame:
    """Every distinct line with its outcome: ``line_id``, ``file``, ``line_no`` (those
    the input has), ``host``, ``bytes``, ``status`` and ``value``.

    ``value`` is kept for lines that are not 'ok' only, so a table of these rows
    serves both the statistics and the quarantine without a second parse.
    """
    keep = [c for c in ("line_id", "file", "line_no") if c in log_lines.columns]
    c = classify_lines(log_lines, keep=[*keep, "value"])
    bad = F.when(F.col("status") != L.STATUS_OK, F.col("value"))
    return once_per_line(c.select(*keep, "host", "bytes", "status", bad.alias("value")))


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The good lines of a :func:`parsed_lines` table, and its quarantine in the
    form of :func:`rejected_lines`."""
    ids = [c for c in parsed.columns if c not in ("host", "bytes", "status", "value")]
    good = parsed.where(F.col("status") == L.STATUS_OK).select(*ids, "host", "bytes")
    bad = parsed.where(F.col("status") != L.STATUS_OK)
    return good, bad.select(*ids, "value", F.col("status").alias("reason"))


def byte_quantiles(lines: DataFrame, points: Sequence[float] = (0.5, 0.95, 0.99)) -> DataFrame:
    """``host``, ``n`` and one column per point (``p50``, ``p95``, ...): byte counts that
    occur among the host's good lines, at most 1% of ``n`` away in rank.

    The summaries behind them are of bounded size and merge map-side, so a host
    with many lines costs one small row per task.
    """
    found = lines.groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("bytes", list(points), 1000).alias("__q")
    )
    return found.select("host", "n", *[F.col("__q")[i].alias(f"p{round(p * 100)}") for i, p in enumerate(points)])


def deliveries(lines: DataFrame) -> DataFrame:
    """What an all-or-nothing load does with each delivery (``file`` and ``hour``).

    ``lines`` are distinct parsed lines.  One 'bad_bytes' line fails its delivery;
    'no_match' lines are skipped.  Columns: ``file``, ``hour``, ``loaded``, ``n``,
    ``sum_bytes`` (both 0 if nothing is loaded) and ``bad_line_id``, the first bad line.
    """
    ok = F.col("status") == L.STATUS_OK
    bad = F.when(F.col("status") == L.STATUS_BAD_BYTES, F.struct("line_no", "line_id"))
    found = lines.groupBy("file", "hour").agg(
        F.min(bad).alias("__bad"), F.count(F.when(ok, 1)).alias("__n"), F.sum(F.when(ok, F.col("bytes"))).alias("__s")
    )
    loaded = F.col("__bad").isNull()
    return found.select(
        "file", "hour", loaded.alias("loaded"),
        F.when(loaded, F.col("__n")).otherwise(0).cast("long").alias("n"),
        F.coalesce(F.when(loaded, F.col("__s")), F.lit(0)).cast("long").alias("sum_bytes"),
        F.col("__bad.line_id").alias("bad_line_id"),
    )


def rejected_lines(log_lines: DataFrame) -> DataFrame:
    """Lines the mean cannot use: ``line_id``, ``file``, ``line_no``, ``value``,
    ``reason`` ('no_match' or 'bad_bytes'), one row per ``line_id``.  Columns
    missing from the input are left out."""
    keep = [c for c in ("line_id", "file", "line_no") if c in log_lines.columns] + ["value"]
    c = classify_lines(log_lines, keep=keep)
    bad = c.where(F.col("status") != L.STATUS_OK)
    return once_per_line(bad.select(*keep, F.col("status").alias("reason")))


def host_day_summary(log_lines: DataFrame) -> DataFrame:
    """``host``, ``day``, ``sum_bytes``, ``n`` over distinct good lines."""
    return host_sum_count(good_lines(log_lines, with_day=True), keys=("host", "day"))


def combine_summaries(
    parts: Sequence[DataFrame], keys: Sequence[str] = ("host",), truncate: bool = True
) -> DataFrame:
    """Union ``keys, sum_bytes, n`` summaries from several sources and roll them
    up to ``keys, sum_bytes, n, mean_bytes``."""
    cols = [*keys, "sum_bytes", "n"]
    u = parts[0].select(*cols)
    for p in parts[1:]:
        u = u.unionByName(p.select(*cols))
    return merge_means(u, keys, truncate=truncate)


def page_traffic(log_lines: DataFrame) -> DataFrame:
    """``day, path, requests, hosts, errors, sum_bytes`` over distinct good lines.

    ``path`` is that of the request, without its query; null if the line has no request of
    three words.  ``errors`` counts status 400 to 599.  Lines are added up per host first,
    so a page that all hosts ask for is no more than one row per task and host.
    """
    c = classify_lines(log_lines, keep=["line_id"]).where(F.col("status") == L.STATUS_OK)
    lines = once_per_line(c.select(
        "line_id", "host", "bytes", L.day_of_middle(F.col("middle")).alias("day"),
        L.request_path(F.col("middle")).alias("path"), L.request_status(F.col("middle")).alias("code"),
    ))
    failed = F.count(F.when(F.col("code").between(400, 599), 1))
    by_host = lines.groupBy("day", "path", "host").agg(
        F.count(F.lit(1)).alias("n"), failed.alias("failed"), F.sum("bytes").alias("b")
    )
    return by_host.groupBy("day", "path").agg(
        F.sum("n").alias("requests"), F.count(F.lit(1)).alias("hosts"),
        F.sum("failed").alias("errors"), F.sum("b").cast("long").alias("sum_bytes"),
    )


def mark_expired(versions: DataFrame, readers_from: str, key: str = "file", since: str = "hour") -> DataFrame:
    """``versions`` (one row per ``key`` and start) with ``replaced``, when the next version
    of the key began, and ``expired``: no reader asks for a time before ``readers_from``
    (with its zone, as in ``2026-03-06T00:00:00Z``), and the version was replaced by then.
    The newest version never expires."""
    later = F.lead(since).over(Window.partitionBy(key).orderBy(since))
    found = versions.withColumn("replaced", later)
    limit = F.lit(readers_from).cast("timestamp")
    return found.withColumn("expired", F.coalesce(F.col("replaced") <= limit, F.lit(False)))
