"""Batch jobs: read lines, compute, write sorted key/value text outputs.

Each job materializes its result once as a Parquet table in its work folder
(below the shared checkpoint folder), renders the text output from that table
and returns the table, so the computation is not repeated by later readers.
Text outputs replace earlier output at their path and refuse a path that
overlaps the job's input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linestats.functions import logs as LF
from linestats.functions.numbers import java_double_string
from linestats.functions.ordering import utf16_key
from linestats.operators import cooccurrence as C
from linestats.operators import logs as LG
from linestats.operators import text as TX
from linestats.operators import visits as V
from linestats.plans import render as R
from linestats.session import new_run_dir
from linestats.sources.replace import replace_output
from linestats.sources.text_files import list_text_files, read_lines
from linestats.sources.text_output import check_output_path, write_sorted_lines


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def word_count_job(lines: DataFrame, output: str, workdir: str, col: str = "value") -> DataFrame:
    """Whitespace-token counts, written as ``word<TAB>n`` lines sorted by word
    (UTF-16 order).  Returns ``word``, ``n``."""
    check_output_path(lines, output)
    counts = materialize(TX.word_count(lines, col), f"{workdir}/word_counts")
    write_sorted_lines(
        counts, R.kv_line(F.col("word"), F.col("n")), output, [utf16_key(F.col("word"))],
        guard_inputs=lines,
    )
    return counts


def clean_word_count_job(
    lines: DataFrame, output: str, workdir: str, col: str = "value"
) -> DataFrame:
    """Clean-word counts, written as ``word<TAB>n`` lines sorted by word."""
    check_output_path(lines, output)
    counts = materialize(TX.clean_word_count(lines, col), f"{workdir}/clean_word_counts")
    write_sorted_lines(
        counts, R.kv_line(F.col("word"), F.col("n")), output, [utf16_key(F.col("word"))],
        guard_inputs=lines,
    )
    return counts


def avg_bytes_per_host_job(
    log_lines: DataFrame, output: str, quarantine: str, workdir: str, truncate: bool = True
) -> DataFrame:
    """Mean bytes per host from raw lines (``line_id``, ``value``).

    Bad lines are written to ``quarantine`` (``line_id``, ``value``, ``reason``)
    instead of failing the job; a redelivered line counts once.  The output is
    ``host<TAB>mean`` lines sorted by host.  Returns ``host``, ``avg_bytes``.
    """
    check_output_path(log_lines, output)
    check_output_path(log_lines, quarantine)
    good, bad = LG.split_parsed(materialize(LG.parsed_lines(log_lines), f"{workdir}/parsed_lines"))
    bad.write.mode("overwrite").parquet(quarantine)
    means = materialize(LG.avg_bytes_per_host(good, truncate=truncate), f"{workdir}/host_means")
    write_sorted_lines(
        means, R.kv_line(F.col("host"), java_double_string(F.col("avg_bytes"))), output, [utf16_key(F.col("host"))],
        guard_inputs=log_lines,
    )
    return means


def text_pair_counts(
    lines: DataFrame, col: str = "value", fold: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """The co-occurrence matrix of all lines (``part, term, neighbor, n``), or what ``fold``
    makes of the pairs of each term."""
    return C.pair_counts_by_part(TX.term_sequences(lines, col, drop_empty=False), fold=fold)


def relative_frequency_staged(counts: DataFrame, workdir: str) -> DataFrame:
    """Relative frequencies from a pair-count matrix that is written once to
    ``workdir`` first, so the expensive pair explosion is not computed again
    for the marginals."""
    return C.relative_frequency(materialize(counts, f"{workdir}/pair_counts"))


def text_relative_frequency(lines: DataFrame, col: str = "value") -> DataFrame:
    """``term, neighbor, n, total, freq`` over all lines.

    The marginals come from a second, cheap pass over the term windows
    (no pair explosion), joined to the matrix on ``term``.
    """
    seqs = TX.term_sequences(lines, col, drop_empty=False)
    return C.relative_frequency(C.pair_counts_by_part(seqs), C.window_totals(seqs))


def pairs_rows(lines: DataFrame, col: str = "value") -> DataFrame:
    """``term, neighbor, n, total, freq, bucket`` over all lines."""
    rf = text_relative_frequency(lines, col)
    return rf.withColumn("bucket", R.bucket_of(F.col("term")))


def pairs_relative_frequency_job(
    lines: DataFrame, output: str, workdir: str, col: str = "value"
) -> DataFrame:
    """Relative frequency of every neighbour pair, written in two buckets of
    ``(term, neighbor)<TAB>freq`` lines, each sorted by term then neighbor."""
    check_output_path(lines, output)
    rows = materialize(pairs_rows(lines, col), f"{workdir}/pairs")
    write_sorted_lines(
        rows,
        R.pair_line(F.col("term"), F.col("neighbor"), F.col("freq")),
        output,
        [utf16_key(F.col("term")), utf16_key(F.col("neighbor"))],
        bucket=F.col("bucket"),
        guard_inputs=lines,
    )
    return rows


def stripes_rows(lines: DataFrame, col: str = "value") -> DataFrame:
    """``term, total, stripe, bucket`` over all lines."""
    st = text_pair_counts(lines, col, C.relative_frequency_stripes)
    return st.withColumn("bucket", R.bucket_of(F.col("term")))


def stripes_relative_frequency_job(
    lines: DataFrame, output: str, workdir: str, col: str = "value"
) -> DataFrame:
    """Per-term neighbour frequency maps, written in two buckets of
    ``term<TAB>{neighbor=freq, ...}`` lines sorted by term."""
    check_output_path(lines, output)
    rows = materialize(stripes_rows(lines, col), f"{workdir}/stripes")
    write_sorted_lines(
        rows,
        R.stripe_line(F.col("term"), F.col("stripe")),
        output,
        [utf16_key(F.col("term"))],
        bucket=F.col("bucket"),
        guard_inputs=lines,
    )
    return rows


def access_log_ingest_job(log_lines: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Write the typed line table (one row per ``line_id``) and the quarantine
    of lines that are not 'ok'.  A rerun replaces both."""
    check_output_path(log_lines, table)
    check_output_path(log_lines, quarantine)
    work = new_run_dir(log_lines.sparkSession, "parsed_log_lines")
    parsed = materialize(LG.parsed_lines(log_lines), work)
    LG.split_parsed(parsed)[1].write.mode("overwrite").parquet(quarantine)
    return materialize(parsed.drop("value"), table)


class BadByteCount(ValueError):
    """A strict load met a line whose byte count is not a number."""


def strict_log_load_job(log_lines: DataFrame, table: str, workdir: str, strict: bool = False) -> DataFrame:
    """Load hourly deliveries of log lines all or nothing into ``table`` (``host``, ``bytes``).

    A delivery is what a ``file`` got in one UTC hour of ``arrived``.  A bad byte
    count fails its whole delivery, of which nothing is written; with ``strict`` it
    raises :class:`BadByteCount` before anything is written to ``table``.  A rerun replaces
    the table.  Returns one row per delivery, see :func:`linestats.operators.logs.deliveries`.
    """
    check_output_path(log_lines, table)
    check_output_path(log_lines, workdir)
    seconds = F.unix_timestamp("arrived")
    timed = log_lines.withColumn("hour", F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600))))
    lines = LG.classify_lines(timed, keep=["line_id", "file", "line_no", "hour"]).drop("middle")
    lines = materialize(LG.once_per_line(lines), f"{workdir}/parsed_lines")
    found = materialize(LG.deliveries(lines), f"{workdir}/deliveries")
    if strict:
        failed = found.where(~F.col("loaded")).select("file", "hour", "bad_line_id").first()
        if failed is not None:
            raise BadByteCount(f"line {failed.bad_line_id} of {failed.file!r}, delivered in the hour of {failed.hour}")
    good = lines.where(F.col("status") == LF.STATUS_OK)
    loaded = good.join(found.where("loaded").select("file", "hour"), ["file", "hour"], "left_semi")
    loaded.select("host", "bytes").write.mode("overwrite").parquet(table)
    return found


def word_count_refresh_job(stored: DataFrame, lines: DataFrame, table: str) -> DataFrame:
    """Write the per-file word counts of ``stored``, brought up to date for the files of
    ``lines``, to ``table``, which must be another one than ``stored`` is read from."""
    check_output_path(stored, table)
    check_output_path(lines, table)
    return materialize(TX.replace_word_counts(stored, lines), table)


def host_day_summary_job(log_lines: DataFrame, table: str) -> DataFrame:
    """Write ``host, day, sum_bytes, n`` over distinct good lines; a rerun
    replaces the table."""
    check_output_path(log_lines, table)
    return materialize(LG.host_day_summary(log_lines), table)


def publish(report: DataFrame, target: str) -> DataFrame:
    """Put ``report`` in the place of the table at ``target``, once it is complete.

    A job that dies while writing leaves the earlier table as it was; read it through
    :func:`linestats.sources.replace.current_output`.  Returns the table read back.
    """
    check_output_path(report, target)
    replace_output(report.sparkSession, target, report.write.parquet)
    return report.sparkSession.read.schema(report.schema).parquet(target)


def web_traffic_report_job(log_lines: DataFrame, target: str) -> DataFrame:
    """Publish requests, hosts, errors and bytes per day and page at ``target``."""
    return publish(LG.page_traffic(log_lines), target)


def click_sessions_job(events: DataFrame, table: str) -> DataFrame:
    """Write every event with its ``session_no`` to ``table``; returns one row per session."""
    columns = ["actor_id", "ts", "event_id", "term"]
    distinct = events.select(*columns).where(F.col("term").isNotNull()).distinct()
    return V.session_summary(publish(V.number_sessions(distinct), table))


def text_folder_intake_job(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read all text files below ``folder`` into ``table`` (``source``, ``value``).

    Returns ``source, lines, chars`` for every file that is there, whatever its name, and
    also if it is empty.  A file that can't be read stops the job with its name.
    """
    lines = publish(read_lines(spark, folder, base=folder), table)
    found = lines.groupBy("source").agg(F.count(F.lit(1)).alias("lines"), F.sum(F.length("value")).alias("chars"))
    files = spark.createDataFrame([(f.path,) for f in list_text_files(spark, folder)], "source string")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("lines", "chars")]
    return files.join(found, "source", "left").select("source", *counts)
