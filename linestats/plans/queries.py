"""Named queries over a folder of Parquet tables.

Every function takes ``(spark, base_dir)`` where ``base_dir`` holds the tables
(``text_lines``, ``log_lines``, ``term_events``, ``int_sequences``,
``host_summaries``, ``word_tallies``, ``documents``) and returns a DataFrame.
Jobs that also write outputs do so below the session's checkpoint folder, in a
fresh folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linestats.functions import text as TF
from linestats.functions.numbers import java_double_string
from linestats.operators import cooccurrence as C
from linestats.operators import logs as LG
from linestats.operators import sequences as SQ
from linestats.operators import sketches as SK
from linestats.operators import text as TX
from linestats.operators import upsert as UP
from linestats.operators import visits as V
from linestats.plans import jobs as J
from linestats.session import new_run_dir, staged
from linestats.sources.tables import read_table


def _text_lines(spark, base_dir):
    return read_table(spark, base_dir, "text_lines")


def _log_lines(spark, base_dir):
    return read_table(spark, base_dir, "log_lines")


def _pieces(spark, base_dir):
    return TX.term_sequences(_text_lines(spark, base_dir), keep=["line_id"])


def _text_pair_counts(spark, base_dir, fold=None):
    return J.text_pair_counts(_text_lines(spark, base_dir), fold=fold)


# ---------------------------------------------------------------- text lines


def tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every whitespace token of every text line: ``line_id``, ``word``."""
    return TX.tokenize(_text_lines(spark, base_dir), keep=["line_id"])


def term_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered term arrays per physical line: ``line_id``, ``piece``, ``terms``."""
    return _pieces(spark, base_dir)


def clean_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean lower-case words of every text line: ``line_id``, ``word``."""
    return TX.clean_words(_text_lines(spark, base_dir), keep=["line_id"])


def word_count_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean-word counts per file: ``file``, ``word``, ``n``."""
    return TX.clean_word_count_by(_text_lines(spark, base_dir), "file")


def word_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whitespace-token counts over all text lines, also written as sorted text."""
    run = new_run_dir(spark, "word_count_job")
    return J.word_count_job(_text_lines(spark, base_dir), f"{run}/output", run)


def clean_word_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean-word counts over all text lines, also written as sorted text."""
    run = new_run_dir(spark, "clean_word_count_job")
    return J.clean_word_count_job(_text_lines(spark, base_dir), f"{run}/output", run)


def neighbor_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every directed neighbour-pair occurrence with both positions."""
    return C.neighbor_pairs(_pieces(spark, base_dir), keep=["line_id", "piece"]).select(
        "line_id", "piece", "pos", "npos", "term", "neighbor"
    )


def pair_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sparse directed co-occurrence matrix: ``term``, ``neighbor``, ``n``."""
    return _text_pair_counts(spark, base_dir).drop("part")


def term_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row marginals of the co-occurrence matrix: ``term``, ``total`` (summed
    window lengths, without exploding the pairs)."""
    seqs = TX.term_sequences(_text_lines(spark, base_dir), drop_empty=False)
    return C.window_totals(seqs)


def occurrence_stripes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neighbour-count map per term occurrence."""
    return C.occurrence_stripes(_pieces(spark, base_dir), keep=["line_id", "piece"]).select(
        "line_id", "piece", "pos", "term", "stripe"
    )


def co_count_stripes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One neighbour-count map per term: ``term``, ``stripe``."""
    return _text_pair_counts(spark, base_dir, C.pairs_to_stripes)


def pairs_relative_frequency_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relative frequency of every neighbour pair, also written as two sorted buckets."""
    run = new_run_dir(spark, "pairs_relative_frequency_job")
    rows = J.pairs_relative_frequency_job(_text_lines(spark, base_dir), f"{run}/output", run)
    return rows.select("term", "neighbor", "n", "total", "freq", "bucket")


def stripes_relative_frequency_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-term neighbour frequency maps, also written as two sorted buckets."""
    run = new_run_dir(spark, "stripes_relative_frequency_job")
    rows = J.stripes_relative_frequency_job(_text_lines(spark, base_dir), f"{run}/output", run)
    return rows.select("term", "total", "stripe", "bucket")


def frequent_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neighbour pairs holding at least 0.0001 of all pair occurrences.

    Counts here are exact (zero error), so the support cut-off alone meets the stated bounds.
    """
    seqs = TX.term_sequences(_text_lines(spark, base_dir), drop_empty=False)
    return C.frequent_pairs(seqs, one_in=10_000).withColumnRenamed("n", "est_n")


def heavy_hitter_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens holding at least 0.001 of all tokens, from a bounded-memory
    Misra-Gries summary with error at most 0.0005 of all tokens."""
    lines = _text_lines(spark, base_dir)
    hh = SK.heavy_hitters(lines, TF.whitespace_tokens(F.col("value")), support=0.001, eps=0.0005)
    return hh.select(F.col("item").alias("word"), "est_n")


def approx_distinct_words_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct tokens per file (HyperLogLog++, 1% standard error)."""
    lines = _text_lines(spark, base_dir)
    toks = lines.select("file", F.explode_outer(TF.whitespace_tokens(F.col("value"))).alias("word"))
    return SK.approx_distinct(toks, "file", F.col("word"), out="est_distinct")


def _stored_pair_counts(spark, base_dir, name):
    return J.materialize(pair_counts(spark, base_dir), new_run_dir(spark, name))


def top_pairs_per_term(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequent neighbours of each term, with their relative frequencies."""
    return _text_pair_counts(spark, base_dir, lambda counts: C.top_neighbors(counts, k=10))


def pair_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much more often than chance each directed neighbour pair occurs."""
    return C.pair_lift(_stored_pair_counts(spark, base_dir, "pair_lift"))


def file_word_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean words of each file, weighed against all other files (tf-idf)."""
    counts = J.materialize(word_count_by_file(spark, base_dir), new_run_dir(spark, "file_word_weights"))
    return TX.word_weights(counts)


# ---------------------------------------------------------------- access logs


def parse_access_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host and byte count of each distinct good line: ``line_id``, ``host``, ``bytes``."""
    return LG.good_lines(_log_lines(spark, base_dir))


def access_log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed, status-tagged line table, written with its quarantine."""
    run = new_run_dir(spark, "access_log_ingest")
    return J.access_log_ingest_job(_log_lines(spark, base_dir), f"{run}/lines", f"{run}/quarantine")


def rejected_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines the per-host mean cannot use, with the reason."""
    return LG.rejected_lines(_log_lines(spark, base_dir))


def host_sum_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mergeable ``sum_bytes`` and ``n`` per host over distinct good lines."""
    return LG.host_sum_count(LG.good_lines(_log_lines(spark, base_dir)))


def avg_bytes_per_host_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Truncated mean bytes per host, with quarantine and sorted text output."""
    run = new_run_dir(spark, "avg_bytes_per_host_job")
    return J.avg_bytes_per_host_job(
        _log_lines(spark, base_dir), f"{run}/output", f"{run}/quarantine", run
    )


def avg_bytes_per_host_true_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Untruncated mean bytes per host: ``host``, ``mean_bytes``."""
    means = LG.avg_bytes_per_host(LG.good_lines(_log_lines(spark, base_dir)), truncate=False)
    return means.select("host", F.col("avg_bytes").alias("mean_bytes"))


def host_day_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Byte sum and good-line count per host and UTC day, written as a table."""
    run = new_run_dir(spark, "host_day_summary_job")
    return J.host_day_summary_job(_log_lines(spark, base_dir), f"{run}/summary")


def approx_distinct_hosts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct hosts with good lines per log file.

    Repeated lines do not change a distinct count, so no de-duplication
    shuffle is needed; the HyperLogLog++ sketches merge map-side per file.
    """
    good = LG.parse_access_log(_log_lines(spark, base_dir), keep=["file"])
    return SK.approx_distinct(good, "file", F.col("host"), out="est_hosts")


def host_byte_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median, 95th and 99th percentile of response bytes per host, within 1% in rank."""
    return LG.byte_quantiles(LG.good_lines(_log_lines(spark, base_dir)))


def strict_log_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly deliveries of log lines, loaded all or nothing."""
    run = new_run_dir(spark, "strict_log_load")
    return J.strict_log_load_job(_log_lines(spark, base_dir), f"{run}/loaded", f"{run}/work")


def combined_host_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-host truncated means over raw lines plus earlier partial summaries."""
    fresh = LG.host_sum_count(LG.good_lines(_log_lines(spark, base_dir)))
    earlier = read_table(spark, base_dir, "host_summaries")
    return LG.combine_summaries([fresh, earlier], keys=["host"])


# ---------------------------------------------------------------- summaries


def _offer_twice(spark, store, rows, keys, values):
    """Apply the lower half of the batches, then offer every batch again: the
    second offer applies only the rest, which shows re-offers change nothing."""
    mid = rows.agg(F.percentile_approx("batch_id", 0.5).alias("m")).first()["m"]
    UP.apply_batches(spark, store, rows.where(F.col("batch_id") <= F.lit(mid)), keys, values)
    return UP.apply_batches(spark, store, rows, keys, values)


def host_summary_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exactly-once merge of daily host summary batches keyed by host and day."""
    store = new_run_dir(spark, "host_summary_upsert")
    rows = read_table(spark, base_dir, "host_summaries")
    out = _offer_twice(spark, store, rows, ["host", "day"], ["sum_bytes", "n"])
    return out.select("host", "day", "sum_bytes", "n", "batches", "last_batch_id")


def word_tally_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exactly-once merge of per-file word count batches keyed by source and word."""
    store = new_run_dir(spark, "word_tally_upsert")
    rows = read_table(spark, base_dir, "word_tallies")
    out = _offer_twice(spark, store, rows, ["source", "word"], ["n"])
    return out.select("source", "word", "n", "batches", "last_batch_id")


def word_count_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored per-file word counts, with those of files that were read again replaced."""
    tallies = read_table(spark, base_dir, "word_tallies")
    stored = tallies.groupBy("source", "word").agg(F.sum("n").cast("long").alias("n"))
    lines = _text_lines(spark, base_dir).withColumnRenamed("file", "source")
    return J.word_count_refresh_job(stored, lines, new_run_dir(spark, "word_count_refresh"))


# ---------------------------------------------------------------- sequences


def _int_sequences(spark, base_dir):
    return read_table(spark, base_dir, "int_sequences")


def _one_predicate(name):
    def query(spark: SparkSession, base_dir: str) -> DataFrame:
        return SQ.flag_sequences(
            _int_sequences(spark, base_dir), "a", [name], keep=["seq_id"], names={name: "ok"}
        )

    query.__name__ = name
    query.__doc__ = f"``seq_id``, ``ok``: the {name} predicate on every integer sequence."
    return query


has_no_multiples = _one_predicate("has_no_multiples")
presence_implies = _one_predicate("presence_implies")
never_both = _one_predicate("never_both")
run_latch = _one_predicate("run_latch")
multiples_of_first = _one_predicate("multiples_of_first")
alternates_parity = _one_predicate("alternates_parity")


def sequence_predicate_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """True, false and null counts of each of the six predicates."""
    names = list(SQ.S.PREDICATES)
    flags = SQ.flag_sequences(_int_sequences(spark, base_dir), "a", names)
    return SQ.predicate_summary(flags, names)


# ---------------------------------------------------------------- term events


def _distinct_events(spark, base_dir):
    return read_table(spark, base_dir, "term_events").dropDuplicates(["event_id"])


def _path_order():
    return F.struct(F.col("ts"), F.col("event_id"))


def _click_path_counts(spark, base_dir):
    ev = _distinct_events(spark, base_dir)
    return C.path_pair_counts(ev, ["actor_id"], _path_order(), F.col("term"))


def click_path_relative_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relative frequency of directed term pairs along actors' event paths."""
    run = new_run_dir(spark, "click_path_relative_frequency")
    return J.relative_frequency_staged(_click_path_counts(spark, base_dir), run)


def click_path_stripes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-term map of neighbour relative frequencies along event paths."""
    return C.relative_frequency_stripes(_click_path_counts(spark, base_dir))


def purchase_flag_latch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The zero-run latch over each actor's purchase flags in event order."""
    ev = _distinct_events(spark, base_dir)
    flags = ev.select(
        "actor_id", "ts", "event_id",
        F.when(F.col("term") == F.lit("purchase"), 1).otherwise(0).alias("flag"),
    )
    return SQ.ordered_latch(flags, ["actor_id"], ["ts", "event_id"], "flag")


# ---------------------------------------------------------------- documents


def _documents(spark, base_dir):
    return read_table(spark, base_dir, "documents")


def documents_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whitespace-token counts over all document texts."""
    return TX.word_count(_documents(spark, base_dir), col="text")


def documents_clean_word_count_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean-word counts per document source."""
    return TX.clean_word_count_by(_documents(spark, base_dir), "source", col="text")


def documents_relative_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neighbour-pair relative frequencies over all document texts."""
    return J.text_relative_frequency(_documents(spark, base_dir), col="text")


# ---------------------------------------------------------------- reports


def stripe_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neighbour frequencies of each term in numbered maps of 1,000 neighbours."""
    return _text_pair_counts(spark, base_dir, lambda counts: C.stripe_segments(counts, 1000))


def term_importance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How central each term is to the text lines, by a random walk along neighbour pairs."""
    return C.term_importance(staged(pair_counts(spark, base_dir), "pair-counts"))


def click_sessions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits of each actor, cut where 30 minutes pass without an event."""
    table = new_run_dir(spark, "click_sessions") + "/events"
    return J.click_sessions_job(read_table(spark, base_dir, "term_events"), table)


def web_traffic_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests, distinct hosts, failed requests and bytes per day and page."""
    return J.web_traffic_report_job(_log_lines(spark, base_dir), new_run_dir(spark, "web_traffic") + "/report")


def expired_store_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly versions of each log file, and which of them nobody needs who reads the
    files as of 2026-03-06 or later.  Nothing is removed."""
    seconds = F.unix_timestamp("arrived")
    hour = F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600))).alias("hour")
    return LG.mark_expired(_log_lines(spark, base_dir).select("file", hour).distinct(), "2026-03-06T00:00:00Z")
