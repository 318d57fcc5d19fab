"""Co-occurrence of terms in ordered sequences and relative frequencies.

The neighbours of the term ``t`` at position ``i`` of a sequence are the terms
at positions ``i+1 ..`` up to, not including, the next position holding ``t``
(or the end).  Pairs are directed, a term never pairs with itself and a
repeated neighbour counts each time.  ``freq(a, b) = n(a, b) / total(a)`` where
``total(a)`` sums ``n`` over ``a``'s pairs (the row marginal).

Two physical forms are provided:

* array form (:func:`neighbor_pairs`, :func:`pair_counts`): sequences are
  ``array<string>`` values, one per row (a line of text).  Pairs are generated
  inside the row and counted with a map-side partial aggregate, so only
  distinct pairs per task are shuffled.
* table form (:func:`path_pair_counts`): a sequence is spread over many rows
  of an event table (an actor's clicks, an order's lines).  The sequence is
  never collected; see the function for the join that replaces it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linestats.functions.numbers import freq_of
from linestats.functions.ordering import utf16_key
from linestats.operators.keyed import with_position
from linestats.session import staged


def _windows(df: DataFrame, terms: str, keep: Sequence[str]) -> DataFrame:
    """One row per term occurrence: ``keep``, ``pos``, ``term`` and ``window``,
    the neighbours of that occurrence in order."""
    occ = df.select(*keep, F.col(terms).alias("__terms"), F.posexplode(terms).alias("pos", "term"))
    rest = F.slice("__terms", F.col("pos") + 2, F.size("__terms") - F.col("pos") - 1)
    occ = occ.select(*keep, "__terms", "pos", "term", rest.alias("__rest"))
    stop = F.array_position("__rest", F.col("term"))
    window = F.when(stop > 0, F.slice("__rest", F.lit(1), (stop - 1).cast("int"))).otherwise(
        F.col("__rest")
    )
    return occ.select(*keep, F.col("pos").cast("int").alias("pos"), "term", window.alias("window"))


def neighbor_pairs(df: DataFrame, terms: str = "terms", keep: Sequence[str] = ()) -> DataFrame:
    """Every directed pair occurrence: ``keep``, ``pos``, ``npos``, ``term``, ``neighbor``
    (0-based positions)."""
    w = _windows(df, terms, keep)
    # explode_outer + a null filter: a plain explode makes the optimizer infer
    # a size(window) > 0 filter below the projection, computing every window twice.
    ex = w.select(*keep, "pos", "term", F.posexplode_outer("window").alias("__k", "neighbor"))
    ex = ex.where(F.col("neighbor").isNotNull())
    return ex.select(
        *keep, "pos", (F.col("pos") + F.col("__k") + 1).cast("int").alias("npos"), "term", "neighbor"
    )


def pair_counts(df: DataFrame, terms: str = "terms") -> DataFrame:
    """The sparse directed co-occurrence matrix: ``term``, ``neighbor``, ``n``."""
    w = _windows(df, terms, ())
    ex = w.select("term", F.explode_outer("window").alias("neighbor")).where(
        F.col("neighbor").isNotNull()
    )
    return ex.groupBy("term", "neighbor").agg(F.count(F.lit(1)).alias("n"))


# Pair occurrences that one task counts: their distinct pairs fit in its memory.
PAIRS_PER_PART = 32_000_000
# Parts that sequences are sent to.  There are more only if MOST_PASSES don't do.
FEW_PARTS = 8
MOST_PASSES = 64


def _number_of_parts(df: DataFrame, terms: str) -> int:
    """Parts for the pairs of ``df``: few terms make very many pairs, so neither the number
    of rows nor their bytes tell how many tasks they need."""
    size = F.size(terms).cast("double")
    pairs = df.agg(F.sum(F.when(size > 1, size * (size - 1) / 2))).first()[0] or 0
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, math.ceil(pairs / PAIRS_PER_PART), min(usual, math.ceil(pairs / 1_000_000)))


def pair_counts_by_part(
    df: DataFrame, terms: str = "terms", fold: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """The matrix of :func:`pair_counts` as ``part, term, neighbor, n``, for large texts.

    Terms are dealt to parts by hash.  A part gets the sequences, each from the first of its
    own terms on, and makes and counts its pairs itself.  So terms are shuffled, not pairs,
    of which a long sequence has very many.  All pairs of a term are in its ``part``, and
    grouping by ``part`` and ``term`` shuffles nothing.

    Every part needs most of a long sequence, so many parts would copy it as often.  Instead
    there are fewer, whose terms are counted in several passes over the same shuffled rows,
    each by tasks of its own.  ``fold`` makes of a matrix what is wanted of each term; it is
    applied to each pass, where the pairs still lie together.

    Terms aren't null and hold no line feed, like those of
    :func:`linestats.operators.text.term_sequences`.  ``df`` is read twice.
    """
    tasks = _number_of_parts(df, terms)
    passes = min(MOST_PASSES, math.ceil(tasks / FEW_PARTS))
    parts = math.ceil(tasks / passes)

    def place(term: Column) -> Column:
        """The part of ``term`` and its pass in one number."""
        return F.pmod(F.xxhash64(term), F.lit(parts * passes)).cast("int")

    placed = F.transform(
        terms, lambda t, i: F.struct((place(t) % parts).alias("part"), i.alias("pos"), t.alias("term"))
    )
    rows = df.select(F.col(terms).alias("__terms"), F.sort_array(placed).alias("__placed"))

    def opens(x: Column, i: Column) -> Column:
        """``i`` where the terms of another part begin."""
        return F.when((i == 0) | (F.get("__placed", i - 1)["part"] != x["part"]), i)

    rows = rows.select("__terms", "__placed", F.array_compact(F.transform("__placed", opens)).alias("__starts"))
    runs = F.transform(
        "__starts", lambda s, k: F.struct(s.alias("start"), F.coalesce(F.get("__starts", k + 1), F.size("__placed")).alias("end"))
    )
    # Outer explodes, as in neighbor_pairs.
    rows = rows.select("__terms", "__placed", F.explode_outer(runs).alias("run")).where("run is not null")
    first = F.get("__placed", F.col("run.start"))
    own = F.slice("__placed", F.col("run.start") + 1, F.col("run.end") - F.col("run.start"))
    sent = rows.select(
        first["part"].alias("part"),
        F.array_join(F.array_distinct(own["term"]), "\n").alias("own"),
        F.array_join(F.slice("__terms", first["pos"] + 1, F.size("__terms")), "\n").alias("rest"),
    )
    sent = sent.repartitionById(parts, F.col("part"))

    def counted(number: int) -> DataFrame:
        """The pairs of the terms of one pass."""
        own = F.split("own", "\n")
        if passes > 1:
            own = F.filter(own, lambda t: F.floor(place(t) / parts) == number)
        got = sent.select("part", "rest", own.alias("own"))
        got = got.select("part", F.when(F.size("own") > 0, F.split("rest", "\n")).alias("rest"), F.explode_outer("own").alias("term"))
        # Each later element pairs once with the term: with its last occurrence before.
        after = F.slice("rest", F.array_position("rest", F.col("term")).cast("int") + 1, F.size("rest"))
        pairs = got.select("part", "term", F.explode_outer(F.array_remove(after, F.col("term"))).alias("neighbor"))
        pairs = pairs.where(F.col("neighbor").isNotNull())
        counts = pairs.groupBy("part", "term", "neighbor").agg(F.count(F.lit(1)).alias("n"))
        return fold(counts) if fold else counts

    return reduce(DataFrame.unionAll, map(counted, range(passes)))


def frequent_pairs(df: DataFrame, one_in: int = 10_000, terms: str = "terms") -> DataFrame:
    """``term, neighbor, n`` of each pair that holds at least one in ``one_in`` of all pair
    occurrences, with its exact count.

    A pair occurs at most as often as its term has neighbours, and as its neighbour is one.
    Terms that are too rare for both are left out of the sequences first, which changes no
    count of the others.  At most twice ``one_in`` terms remain.  ``df`` is read several times.
    """
    totals = staged(window_totals(df, terms), "term-totals")
    least = -(-(totals.agg(F.sum("total")).first()[0] or 0) // one_in)
    # What follows the first change of term has a neighbour before it.
    change = F.array_position(F.transform(terms, lambda t: t != F.get(terms, 0)), True).cast("int")
    later = F.when(change > 0, F.slice(terms, change, F.size(terms)))
    into = df.select(F.explode_outer(later).alias("term")).groupBy("term").agg(F.count("term").alias("total"))
    often = totals.unionByName(into).where((F.col("total") >= least) & F.col("term").isNotNull())
    kept = [r.term for r in often.select("term").distinct().collect()]
    counts = pair_counts_by_part(df.select(F.filter(terms, lambda t: t.isin(kept)).alias("terms")))
    return counts.where(F.col("n") >= least).select("term", "neighbor", "n")


def term_totals(counts: DataFrame) -> DataFrame:
    """Row marginals ``term``, ``total`` of a ``term, neighbor, n`` matrix."""
    return counts.groupBy("term").agg(F.sum("n").cast("long").alias("total"))


def window_totals(df: DataFrame, terms: str = "terms") -> DataFrame:
    """Row marginals ``term, total`` straight from the sequences.

    The windows of a term that is first at position ``p`` and occurs ``m`` times
    in a sequence of ``L`` terms add up to ``L - p - m``.  Sorting the sequence's
    terms with their positions puts the first occurrence in front, so each
    occurrence adds a number and no window is built.  Terms whose windows are all
    empty get no row.
    """
    placed = F.array_sort(F.transform(terms, lambda t, i: F.struct(t.alias("term"), i.alias("pos"))))
    rows = df.select(placed.alias("__placed"))

    def share(x: Column, i: Column) -> Column:
        first = (i == 0) | ~F.get("__placed", i - 1)["term"].eqNullSafe(x["term"])
        length = F.when(first, F.size("__placed") - x["pos"]).otherwise(0) - 1
        return F.struct(x["term"].alias("term"), length.alias("length"))

    shares = rows.select(F.explode_outer(F.transform("__placed", share)).alias("s")).where("s.term is not null")
    totals = shares.groupBy("s.term").agg(F.sum("s.length").cast("long").alias("total"))
    return totals.where(F.col("total") > 0)


# Rows of a vocabulary that every task may hold, some 200 MB.
SMALL_VOCABULARY = 2_000_000


def _is_small(table: DataFrame) -> bool:
    """Whether a vocabulary may be sent to all tasks; a session can rule that out."""
    allowed = table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    return not allowed.startswith("-") and table.count() <= SMALL_VOCABULARY


def _with_row_of(counts: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``counts`` with the row of a written ``table`` for its ``key``.

    There are far more pairs than terms, so pairs stay where they are if they can.  A
    vocabulary has no size bound: a large one is not broadcast but joined by a shuffle.
    """
    return counts.join(F.broadcast(table) if _is_small(table) else table.hint("merge"), key)


def _with_each(counts: DataFrame, sums: DataFrame, key: str) -> DataFrame:
    """``counts`` with the row of ``sums`` for its ``key``, however many rows a key has."""
    return _with_row_of(counts, staged(sums, f"{key}-sums"), key)


def _term_key(counts: DataFrame) -> list[str]:
    """What to group a matrix by for its terms; by part as well, nothing is shuffled."""
    return ["part", "term"] if "part" in counts.columns else ["term"]


def relative_frequency(counts: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """``term, neighbor, n, total, freq`` from a pair-count matrix.

    The marginal is joined back on ``term`` rather than computed with a window
    over ``term``: a frequent term's row of the matrix can be huge.  The marginals are
    written as a table first, so that adaptive execution can split such a term's rows in
    the join; it can split neither a window nor a join with an aggregate on its key.
    Without ``totals`` the marginals are summed from ``counts``, which then is
    read twice: pass either precomputed ``totals`` (:func:`window_totals`) or
    a materialized ``counts`` table when the counts are expensive.
    """
    if totals is None:
        totals = term_totals(counts)
    joined = _with_each(counts, totals, "term")
    return joined.select(
        "term",
        "neighbor",
        "n",
        "total",
        freq_of(F.col("n"), F.col("total")).alias("freq"),
    )


def top_neighbors(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent neighbours of each term: ``term, rank, neighbor, n, total, freq``.

    Equal counts are ranked by neighbour in UTF-16 order.  Each task passes on at most
    ``k`` rows of a term, so a term with very many neighbours never meets in one task.
    ``counts`` is read twice; pass a materialized table, or one by part, which is read once.
    """
    if "part" in counts.columns:
        counts = counts.withColumn("total", F.sum("n").over(Window.partitionBy("part", "term")).cast("long"))
        order = Window.partitionBy("part", "term").orderBy(F.col("n").desc(), utf16_key(F.col("neighbor")))
        top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        return top.select("term", "rank", "neighbor", "n", "total", freq_of(F.col("n"), F.col("total")).alias("freq"))
    order = Window.partitionBy("term").orderBy(F.col("n").desc(), utf16_key(F.col("neighbor")))
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    freq = freq_of(F.col("n"), F.col("total")).alias("freq")
    return _with_each(top, term_totals(counts), "term").select("term", "rank", "neighbor", "n", "total", freq)


def pair_lift(counts: DataFrame) -> DataFrame:
    """How much more often than chance each pair occurs: ``term, neighbor, n, total,
    neighbor_total, lift`` with ``lift = n * P / (total * neighbor_total)``, where ``P``
    is the sum of all ``n``.  ``counts`` is read several times; pass a materialized table.
    """
    into = counts.groupBy("neighbor").agg(F.sum("n").cast("long").alias("neighbor_total"))
    # One row: the grand total.
    whole = F.broadcast(counts.agg(F.sum("n").cast("double").alias("__p")))
    into = staged(into, "neighbor-sums")
    joined = _with_each(counts, term_totals(counts), "term")
    if not _is_small(into):
        # Written in between, the second join starts from a table as well.
        joined = staged(joined, "pairs-with-totals")
    joined = _with_row_of(joined, into, "neighbor").crossJoin(whole)
    # Doubles, so that large counts don't overflow.
    lift = F.col("n") * F.col("__p") / (F.col("total").cast("double") * F.col("neighbor_total"))
    return joined.select("term", "neighbor", "n", "total", "neighbor_total", lift.alias("lift"))


def term_importance(counts: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """``term, score``: how often a random walk along neighbour pairs is at each term.

    From a term the walk goes to a neighbour in proportion to ``n``; with probability
    ``1 - damping``, or if the term has none, to any term.  All scores add up to 1.  Each
    step is written as a table; ``counts`` is read in each.  They end when no score changes by more than ``tolerance``
    of itself, which leaves an error of about ``damping / (1 - damping)`` times as much.
    """
    ends = term_totals(counts).unionByName(
        counts.select(F.col("neighbor").alias("term")).distinct().withColumn("total", F.lit(None).cast("long"))
    )
    scores = staged(ends.groupBy("term").agg(F.max("total").alias("total")), "terms")
    size = scores.count()
    scores, change = scores.withColumn("score", F.lit(1.0 / max(size, 1))), 1.0
    while size and change > tolerance:
        stuck = scores.agg(F.sum(F.when(F.col("total").isNull(), F.col("score")))).first()[0] or 0.0
        moved = _with_row_of(counts, scores.select("term", "total", "score"), "term").groupBy(F.col("neighbor").alias("term"))
        moved = moved.agg(F.sum(F.col("score") * F.col("n") / F.col("total")).alias("moved"))
        base = (1 - damping + damping * stuck) / size
        new = F.lit(base) + damping * F.coalesce("moved", F.lit(0.0))
        step = scores.withColumnRenamed("score", "old").join(moved, "term", "left").select("term", "total", "old", new.alias("score"))
        step = staged(step, "term-scores")
        change = step.agg(F.max(F.abs(F.col("score") - F.col("old")) / F.col("score"))).first()[0]
        scores = step.drop("old")
    return scores.select("term", "score")


def occurrence_stripes(df: DataFrame, terms: str = "terms", keep: Sequence[str] = ()) -> DataFrame:
    """One neighbour-count map per term occurrence with a non-empty window:
    ``keep``, ``pos``, ``term``, ``stripe``.

    The window is sorted once and run-length encoded, so building a stripe is
    O(w log w) in the window length rather than O(w^2).
    """
    w = _windows(df, terms, keep).where(F.size("window") > 0)
    s = w.select(*keep, "pos", "term", F.array_sort("window").alias("__s"))
    starts = F.filter(
        F.transform(
            "__s",
            lambda x, i: F.when((i == 0) | (x != F.get(F.col("__s"), i - 1)), i).otherwise(F.lit(-1)),
        ),
        lambda i: i >= 0,
    )
    s = s.select(*keep, "pos", "term", "__s", starts.alias("__starts"))
    keys = F.transform("__starts", lambda i: F.get(F.col("__s"), i))
    lens = F.transform(
        "__starts",
        lambda i, k: (F.coalesce(F.get(F.col("__starts"), k + 1), F.size("__s")) - i).cast("long"),
    )
    return s.select(*keep, "pos", "term", F.map_from_arrays(keys, lens).alias("stripe"))


def merge_stripes(df: DataFrame, key: str = "term", stripe: str = "stripe") -> DataFrame:
    """Element-wise sum of count maps per ``key``: ``key``, ``stripe``."""
    ex = df.select(F.col(key).alias("term"), F.explode(stripe).alias("neighbor", "n"))
    counts = ex.groupBy("term", "neighbor").agg(F.sum("n").cast("long").alias("n"))
    return pairs_to_stripes(counts).withColumnRenamed("term", key)


def pairs_to_stripes(counts: DataFrame) -> DataFrame:
    """Fold ``term, neighbor, n`` rows into one ``term, stripe`` map per term."""
    stripe = F.map_from_entries(F.collect_list(F.struct("neighbor", "n"))).alias("stripe")
    return counts.groupBy(*_term_key(counts)).agg(stripe).select("term", "stripe")


def normalize_stripes(df: DataFrame, stripe: str = "stripe") -> DataFrame:
    """Turn count maps into frequency maps; adds ``total`` (sum of the counts)."""
    total = F.aggregate(F.map_values(stripe), F.lit(0).cast("long"), lambda a, v: a + v)
    with_total = df.withColumn("total", total)
    return with_total.withColumn(
        stripe, F.transform_values(stripe, lambda k, v: freq_of(v, F.col("total")))
    )


def relative_frequency_stripes(counts: DataFrame) -> DataFrame:
    """``term, total, stripe`` (neighbour -> frequency) from a pair-count matrix.

    The total comes from the collected stripe itself, so no join is needed.
    """
    return normalize_stripes(pairs_to_stripes(counts)).select("term", "total", "stripe")


def stripe_segments(counts: DataFrame, size: int = 1000) -> DataFrame:
    """``term, segment, total, stripe``: the stripes of :func:`relative_frequency_stripes`
    in numbered maps of ``size`` neighbours each.

    Neighbours are in UTF-16 order; the last segment has what remains.  A term may have
    any number of neighbours: places come from one distributed sort of all pairs, so no
    term's neighbours ever meet in one task.  ``counts`` has each pair once.  In a matrix by
    part, a task sorts the neighbours of its terms, on disk if need be, and none is shuffled.
    """
    if "part" in counts.columns:
        of_term = Window.partitionBy("part", "term")
        place = F.row_number().over(of_term.orderBy(utf16_key(F.col("neighbor"))))
        rows = counts.withColumn("__pos", place).withColumn("total", F.sum("n").over(of_term).cast("long"))
        segment = (F.floor((F.col("__pos") - 1) / size) + 1).cast("int").alias("segment")
        entry = F.struct("neighbor", freq_of(F.col("n"), F.col("total"))).alias("__entry")
        rows = rows.select("part", "term", segment, "total", entry).groupBy("part", "term", "segment", "total")
        return rows.agg(F.map_from_entries(F.collect_list("__entry")).alias("stripe")).drop("part")
    placed = with_position(counts, [utf16_key(F.col("term")), utf16_key(F.col("neighbor"))], "__pos")
    placed = staged(placed, "placed-pairs")
    terms = placed.groupBy("term").agg(F.sum("n").cast("long").alias("total"), F.min("__pos").alias("__first"))
    segment = (F.floor((F.col("__pos") - F.col("__first")) / size) + 1).cast("int").alias("segment")
    entry = F.struct("neighbor", freq_of(F.col("n"), F.col("total"))).alias("__entry")
    rows = _with_each(placed, terms, "term").select("term", segment, "total", entry)
    return rows.groupBy("term", "segment", "total").agg(F.map_from_entries(F.collect_list("__entry")).alias("stripe"))


def path_pair_counts(
    events: DataFrame, seq: Sequence[str], order_key: Column, term: Column
) -> DataFrame:
    """Pair counts of sequences stored one element per row.

    ``seq`` names the sequence (an actor, an order), ``order_key`` orders its
    elements (equal keys only between equal terms) and ``term`` is the element.

    Pair ``(i, j)`` exists exactly when ``i`` is the last occurrence of its term
    before ``j`` and ``term_j`` differs.  So each element ``j`` pairs once with
    every other distinct term already seen, and ``n(t, u)`` is the number of
    ``u`` elements that come after the first occurrence of ``t``.  The plan
    therefore joins every element with the first occurrences of its sequence
    (one small row per distinct term) instead of collecting the sequence into
    one array: a long sequence is split across tasks by adaptive skew-join
    handling, and the pair stream is partially aggregated before the shuffle.
    """
    ev = events.select(*[F.col(c) for c in seq], order_key.alias("__k"), term.alias("__t")).where(
        F.col("__t").isNotNull()
    )
    firsts = ev.groupBy(*seq, "__t").agg(F.min("__k").alias("__f"))
    e = ev.alias("e")
    f = firsts.alias("f")
    cond = [F.col(f"e.{c}") == F.col(f"f.{c}") for c in seq]
    cond.append(F.col("f.__f") < F.col("e.__k"))
    cond.append(F.col("f.__t") != F.col("e.__t"))
    cond_all = cond[0]
    for c in cond[1:]:
        cond_all = cond_all & c
    pairs = e.join(f, on=cond_all).select(
        F.col("f.__t").alias("term"), F.col("e.__t").alias("neighbor")
    )
    return pairs.groupBy("term", "neighbor").agg(F.count(F.lit(1)).alias("n"))
