"""Flagging integer sequences with the sequence predicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linestats.functions import sequences as S
from linestats.session import staged


def flag_sequences(
    df: DataFrame,
    col: str,
    predicates: Sequence[str],
    keep: Sequence[str] = (),
    names: dict[str, str] | None = None,
) -> DataFrame:
    """Add one boolean column per predicate name (see ``S.PREDICATES``).

    Null elements are removed once, into a column of its own, before the
    predicates read it.
    """
    names = names or {}
    staged = df.select(*keep, S.without_nulls(F.col(col)).alias("__seq"))
    c = F.col("__seq")
    return staged.select(
        *keep, *[S.PREDICATES[p](c).alias(names.get(p, p)) for p in predicates]
    )


def predicate_summary(flags: DataFrame, predicates: Sequence[str]) -> DataFrame:
    """``predicate``, ``n_true``, ``n_false``, ``n_null`` per predicate column."""
    aggs = []
    for p in predicates:
        aggs += [
            F.count(F.when(F.col(p), 1)).alias(f"{p}__t"),
            F.count(F.when(~F.col(p), 1)).alias(f"{p}__f"),
            F.count(F.when(F.col(p).isNull(), 1)).alias(f"{p}__n"),
        ]
    wide = flags.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(p).alias("predicate"),
                F.col(f"{p}__t").alias("n_true"),
                F.col(f"{p}__f").alias("n_false"),
                F.col(f"{p}__n").alias("n_null"),
            )
            for p in predicates
        ]
    )
    return wide.select(F.inline(rows))


def ordered_fold(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    value: str,
    n_states: int,
    step,
    initial: int = 0,
) -> DataFrame:
    """Run a finite state machine over each key's values in ``order_by`` order
    without collecting a key's rows into one task.

    ``step(state, x)`` maps a state in ``0..n_states-1`` and a value to the
    next state.  Each element acts as a map from state to state, and composing
    maps is associative: rows are range-partitioned on ``key + order_by`` so a
    long sequence is cut into ordered chunks across partitions, each
    (partition, key) chunk is folded into one ``n_states``-entry map, and the
    chunk maps of a key - at most one per partition - are composed in
    partition order.  Returns ``key``, ``n`` (number of rows) and ``state``.
    """
    ranged = (
        df.select(*key, *order_by, F.col(value).alias("__x"))
        .repartitionByRange(*key, *order_by)
        .withColumn("__chunk", F.spark_partition_id())
    )
    entry = F.struct(*[F.col(o).alias(f"o{i}") for i, o in enumerate(order_by)], F.col("__x").alias("x"))
    identity = F.array(*[F.lit(i) for i in range(n_states)])
    chunks = ranged.groupBy(*key, "__chunk").agg(
        F.array_sort(F.collect_list(entry)).alias("__e"), F.count(F.lit(1)).alias("__n")
    )
    fold = F.aggregate(
        "__e", identity, lambda acc, e: F.transform(acc, lambda s: step(s, e["x"]))
    )
    chunk_maps = chunks.select(*key, "__chunk", "__n", fold.alias("__f"))
    per_key = chunk_maps.groupBy(*key).agg(
        F.array_sort(F.collect_list(F.struct("__chunk", "__f"))).alias("__fs"),
        F.sum("__n").cast("long").alias("n"),
    )
    state = F.aggregate("__fs", F.lit(initial), lambda s, c: F.get(c["__f"], s))
    return per_key.select(*key, "n", state.alias("state"))


def ordered_latch(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    flag: str,
    value: int = 0,
    length: int = 4,
) -> DataFrame:
    """The zero-run latch over each key's elements in ``order_by`` order (see
    :func:`ordered_fold`).  Returns ``key``, ``n_events`` and ``ok`` (the final
    state equals ``length``)."""
    folded = ordered_fold(
        df, key, order_by, flag, length + 1, lambda s, x: S.latch_step(s, x, value, length)
    )
    return folded.select(*key, F.col("n").alias("n_events"), (F.col("state") == length).alias("ok"))


# Parity states: 0 = remainder -1 (also the start), 1 = remainder 0,
# 2 = remainder 1, 3 = failed.
_PARITY_FAILED = 3


def _parity_step(s, x):
    r = (x % 2) + 1
    return F.when(x.isNull(), s).when((s == _PARITY_FAILED) | (r == s), _PARITY_FAILED).otherwise(r)


def _gcd(a: Column, b: Column) -> Column:
    """Greatest common divisor of two numbers from 0 on; 0 and ``x`` have ``x``."""
    pair = lambda x, y: F.struct(x.alias("a"), y.alias("b"))
    step = lambda s, _: F.when(s["b"] == 0, s).otherwise(pair(s["b"], F.try_mod(s["a"], s["b"])))
    # Two 64-bit numbers take under 92 divisions; most elements need none.
    loop = F.aggregate(F.sequence(F.lit(1), F.lit(92)), pair(a, b), step)["a"]
    return F.when(b == 0, a).when(F.coalesce(F.try_mod(b, a) == 0, F.lit(False)), a).otherwise(loop)


def _summary(first, divisor, low, multiple, three, four, parity) -> Column:
    """What is known of a part of a sequence: its first element, the common divisor of the
    later ones and whether one of these is below 1, whether it has a multiple of 6, 10 or
    15, a 3 and a 4, and the parity state that each state before it leads to."""
    return F.struct(
        first.cast("long").alias("first"), divisor.cast("long").alias("divisor"), low.alias("low"),
        multiple.alias("multiple"), three.alias("three"), four.alias("four"), parity.alias("parity"),
    )


def _joined(a: Column, b: Column) -> Column:
    """The summary of two parts, ``b`` after ``a``."""
    later = _gcd(a["divisor"], _gcd(b["divisor"], F.abs(F.coalesce(b["first"], F.lit(0)))))
    low = a["low"] | b["low"] | F.coalesce(b["first"] <= 0, F.lit(False))
    empty = a["first"].isNull()
    return _summary(
        F.coalesce(a["first"], b["first"]),
        F.when(empty, b["divisor"]).otherwise(later),
        F.when(empty, b["low"]).otherwise(low),
        a["multiple"] | b["multiple"], a["three"] | b["three"], a["four"] | b["four"],
        F.transform(a["parity"], lambda s: F.get(b["parity"], s)),
    )


def ordered_sequence_predicates(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], value: str
) -> DataFrame:
    """Five sequence predicates over sequences stored one element per row,
    without collecting any sequence: ``key``, ``has_no_multiples``,
    ``presence_implies``, ``never_both``, ``multiples_of_first``,
    ``alternates_parity``.

    Null elements are ignored; a key whose elements are all null is an empty sequence.
    Each element is a summary of itself, and summaries of neighbouring parts join to one of
    both, so one pass answers all predicates.  Rows are cut into ordered parts by range, as
    in :func:`ordered_fold`; a long sequence has at most one summary per task.  ``df`` is read once.
    """
    rows = staged(df.select(*key, *order_by, F.col(value).cast("long").alias("__x")), "sequence-elements")
    order = [*order_by, "__x"]
    ranged = rows.repartitionByRange(*key, *order).withColumn("__part", F.spark_partition_id())
    entry = F.struct(*[F.col(o).alias(f"o{i}") for i, o in enumerate(order)])
    parts = ranged.groupBy(*key, "__part").agg(F.array_sort(F.collect_list(entry)).alias("__e"))
    no, same = F.lit(False), F.array(*[F.lit(i) for i in range(4)])
    empty = _summary(F.lit(None), F.lit(0), no, no, no, no, same)

    def single(x: Column) -> Column:
        multiple = (x % 6 == 0) | (x % 10 == 0) | (x % 15 == 0)
        return _summary(x, F.lit(0), no, multiple, x == 3, x == 4, F.transform(same, lambda s: _parity_step(s, x).cast("int")))

    last = f"o{len(order) - 1}"
    elements = F.filter(F.transform("__e", lambda e: e[last]), lambda x: x.isNotNull())
    parts = parts.select(*key, "__part", F.aggregate(elements, empty, lambda a, x: _joined(a, single(x))).alias("__s"))
    whole = parts.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("__part", "__s"))).alias("__parts"))
    found = whole.select(*key, F.aggregate("__parts", empty, lambda a, p: _joined(a, p["__s"])).alias("s"))
    first, divisor = F.col("s.first"), F.col("s.divisor")
    # No later element leaves 0, which any first one but 0 divides.
    divides = (divisor == 0) | F.coalesce(F.try_mod(divisor, first) == 0, no)
    return found.select(
        *key,
        (~F.col("s.multiple")).alias("has_no_multiples"),
        (~F.col("s.four") | F.col("s.three")).alias("presence_implies"),
        (~(F.col("s.three") & F.col("s.four"))).alias("never_both"),
        F.when(first.isNotNull(), (first != -1) & ~F.col("s.low") & divides).alias("multiples_of_first"),
        (F.get("s.parity", F.lit(0)) != _PARITY_FAILED).alias("alternates_parity"),
    )
