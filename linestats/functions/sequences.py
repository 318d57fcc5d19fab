"""Predicates over ordered integer sequences held in one ``array<int>`` value.

Each predicate expects an array whose null elements were already removed
(see :func:`without_nulls`); :mod:`linestats.operators.sequences` does that
once per row into its own column, so that element look-ups inside the lambdas
stay O(1).  A null array yields a null result.  Constants are keyword arguments
whose defaults are the usual ones (divisors 6, 10 and 15; 4 implies 3; a
latch of four zeros).  Remainders are signed (Java
``%``), never ``pmod``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def without_nulls(a: Column) -> Column:
    return F.filter(a, lambda x: x.isNotNull())


def has_no_multiples(c: Column, divisors: tuple[int, ...] = (6, 10, 15)) -> Column:
    """No element is divisible by any of ``divisors``; zero counts as divisible."""

    def divisible(x: Column) -> Column:
        cond = F.lit(False)
        for d in divisors:
            cond = cond | ((x % F.lit(d)) == 0)
        return cond

    return ~F.exists(c, divisible)


def presence_implies(c: Column, if_present: int = 4, requires: int = 3) -> Column:
    """If ``if_present`` occurs, ``requires`` occurs too, in any position."""
    return ~F.array_contains(c, if_present) | F.array_contains(c, requires)


def never_both(c: Column, values: tuple[int, int] = (3, 4)) -> Column:
    """The two ``values`` do not both occur."""
    return ~(F.array_contains(c, values[0]) & F.array_contains(c, values[1]))


def latch_step(s: Column, x: Column, value: int = 0, length: int = 4) -> Column:
    """One step of the zero-run latch: ``value`` advances the state modulo
    ``length + 1``; any other element keeps a full latch and clears a partial one."""
    return (
        F.when(x == value, (s + 1) % (length + 1))
        .when(s == length, F.lit(length))
        .otherwise(F.lit(0))
    )


def run_latch(c: Column, value: int = 0, length: int = 4) -> Column:
    """The latch state after the whole sequence equals ``length``."""
    final = F.aggregate(c, F.lit(0), lambda s, x: latch_step(s, x, value, length))
    return F.when(c.isNotNull(), final == length)


def multiples_of_first(c: Column) -> Column:
    """Every later element is positive and a multiple of the first, which is not -1.

    Null for a null or empty array.  A first element of 0 makes any later
    element fail (its remainder is undefined).
    """
    first = F.get(c, 0)
    checks = F.transform(
        c,
        lambda y, i: (i == 0)
        | ((y > 0) & F.coalesce(F.try_mod(y, first) == 0, F.lit(False))),
    )
    ok = (first != -1) & F.forall(checks, lambda b: b)
    return F.when(F.size(c) > 0, ok)


def alternates_parity(c: Column) -> Column:
    """Adjacent elements differ in signed remainder mod 2, and the first element
    is not a negative odd number (remainder -1 is a class of its own)."""

    def differs(x: Column, i: Column) -> Column:
        prev = F.when(i == 0, F.lit(-1)).otherwise(F.get(c, i - 1) % 2)
        return (x % 2) != prev

    return F.forall(F.transform(c, differs), lambda b: b)


PREDICATES = {
    "has_no_multiples": has_no_multiples,
    "presence_implies": presence_implies,
    "never_both": never_both,
    "run_latch": run_latch,
    "multiples_of_first": multiples_of_first,
    "alternates_parity": alternates_parity,
}
