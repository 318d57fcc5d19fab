"""Numeric parsing, rounding and rendering expressions."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rounding pattern of relative frequencies: at most three fraction digits,
# half-even on the exact binary value (java.text.DecimalFormat semantics).
FREQ_PATTERN = "0.###"


def round_freq(value: Column) -> Column:
    """Round a double to three decimals with java.text.DecimalFormat (half-even
    on the exact binary value).  Prefer :func:`freq_of` for count ratios."""
    return F.call_function("format_number", value, F.lit(FREQ_PATTERN)).cast("double")


@lru_cache(maxsize=1)
def _ties_rounding_up() -> list[int]:
    """Odd m in 1..1999 for which the double nearest m/2000 rounds up at three
    decimals.

    A ratio n/total is halfway between two 3-decimal values exactly when
    2000*n/total is an odd integer m, so only these 1000 doubles are ties.  The
    formatter rounds the exact binary value: up when the double lies above
    m/2000, down when below, to the even digit when equal.  The one exception
    is m = 1, which the JVM formatter gives as 0.
    """
    from fractions import Fraction

    up = []
    for m in range(3, 2000, 2):
        exact, double = Fraction(m, 2000), Fraction(m / 2000)
        k = (m - 1) // 2
        if double > exact or (double == exact and k % 2 == 1):
            up.append(m)
    return up


def _int_div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", a, b)


def freq_of(n: Column, total: Column) -> Column:
    """``n / total`` rounded to three decimals exactly as the frequency jobs
    print it, using integer arithmetic only (fast, also inside lambdas).

    Off a tie the result is the nearest 3-decimal value; ties follow
    :func:`_ties_rounding_up`.  Agrees with :func:`round_freq` on every ratio.
    """
    n = n.cast("long")
    total = total.cast("long")
    twice = n * 2000
    div = _int_div
    nearest = div(twice + total, total * 2)
    m = F.when(twice % total == 0, div(twice, total))
    tie = m.isNotNull() & (m % 2 == 1)
    k = div(m - 1, F.lit(2))
    rounded = F.when(tie, F.when(m.isin(_ties_rounding_up()), k + 1).otherwise(k)).otherwise(nearest)
    return rounded.cast("double") / F.lit(1000.0)


def truncated_mean(total: Column, count: Column) -> Column:
    """``total / count`` truncated toward zero, as a double; null when count is 0.

    The division happens on integers before widening, so 17 over 3 is 5.0.
    """
    return F.when(count != 0, _int_div(total.cast("long"), count.cast("long"))).cast("double")


def java_double_string(value: Column) -> Column:
    """Render a double as the JVM prints it ('5.0', '0.333', '1.2345678E7').

    Whole numbers from 2**53 up to 2**63 get the shortest text that reads back as the same
    double; older JVMs print too many digits for some of them.
    """
    value = value.cast("double")
    size = F.abs(value)
    whole = size.try_cast("long").cast("decimal(20,0)")
    # Doubles of this size lie at most 1024 apart, so four digits at most can be spared.
    rounded = [F.round(whole, -spared).cast("decimal(20,0)") for spared in (4, 3, 2, 1)]
    near = F.coalesce(*[F.when(r.cast("double") == size, r) for r in rounded], whole).cast("string")
    rest = F.regexp_replace(F.substring(near, 2, 20), "(?<=.)0+$", "")
    sign = F.when(value < 0, "-").otherwise("")
    text = F.concat(sign, F.substring(near, 1, 1), F.lit("."), rest, F.lit("E"), F.length(near) - 1)
    return F.when((size >= 2.0**53) & (size < 2.0**63), text).otherwise(value.cast("string"))


@lru_cache(maxsize=1)
def _nd_digit_table() -> tuple[str, str]:
    """Non-ASCII decimal digits of the Basic Multilingual Plane and their values.

    Built from the Unicode database: every BMP character of category Nd other
    than '0'-'9', mapped to its ASCII digit.
    """
    src, dst = [], []
    for cp in range(0x80, 0x10000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


def parse_signed_long(text: Column) -> Column:
    """Parse an optionally signed decimal integer within signed 64 bits.

    Digits may be ASCII or any other BMP decimal digit.  Anything else
    (fractions, suffixes, overflow, empty) gives null.
    """
    src, dst = _nd_digit_table()
    ascii_digits = F.translate(text, src, dst)
    valid = ascii_digits.rlike("\\A[+-]?[0-9]+\\z")
    return F.when(valid, ascii_digits.try_cast("long"))
