"""Access-log line expressions.

A usable line is ``host SP middle SP last`` with nothing before the host and
nothing after the last field except one optional CR.  Host and last field are
non-empty runs without space, tab, LF, VT, FF or CR; the middle holds no line
terminator (LF, CR, NEL, LS, PS) but may hold spaces, so the host is everything
before the first space and the last field everything after the last space.
The last field is the byte count: '-' means 0, otherwise an optionally signed
decimal integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linestats.functions.numbers import parse_signed_long

_FIELD = "[^ \\t\\n\\x0B\\f\\r]+"
LOG_LINE = "\\A(" + _FIELD + ") ([^\\n\\r\\x{85}\\x{2028}\\x{2029}]*) (" + _FIELD + ")\\r?\\z"

# English month abbreviations, exact case, in calendar order.
MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
# A bracketed request time such as [01/Mar/2026:03:40:49 +0000].
BRACKETED_TIME = (
    "\\[([0-9]{2}/(?:" + MONTHS + ")/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\\]"
)
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

STATUS_OK = "ok"
STATUS_BAD_BYTES = "bad_bytes"
STATUS_NO_MATCH = "no_match"


# Characters a host or a last field may not hold (space is the separator).
_FIELD_BREAKS = "[\\t\\n\\x0B\\f\\r]"
# Line terminators the middle may not hold.
_LINE_BREAKS = "[\\n\\r\\x{85}\\x{2028}\\x{2029}]"


class LogShape:
    """The parts of a log line, found with plain string scans.

    Equivalent to matching :data:`LOG_LINE`: the host is the text before the
    first space and the last field the text after the last space (neither may
    hold a space), there must be two distinct separating spaces, and only the
    short host and last field, plus one scan of the middle for line
    terminators, need character-class checks.  This keeps long lines (query
    strings of thousands of characters) to a few linear scans.
    """

    def __init__(self, value: Column):
        v = F.when(value.endswith("\r"), value.substr(F.lit(1), F.length(value) - 1)).otherwise(value)
        self.host = F.substring_index(v, " ", 1)
        self.last = F.substring_index(v, " ", -1)
        inner = F.length(v) - F.length(self.host) - F.length(self.last) - 2
        self.middle = v.substr(F.length(self.host) + 2, inner)
        self.matched = (
            (F.locate(" ", v) > 0)
            & (inner >= 0)
            & (self.host != "")
            & (self.last != "")
            & ~self.host.rlike(_FIELD_BREAKS)
            & ~self.last.rlike(_FIELD_BREAKS)
            & ~self.middle.rlike(_LINE_BREAKS)
        )


def matches_shape(value: Column) -> Column:
    return LogShape(value).matched


def host_of(value: Column) -> Column:
    return LogShape(value).host


def middle_of(value: Column) -> Column:
    return LogShape(value).middle


def last_field_of(value: Column) -> Column:
    return LogShape(value).last


def bytes_of(last_field: Column) -> Column:
    """Byte count of a last field: 0 for '-', the number, or null if not a number."""
    return F.when(last_field == "-", F.lit(0).cast("long")).otherwise(parse_signed_long(last_field))


def day_of_middle(middle: Column) -> Column:
    """UTC date of the first bracketed request time in ``middle``, shifted by its offset.

    Null when there is no such time or it is not a valid one (31/Feb, hour 25).
    The date is taken from epoch microseconds, so the session time zone does
    not matter.
    """
    stamp = F.regexp_extract(middle, BRACKETED_TIME, 1)
    ts = F.try_to_timestamp(F.when(stamp != "", stamp), F.lit(TIME_FORMAT))
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(micros_per_day)).cast("int"))


def request_path(middle: Column) -> Column:
    """The path of the first quoted request, up to its ``?``; null unless the request is
    three words with single spaces between them."""
    request = r'\A[^"]*"[^" ]+ ([^" ]+) [^" ]+"'
    return F.when(middle.rlike(request), F.substring_index(F.regexp_extract(middle, request, 1), "?", 1))


def request_status(middle: Column) -> Column:
    """The three-digit status right after the first quoted part; null if there is none."""
    status = F.regexp_extract(middle, r'\A[^"]*"[^"]*" ([0-9]{3})(?: |\z)', 1)
    return F.when(status != "", status).cast("int")
