"""Parsing of raw form text into exact values, as JVM-side column expressions.

Form fields arrive as text. Amounts become exact cents and recurrences whole days; anything that
does not parse becomes null so that callers can flag it instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as a Java regex character-class body: the ASCII controls Python treats as space
# (tab, line feed, vertical tab, form feed, carriage return, 0x1C-0x1F, 0x85) plus every Unicode
# separator (spaces such as the no-break space, line and paragraph separators).
WHITE_SPACE = r"\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}"

# A plain or exponent decimal of ASCII digits with an optional sign: "12", "-3.5", ".5", "1e3".
DECIMAL_TEXT = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The same without an exponent and with a digit in front, as nearly all amounts are written.
PLAIN_DECIMAL_TEXT = r"\A[+-]?[0-9]+\.?[0-9]*\z"

# An optional sign followed by ASCII digits.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode separators included)."""
    return F.regexp_replace(_col(c), rf"\A[{WHITE_SPACE}]+|[{WHITE_SPACE}]+\z", "")


def has_visible_text(c: Column | str) -> Column:
    """True when the text holds at least one character that is not white space; null for null."""
    return _col(c).rlike(rf"[^{WHITE_SPACE}]")


def parse_amount(c: Column | str) -> Column:
    """Text to exact cents: trimmed plain or exponent decimal, rounded half away from zero.

    Null for null, empty, ``nan``, ``inf``, ``1_000``, ``1,200.00``, currency signs, non-ASCII
    digits and values that do not fit ``decimal(18,2)``.
    """
    text = strip_white_space(c)
    exponent = F.regexp_extract(text, r"[eE]([+-]?[0-9]+)\z", 1)
    power = F.coalesce(exponent.try_cast("int"), F.when(exponent.startswith("-"), -(2**31)).when(exponent != "", 2**31 - 1))
    # Casting writes out all places of an exponent, so values that it decides alone are not cast: the
    # digits before it are at most as many as the text is long.
    zero = ~F.regexp_replace(text, "[eE].*", "").rlike("[1-9]") | (power < -F.length(text) - 2)
    too_large = power > F.length(text) + 20
    cents = "decimal(18,2)"
    # Plain amounts skip the checks above, each of which would trim the text anew.
    return F.when(_col(c).rlike(PLAIN_DECIMAL_TEXT), _col(c).try_cast(cents)).when(text.rlike(DECIMAL_TEXT), F.when(zero, F.lit(0).cast(cents)).when(
        too_large.isNull() | ~too_large, text.try_cast(cents)))


def parse_recurrence(c: Column | str) -> Column:
    """Text to whole days: null text means 0; otherwise trimmed signed ASCII digits fitting an int."""
    col = _col(c)
    text = strip_white_space(col)
    # Nearly all texts are plain digits, which need no trimming.
    return F.when(col.isNull(), F.lit(0)).when(col.rlike(INTEGER_TEXT), col.try_cast("int")).when(
        text.rlike(INTEGER_TEXT), text.try_cast("int"))


def recurrence_ok(c: Column | str) -> Column:
    """True when the recurrence text is null or parses as an int."""
    col = _col(c)
    return col.isNull() | parse_recurrence(col).isNotNull()


def signed_amount(amount: Column | str, kind: Column | str) -> Column:
    """The stored sign: minus the magnitude for type exactly ``expense``, plus it for any other."""
    a = F.abs(_col(amount))
    return F.when(_col(kind) == F.lit("expense"), -a).otherwise(a)


def parse_statement_date(c: Column | str) -> Column:
    """Statement-file date text to a zone-free timestamp, or null.

    Accepts real dates written ``yyyy-MM-dd HH:mm:ss``, with up to six digits of a fraction, ``yyyy-MM-dd``
    or ``MM/dd/yyyy`` (the last two meaning midnight); impossible dates such as June 31 give null.
    """
    col = _col(c)
    full = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9](?:\.[0-9]{1,6})?)\z"
    iso = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
    us = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z"

    def part(pattern: str, group: int, kind: str = "int") -> Column:
        return F.regexp_extract(col, pattern, group).cast(kind)

    def make(y, mo, d, h, mi, s) -> Column:
        return F.call_function("try_make_timestamp_ntz", y, mo, d, h, mi, s)

    zero = F.lit(0)
    return (
        F.when(col.rlike(full), make(part(full, 1), part(full, 2), part(full, 3),
                                     part(full, 4), part(full, 5), part(full, 6, "decimal(8,6)")))
        .when(col.rlike(iso), make(part(iso, 1), part(iso, 2), part(iso, 3), zero, zero, zero))
        .when(col.rlike(us), make(part(us, 3), part(us, 1), part(us, 2), zero, zero, zero))
    )
