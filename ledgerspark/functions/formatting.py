"""Display formatting of money, percentages and dates, as the dashboard shows them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_text(c: Column | str) -> Column:
    """``$`` and the signed amount with exactly two decimals, no thousands separator: ``$-40.00``."""
    cents = F.round(_col(c).cast("decimal(38,6)"), 2).cast("decimal(38,2)")
    return F.concat(F.lit("$"), cents.cast("string"))


def percent_text(c: Column | str) -> Column:
    """One decimal and a percent sign: ``69.0%``."""
    return F.concat(F.round(_col(c).cast("double"), 1).cast("decimal(38,1)").cast("string"), F.lit("%"))


def date_text(c: Column | str) -> Column:
    """Month/day/year text, ``03/10/2024``; null for a null date."""
    return F.date_format(_col(c), "MM/dd/yyyy")


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a timestamp, as a date; null for null."""
    return F.trunc(F.to_date(_col(c)), "month")


def percent(part: Column | str, whole: Column | str) -> Column:
    """``part`` as a percentage of ``whole`` (a double); null when ``whole`` is not above 0."""
    p, w = _col(part).cast("double"), _col(whole).cast("double")
    return F.when(w > 0, F.try_divide(p * 100.0, w))
