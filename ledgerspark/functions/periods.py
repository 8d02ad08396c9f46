"""Report periods: fixed day counts back from an explicit moment, both ends included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Report period name -> days counted back from the moment of the report.
PERIOD_DAYS = {"week": 7, "month": 30, "year": 365}


def to_datetime(value: str | dt.datetime | dt.date) -> dt.datetime:
    """Parse an ``as_of`` given as a datetime, a date or ISO text."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).strip())


def ts_literal(value: str | dt.datetime | dt.date) -> Column:
    """A zone-free timestamp literal, independent of the session time zone."""
    return F.lit(to_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def period_bounds(period: str, as_of) -> tuple[dt.datetime, dt.datetime] | None:
    """(start, end) of a bounded period, or None for 'all' and every other value."""
    days = PERIOD_DAYS.get(period)
    if days is None:
        return None
    end = to_datetime(as_of)
    return end - dt.timedelta(days=days), end


def in_period(df: DataFrame, period: str, as_of, column: str = "transaction_date") -> DataFrame:
    """Keep rows dated within the period; week, month and year drop null dates, others keep all.

    The bounds are literals, so the predicate reaches the Parquet scan as pushed filters. Entries of
    a snapshot also carry their ``month``, by which only the folders of the period are opened.
    """
    bounds = period_bounds(period, as_of)
    if bounds is None:
        return df
    start, end = bounds
    if column == "transaction_date" and "month" in df.columns:
        df = df.filter(F.col("month").between(F.lit(start.date().replace(day=1)), F.lit(end.date().replace(day=1))))
    return df.filter(F.col(column).between(ts_literal(start), ts_literal(end)))


def period_sql(period: str, as_of, column: str = "transaction_date") -> str:
    """The same period as a SQL predicate, for checking queries against SQL engines."""
    bounds = period_bounds(period, as_of)
    if bounds is None:
        return "TRUE"
    start, end = bounds
    return (
        f"{column} BETWEEN TIMESTAMP '{start.isoformat(sep=' ')}' "
        f"AND TIMESTAMP '{end.isoformat(sep=' ')}'"
    )


def epoch_micros(c) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-free timestamp, without any time zone.

    Built from the calendar fields, so the session time zone (and its daylight-saving changes)
    never enters the arithmetic.
    """
    col = F.col(c) if isinstance(c, str) else c
    days = F.datediff(F.to_date(col), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = days * 86400 + F.hour(col).cast("long") * 3600 + F.minute(col).cast("long") * 60
    fraction = (F.extract(F.lit("SECOND"), col) * F.lit(1_000_000)).cast("long")
    return seconds * 1_000_000 + fraction
