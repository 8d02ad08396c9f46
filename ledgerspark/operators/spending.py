"""How spending compares: with an owner's usual amounts, and with the period before."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.periods import PERIOD_DAYS, to_datetime, ts_literal
from ledgerspark.operators.aggregates import EXPENSE


def value_range(cents: Column) -> Column:
    """A number that rises with a whole number of cents and groups values that agree in their first ten bits."""
    digits = F.length(F.regexp_replace(F.bin(cents), "^0+", ""))
    dropped = F.greatest(digits - 10, F.lit(0))
    return dropped * 1024 + F.call_function("shiftright", cents, dropped)


def exact_medians(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The exact median of ``value``, a decimal of cents and not negative, for each of ``keys``; a half stays a half.

    No task sorts all values of a group. Equal values are counted first. Then their counts in ranges tell which
    range holds the middle, and only the values in that one are put in order.
    """
    counted = values.groupBy(*keys, (F.col(value) * 100).cast("long").alias("cents")).agg(F.count("*").alias("n"))
    counted = counted.withColumn("range", value_range(F.col("cents")))
    ranges = counted.groupBy(*keys, "range").agg(F.sum("n").alias("in_range"))
    up_to = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    placed = ranges.select(*keys, "range", (F.sum("in_range").over(up_to) - F.col("in_range")).alias("before"), "in_range",
                           F.sum("in_range").over(Window.partitionBy(*keys)).alias("total"))
    # The middle two, counted from 0; they are the same for an odd number.
    low, high = F.floor((F.col("total") - 1) / 2), F.floor(F.col("total") / 2)
    middle = placed.filter((F.col("before") <= high) & (F.col("before") + F.col("in_range") > low))
    within = Window.partitionBy(*keys, "range").orderBy("cents").rowsBetween(Window.unboundedPreceding, 0)
    near = counted.join(middle, [*keys, "range"]).withColumn("end", F.col("before") + F.sum("n").over(within))
    holds = lambda rank: F.max(F.when((F.col("end") - F.col("n") <= rank) & (F.col("end") > rank), F.col("cents")))
    return near.groupBy(*keys).agg(((holds(low) + holds(high)).cast("decimal(20,0)") / 200).cast("decimal(20,3)").alias("median"))


def unusual_expenses(entries: DataFrame, factor: float | Decimal = 10) -> DataFrame:
    """Expenses more than ``factor`` times as large as the median of their owner's in the same category."""
    expenses = entries.filter((F.col("transaction_type") == F.lit(EXPENSE)) & F.col("category").isNotNull())
    expenses = expenses.select("id", "username", "category", "amount", F.abs("amount").alias("size"))
    usual = exact_medians(expenses, ["username", "category"], "size").withColumnRenamed("median", "usual")
    limit = F.col("usual") * F.lit(Decimal(str(factor)))
    return expenses.join(usual, ["username", "category"]).filter(F.col("size") > limit).select(
        "id", "username", "category", "amount", "usual")


def spending_change_by_category(accounts: DataFrame, entries: DataFrame, period: str, as_of) -> DataFrame:
    """Per account and category: spending in the period up to ``as_of``, and in the one of equal length before it."""
    end, length = to_datetime(as_of), dt.timedelta(days=PERIOD_DAYS[period])
    kept = entries.filter(
        F.col("transaction_date").between(ts_literal(end - 2 * length), ts_literal(end))
        & (F.col("transaction_type") == F.lit(EXPENSE)) & F.col("category").isNotNull())
    if "month" in entries.columns:
        first = (end - 2 * length).date().replace(day=1)
        kept = kept.filter(F.col("month").between(F.lit(first), F.lit(end.date())))
    current = F.col("transaction_date") >= ts_literal(end - length)
    total = lambda own: F.sum(F.when(own, F.abs("amount")).otherwise(0)).cast("decimal(38,2)")
    totals = kept.groupBy("username", "category").agg(total(current).alias("current_total"), total(~current).alias("previous_total"))
    change = F.col("current_total") - F.col("previous_total")
    return totals.join(accounts.select("username"), on="username", how="left_semi").select(
        "username", "category", "current_total", "previous_total", change.cast("decimal(38,2)").alias("change"),
        F.try_divide(change.cast("double") * 100, F.col("previous_total").cast("double")).alias("change_pct"))


# The same queries in SQL, over tables registered under their own names.
UNUSUAL_EXPENSES_SQL = """
WITH e AS (SELECT * FROM ledger_entries WHERE transaction_type = 'expense' AND category IS NOT NULL),
r AS (SELECT username, category, ABS(amount) AS size,
        ROW_NUMBER() OVER (PARTITION BY username, category ORDER BY ABS(amount)) AS k,
        COUNT(*) OVER (PARTITION BY username, category) AS n FROM e),
u AS (SELECT username, category, CAST(SUM(size) * 1000 // COUNT(*) AS DECIMAL(38,3)) / 1000 AS usual
      FROM r WHERE k IN ((n + 1) // 2, n // 2 + 1) GROUP BY username, category)
SELECT e.id, e.username, e.category, e.amount, CAST(u.usual AS DECIMAL(20,3)) AS usual
FROM e JOIN u USING (username, category) WHERE ABS(e.amount) > {factor} * CAST(u.usual AS DECIMAL(20,3))
"""

SPENDING_CHANGE_BY_CATEGORY_SQL = """
WITH e AS (
  SELECT username, category, ABS(amount) AS size, transaction_date >= TIMESTAMP '{as_of}' - to_days({days}) AS now
  FROM ledger_entries JOIN (SELECT username FROM ledger_accounts) USING (username)
  WHERE transaction_type = 'expense' AND category IS NOT NULL
    AND transaction_date BETWEEN TIMESTAMP '{as_of}' - to_days(2 * {days}) AND TIMESTAMP '{as_of}'
),
t AS (SELECT username, category, COALESCE(SUM(size) FILTER (WHERE now), 0) AS c, COALESCE(SUM(size) FILTER (WHERE NOT now), 0) AS p
      FROM e GROUP BY username, category)
SELECT username, category, CAST(c AS DECIMAL(38,2)) AS current_total, CAST(p AS DECIMAL(38,2)) AS previous_total,
  CAST(c - p AS DECIMAL(38,2)) AS change, CASE WHEN p <> 0 THEN CAST(c - p AS DOUBLE) * 100 / CAST(p AS DOUBLE) END AS change_pct
FROM t
"""
