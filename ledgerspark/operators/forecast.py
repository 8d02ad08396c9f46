"""What recurring entries will do to balances."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.periods import epoch_micros, to_datetime, ts_literal
from ledgerspark.operators.scan import prefix_sum

DAY = 86_400_000_000


def repeats_until(moment) -> Column:
    """How often a recurring entry has come back by then; not above 0 if it has not."""
    # Whole days first: days in microseconds times the recurrence could exceed a bigint.
    gap = epoch_micros(ts_literal(moment)) - epoch_micros("transaction_date")
    days = F.floor(gap / F.lit(DAY).cast("decimal(20,0)"))
    return F.floor(days / F.col("recurrence").cast("decimal(10,0)")).cast("long")


def occurrences(entries: DataFrame, after, until, nth: str | None = None) -> DataFrame:
    """Every repetition of a recurring entry later than ``after`` and up to ``until``: its columns and ``at``.

    An entry with a recurrence of r days above 0 comes back r, 2r, 3r and so on days after its date. A column
    ``nth`` tells which repetition it is, from 1.
    """
    recurring = entries.filter((F.col("recurrence") > 0) & F.col("transaction_date").isNotNull())
    first, last = F.greatest(repeats_until(after) + 1, F.lit(1)), repeats_until(until)
    counted = recurring.withColumn("first", first).withColumn("last", last).filter("first <= last")
    each = counted.withColumn("repetition", F.explode(F.sequence("first", "last")))
    days = (F.col("repetition") * F.col("recurrence")).cast("int")
    each = each.withColumn("at", F.col("transaction_date") + F.make_dt_interval(days)).drop("first", "last")
    return each.withColumnRenamed("repetition", nth) if nth else each.drop("repetition")


def balance_forecast(accounts: DataFrame, entries: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Per account: how recurring entries move its balance over the next ``days``, and when it falls below zero.

    What one account does at the same moment applies together. A null balance leaves the results null.
    """
    start = to_datetime(as_of)
    coming = occurrences(entries.select("username", "transaction_date", "amount", "recurrence"), start, start + dt.timedelta(days=days))
    # The stored balance counts as what comes first. So every sum is a level, and no task has to bring a busy
    # account's occurrences to its balance.
    moves = coming.select("username", "at", "amount", F.lit(1).alias("n")).unionByName(
        accounts.select("username", ts_literal(start).alias("at"), F.col("balance").alias("amount"), F.lit(0).alias("n")))
    levels = prefix_sum(moves.withColumn("day", F.to_date("at")), "amount", ["username"], "day", [F.col("at")], "level", together=True)
    per_account = levels.groupBy("username").agg(
        F.sum("n").alias("n"), F.sum("amount").alias("end"), F.min("level").alias("lowest"),
        F.min(F.when(F.col("level") < 0, F.col("at"))).alias("below"))
    known = lambda column: F.when(F.col("balance").isNotNull(), F.col(column))
    return accounts.select("username", "balance").join(per_account, on="username", how="left").select(
        "username", "balance", F.coalesce("n", F.lit(0)).cast("long").alias("occurrences"),
        known("end").cast("decimal(38,2)").alias("end_balance"), known("lowest").cast("decimal(38,2)").alias("lowest_balance"),
        known("below").alias("below_zero_at"))


# The same query in SQL, over tables registered under their own names.
BALANCE_FORECAST_SQL = """
WITH o AS (
  SELECT e.username, e.amount, e.transaction_date + to_days(CAST(k * e.recurrence AS INTEGER)) AS moment
  FROM ledger_entries e, LATERAL (SELECT unnest(range(
    greatest(1, CAST(floor(epoch_us(TIMESTAMP '{as_of}' - e.transaction_date) / 86400000000.0 / e.recurrence) AS BIGINT) - 1),
    CAST(floor(epoch_us(TIMESTAMP '{as_of}' - e.transaction_date) / 86400000000.0 / e.recurrence) AS BIGINT)
      + {days} // e.recurrence + 3)) AS k) AS t
  WHERE e.recurrence > 0 AND e.transaction_date IS NOT NULL
),
m AS (SELECT username, moment, SUM(amount) AS amount, COUNT(*) AS n FROM o
      WHERE moment > TIMESTAMP '{as_of}' AND moment <= TIMESTAMP '{as_of}' + to_days({days}) GROUP BY username, moment),
l AS (SELECT a.username, m.moment, m.amount, m.n,
        a.balance + SUM(m.amount) OVER (PARTITION BY a.username ORDER BY m.moment) AS level
      FROM m JOIN ledger_accounts a USING (username)),
s AS (SELECT username, SUM(n) AS n, SUM(amount) AS total, MIN(level) AS lowest, MIN(moment) FILTER (WHERE level < 0) AS below
      FROM l GROUP BY username)
SELECT a.username, a.balance, CAST(COALESCE(s.n, 0) AS BIGINT) AS occurrences,
  CAST(a.balance + COALESCE(s.total, 0) AS DECIMAL(38,2)) AS end_balance,
  CAST(CASE WHEN a.balance IS NOT NULL THEN least(a.balance, COALESCE(s.lowest, a.balance)) END AS DECIMAL(38,2)) AS lowest_balance,
  CASE WHEN a.balance < 0 THEN TIMESTAMP '{as_of}' ELSE s.below END AS below_zero_at
FROM ledger_accounts a LEFT JOIN s USING (username)
"""
