"""Running totals and reconstructed balance series per account.

The reconstructed balance after an entry is the stored balance minus the account's total over the
period plus the running sum up to that entry, so the last point of the period equals the stored
balance. Entries are ordered by date (null dates last) and then by id.

All running sums are two-level scans (see ``operators.scan``): each account's rows are split by
calendar day, summed within the day, and offset by the totals of earlier days taken from the much
smaller (account, day) table. A hot account is therefore spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.periods import in_period
from ledgerspark.operators.scan import prefix_sum

# Undated entries go to a bucket after every dated one, at any bucket width.
_AFTER_ALL = "9999-12-31 23:59:59.999999"

# Bucket widths for the two-level scans: a day spreads a hot account over about a thousand tasks
# for three years of entries; hour or minute split a single very busy account-day further.
BUCKET_UNITS = ("day", "hour", "minute")


def day_bucket(column: str = "transaction_date", unit: str = "day"):
    """The ordered scan bucket of an entry: its date truncated to ``unit``; undated last."""
    if unit not in BUCKET_UNITS:
        raise ValueError(f"bucket unit must be one of {BUCKET_UNITS}")
    truncated = F.date_trunc(unit, F.col(column)).cast("timestamp_ntz")
    return F.coalesce(truncated, F.lit(_AFTER_ALL).cast("timestamp_ntz"))


def _entry_order():
    return [F.col("transaction_date").asc_nulls_last(), F.col("id").asc()]


def running_total(entries: DataFrame, period: str, as_of, bucket: str = "day") -> DataFrame:
    """Cumulative signed amount of each owner's entries within the period, in date then id order."""
    kept = (
        in_period(entries, period, as_of)
        .select("id", "username", "transaction_date", "amount")
        .withColumn("_day", day_bucket(unit=bucket))
    )
    scanned = prefix_sum(kept, "amount", ["username"], "_day", _entry_order(), "running_total")
    return scanned.select("id", "username", F.col("running_total").cast("decimal(38,2)").alias("running_total"))


def anchored_series(accounts: DataFrame, entries: DataFrame, period: str, as_of, bucket: str = "day") -> DataFrame:
    """The balance series with helper flags: id, username, transaction_date, amount, balance, is_first.

    Only entries owned exactly by an account are kept. The accounts join runs on the per-day
    bucket table, not on the entries, and the final join on (username, day) reuses the
    partitioning of the within-day scan.
    """
    kept = (
        in_period(entries, period, as_of)
        .select("id", "username", "transaction_date", "amount")
        .withColumn("_day", day_bucket(unit=bucket))
    )
    days = kept.groupBy("username", "_day").agg(F.sum("amount").alias("_day_sum"))
    days = days.join(accounts.select("username", "balance"), on="username", how="inner")
    per_account = Window.partitionBy("username")
    earlier = Window.partitionBy("username").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        "username",
        "_day",
        (
            F.col("balance")
            - F.sum("_day_sum").over(per_account)
            + F.coalesce(F.sum("_day_sum").over(earlier), F.lit(0))
        ).alias("_offset"),
        (F.col("_day") == F.min("_day").over(per_account)).alias("_first_day"),
    )
    within = Window.partitionBy("username", "_day").orderBy(*_entry_order())
    rows = kept.withColumn(
        "_within", F.sum("amount").over(within.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("_rn", F.row_number().over(within))
    series = rows.join(days, on=["username", "_day"], how="inner")
    return series.select(
        "id",
        "username",
        "transaction_date",
        "amount",
        (F.col("_offset") + F.col("_within")).cast("decimal(38,2)").alias("balance"),
        (F.col("_first_day") & (F.col("_rn") == 1)).alias("is_first"),
    )


def balance_series(accounts: DataFrame, entries: DataFrame, period: str, as_of, bucket: str = "day") -> DataFrame:
    """Each account's reconstructed balance after every entry in the period."""
    return anchored_series(accounts, entries, period, as_of, bucket).drop("is_first")


def balance_change(accounts: DataFrame, entries: DataFrame, period: str, as_of, bucket: str = "day") -> DataFrame:
    """Step from the previous point of each account's balance series; null on the first point.

    Consecutive balances differ by the later entry's amount, so the step is that amount, except on
    an account's first entry and where the stored balance is null.
    """
    series = anchored_series(accounts, entries, period, as_of, bucket)
    change = F.when(F.col("is_first") | F.col("balance").isNull(), F.lit(None)).otherwise(F.col("amount"))
    return series.select("id", "username", change.cast("decimal(38,2)").alias("change"))


def balance_stats(accounts: DataFrame, entries: DataFrame, period: str, as_of, bucket: str = "day") -> DataFrame:
    """Per account: first and last balance of the period, highest, lowest and mean step per entry."""
    return series_stats(accounts, anchored_series(accounts, entries, period, as_of, bucket))


def series_stats(accounts: DataFrame, series: DataFrame) -> DataFrame:
    """``balance_stats`` from an anchored series that is there already."""
    per_user = series.groupBy("username").agg(
        F.count(F.lit(1)).alias("entries"),
        F.max(F.when(F.col("is_first"), F.col("balance"))).alias("first_balance"),
        F.max("balance").alias("highest"),
        F.min("balance").alias("lowest"),
    )
    joined = accounts.select("username", "balance").join(per_user, on="username", how="left")
    entries_n = F.coalesce(F.col("entries"), F.lit(0)).cast("long")
    has_data = entries_n > 0
    last = F.when(has_data, F.col("balance")).cast("decimal(38,2)")
    first = F.col("first_balance").cast("decimal(38,2)")
    avg_change = F.try_divide((last - first).cast("double"), (entries_n - 1).cast("double"))
    avg_change = F.when(entries_n > 1, avg_change)
    return joined.select(
        "username",
        has_data.alias("has_data"),
        entries_n.alias("entries"),
        first.alias("first_balance"),
        last.alias("last_balance"),
        F.col("highest").cast("decimal(38,2)").alias("highest"),
        F.col("lowest").cast("decimal(38,2)").alias("lowest"),
        avg_change.alias("avg_change"),
    )


def month_end_balances(accounts: DataFrame, entries: DataFrame, period: str, as_of, bucket: str = "day") -> DataFrame:
    """Per account and calendar month with entries: the reconstructed balance after its last entry.

    Built on the anchored series, so the last month of the period ends on the stored balance.
    One grouping by (account, month) with ``max_by`` on the entry order; no per-account sort.
    """
    series = anchored_series(accounts, entries, period, as_of, bucket).filter(F.col("transaction_date").isNotNull())
    order = F.struct(F.col("transaction_date"), F.col("id"))
    monthly = series.groupBy("username", F.trunc(F.to_date("transaction_date"), "month").alias("month")).agg(
        F.max_by("balance", order).alias("balance"), F.count(F.lit(1)).cast("long").alias("entries")
    )
    return monthly.select("username", "month", "balance", "entries")


# The balance queries in SQL, over tables registered under their own names; the
# {period} placeholder takes ``period_sql(period, as_of, "e.transaction_date")``.
BALANCE_SERIES_SQL = """
WITH kept AS (
  SELECT e.id, e.username, e.transaction_date, e.amount, a.balance AS stored
  FROM ledger_entries e JOIN ledger_accounts a ON a.username = e.username
  WHERE {period}
)
SELECT id, username, transaction_date, amount,
  CAST(stored - SUM(amount) OVER (PARTITION BY username)
       + SUM(amount) OVER (PARTITION BY username ORDER BY transaction_date ASC NULLS LAST, id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS balance
FROM kept
"""

RUNNING_TOTAL_SQL = """
SELECT id, username,
  CAST(SUM(amount) OVER (PARTITION BY username ORDER BY transaction_date ASC NULLS LAST, id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_total
FROM ledger_entries e WHERE {period}
"""

BALANCE_CHANGE_SQL = """
WITH s AS ({series})
SELECT id, username,
  CAST(balance - LAG(balance) OVER (PARTITION BY username ORDER BY transaction_date ASC NULLS LAST, id)
       AS DECIMAL(38,2)) AS change
FROM s
""".replace("{series}", BALANCE_SERIES_SQL)

BALANCE_STATS_SQL = """
WITH s AS ({series}),
agg AS (
  SELECT username, COUNT(*) AS n,
    arg_min(balance, (transaction_date IS NULL, transaction_date, id)) AS first_balance,
    arg_max(balance, (transaction_date IS NULL, transaction_date, id)) AS last_balance,
    MAX(balance) AS highest, MIN(balance) AS lowest
  FROM s GROUP BY username
)
SELECT a.username, COALESCE(n, 0) > 0 AS has_data, CAST(COALESCE(n, 0) AS BIGINT) AS entries,
  CAST(first_balance AS DECIMAL(38,2)) AS first_balance, CAST(last_balance AS DECIMAL(38,2)) AS last_balance,
  CAST(highest AS DECIMAL(38,2)) AS highest, CAST(lowest AS DECIMAL(38,2)) AS lowest,
  CASE WHEN n > 1 THEN CAST(last_balance - first_balance AS DOUBLE) / (n - 1) END AS avg_change
FROM ledger_accounts a LEFT JOIN agg USING (username)
""".replace("{series}", BALANCE_SERIES_SQL)

MONTH_END_BALANCES_SQL = """
WITH s AS ({series})
SELECT username, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
  arg_max(balance, (transaction_date, id)) AS balance, COUNT(*) AS entries
FROM s WHERE transaction_date IS NOT NULL GROUP BY 1, 2
""".replace("{series}", BALANCE_SERIES_SQL)
