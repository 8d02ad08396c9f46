"""Per-account and per-category aggregates behind the dashboard reports and monitoring jobs.

Every aggregate groups the entries first (partial aggregation runs before the shuffle, so a hot
account sends one partial row per task, not its rows) and only then joins the much smaller result
to the accounts. Types compare exactly: only ``income`` and ``expense`` are counted as such.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.formatting import month_start, percent
from ledgerspark.functions.periods import in_period
from ledgerspark.functions.search import matches_search

INCOME, EXPENSE = "income", "expense"


def _is(kind: str) -> Column:
    return F.col("transaction_type") == F.lit(kind)


def _sum_if(kind: str) -> Column:
    return F.sum(F.when(_is(kind), F.col("amount")))


def _count_if(kind: str) -> Column:
    return F.count(F.when(_is(kind), F.lit(1)))


def _total(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast("decimal(38,2)")


def type_totals(entries: DataFrame, period: str, as_of) -> DataFrame:
    """Per owner: sum and count of income and of expense entries within the period."""
    kept = in_period(entries, period, as_of).filter(F.col("transaction_type").isin(INCOME, EXPENSE))
    return kept.groupBy("username").agg(
        _sum_if(INCOME).alias("inc_sum"), _count_if(INCOME).alias("inc_n"),
        _sum_if(EXPENSE).alias("exp_sum"), _count_if(EXPENSE).alias("exp_n"),
    )


def ledger_totals(entries: DataFrame, period: str, as_of) -> DataFrame:
    """Per owner, type and category: ``signed`` and ``magnitude`` sums and the number of income and expense entries.

    All reports by type or category follow from this one small table, so a job that builds several
    of them reads the ledger once.
    """
    kept = in_period(entries, period, as_of).filter(F.col("transaction_type").isin(INCOME, EXPENSE))
    return kept.groupBy("username", "transaction_type", "category").agg(
        F.sum("amount").alias("signed"), F.sum(F.abs(F.col("amount"))).alias("magnitude"), F.count("*").alias("entries"))


def type_totals_from(totals: DataFrame) -> DataFrame:
    """What ``type_totals`` returns, from ``ledger_totals``."""
    def number(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(_is(kind), F.col("entries"))), F.lit(0))

    return totals.groupBy("username").agg(
        F.sum(F.when(_is(INCOME), F.col("signed"))).alias("inc_sum"), number(INCOME).alias("inc_n"),
        F.sum(F.when(_is(EXPENSE), F.col("signed"))).alias("exp_sum"), number(EXPENSE).alias("exp_n"),
    )


def category_totals_from(totals: DataFrame, kind: str) -> DataFrame:
    """What ``category_totals`` returns, from ``ledger_totals``."""
    value = F.col("signed" if kind == INCOME else "magnitude")
    return totals.filter(_is(kind) & F.col("category").isNotNull()).select(
        "username", "category", value.cast("decimal(38,2)").alias("total"))


def income_expense_stats(accounts: DataFrame, entries: DataFrame, period: str, as_of) -> DataFrame:
    """Per account: mean and total income, mean (signed) and absolute total expense; 0 when none."""
    return stats_of_types(accounts, type_totals(entries, period, as_of))


def stats_of_types(accounts: DataFrame, per_user: DataFrame) -> DataFrame:
    """``income_expense_stats`` from the result of ``type_totals``."""
    joined = accounts.select("username").join(per_user, on="username", how="left")

    def mean(s: str, n: str) -> Column:
        return F.coalesce(F.try_divide(F.col(s).cast("double"), F.col(n).cast("double")), F.lit(0.0))

    return joined.select(
        "username",
        mean("inc_sum", "inc_n").alias("income_mean"),
        _total(F.col("inc_sum")).alias("income_total"),
        mean("exp_sum", "exp_n").alias("expense_mean"),
        _total(F.abs(F.col("exp_sum"))).alias("expense_total"),
    )


def income_expense_entries(entries: DataFrame, period: str, as_of) -> DataFrame:
    """The points of the income and expense series, without their places: no entry has to move for them."""
    return in_period(entries, period, as_of).filter(F.col("transaction_type").isin(INCOME, EXPENSE)).select(
        "id", "username", "transaction_type", "transaction_date", "amount")


def income_expense_series(entries: DataFrame, period: str, as_of) -> DataFrame:
    """Date-ordered income and expense series per owner, with each entry's place in its series."""
    from ledgerspark.operators.balances import day_bucket
    from ledgerspark.operators.scan import prefix_sum

    kept = income_expense_entries(entries, period, as_of).withColumn("_day", day_bucket())
    order = [F.col("transaction_date").asc_nulls_last(), F.col("id").asc()]
    ranked = prefix_sum(kept, F.lit(1), ["username", "transaction_type"], "_day", order, "position")
    return ranked.select(
        "id", "username", "transaction_type", F.col("position").cast("int").alias("position"),
        "transaction_date", "amount",
    )


def category_totals(entries: DataFrame, kind: str, period: str, as_of) -> DataFrame:
    """Per (owner, category): income summed as stored, or expense summed by magnitude."""
    kept = in_period(entries, period, as_of).filter(_is(kind) & F.col("category").isNotNull())
    value = F.col("amount") if kind == INCOME else F.abs(F.col("amount"))
    return kept.groupBy("username", "category").agg(F.sum(value).cast("decimal(38,2)").alias("total"))


def income_by_category(entries: DataFrame, period: str, as_of) -> DataFrame:
    return category_totals(entries, INCOME, period, as_of)


def expense_by_category(entries: DataFrame, period: str, as_of) -> DataFrame:
    return category_totals(entries, EXPENSE, period, as_of)


def category_shares(entries: DataFrame, kind: str, period: str, as_of) -> DataFrame:
    """Each category's share of its owner's categorised total; null when that total is 0."""
    return shares_of(category_totals(entries, kind, period, as_of))


def shares_of(totals: DataFrame) -> DataFrame:
    """``category_shares`` from the result of ``category_totals``."""
    owner_total = F.sum("total").over(Window.partitionBy("username"))
    share = F.try_divide(F.col("total").cast("double"), owner_total.cast("double"))
    share = F.when(owner_total != 0, share)
    return totals.select("username", "category", "total", share.alias("share"))


def income_shares(entries: DataFrame, period: str, as_of) -> DataFrame:
    return category_shares(entries, INCOME, period, as_of)


def expense_shares(entries: DataFrame, period: str, as_of) -> DataFrame:
    return category_shares(entries, EXPENSE, period, as_of)


def top_category(entries: DataFrame, kind: str, period: str, as_of) -> DataFrame:
    """Per owner, the category with the largest total; a tie goes to the first in code-point order."""
    return top_of(category_totals(entries, kind, period, as_of))


def top_of(totals: DataFrame) -> DataFrame:
    """``top_category`` from the result of ``category_totals``."""
    best = totals.groupBy("username").agg(
        F.min(F.struct((-F.col("total")).alias("neg"), F.col("category").alias("category"))).alias("b")
    )
    return best.select(
        "username", F.col("b.category").alias("category"), (-F.col("b.neg")).cast("decimal(38,2)").alias("total")
    )


def top_income_category(entries: DataFrame, period: str, as_of) -> DataFrame:
    return top_category(entries, INCOME, period, as_of)


def top_expense_category(entries: DataFrame, period: str, as_of) -> DataFrame:
    return top_category(entries, EXPENSE, period, as_of)


def income_vs_expense(accounts: DataFrame, entries: DataFrame, period: str, as_of) -> DataFrame:
    """Per account: both totals and each as a percentage of their sum, when that sum is above 0."""
    return types_compared(accounts, type_totals(entries, period, as_of))


def types_compared(accounts: DataFrame, per_user: DataFrame) -> DataFrame:
    """``income_vs_expense`` from the result of ``type_totals``."""
    joined = accounts.select("username").join(per_user, on="username", how="left")
    inc = _total(F.col("inc_sum"))
    exp = _total(F.abs(F.col("exp_sum")))
    both = inc + exp
    return joined.select(
        "username", inc.alias("income_total"), exp.alias("expense_total"),
        percent(inc, both).alias("income_pct"), percent(exp, both).alias("expense_pct"),
    )


def account_summary(accounts: DataFrame, entries: DataFrame, q: str) -> DataFrame:
    """Per account: stored balance, income total and absolute expense total over searched entries."""
    kept = entries.filter(matches_search(q, "category", "description"))
    kept = kept.filter(F.col("transaction_type").isin(INCOME, EXPENSE))
    per_user = kept.groupBy("username").agg(_sum_if(INCOME).alias("inc"), _sum_if(EXPENSE).alias("exp"))
    joined = accounts.select("username", "balance").join(per_user, on="username", how="left")
    return joined.select(
        "username", "balance", _total(F.col("inc")).alias("total_income"),
        _total(F.abs(F.col("exp"))).alias("total_expense"),
    )


def monthly_cashflow(entries: DataFrame) -> DataFrame:
    """Per owner and calendar month: income, absolute expense, net change and entry count."""
    dated = entries.filter(F.col("transaction_date").isNotNull()).withColumn("month", month_start("transaction_date"))
    return cashflow_totals(dated)


def cashflow_totals(dated: DataFrame) -> DataFrame:
    """Monthly totals of entries that already carry their ``month``."""
    agg = dated.groupBy("username", "month").agg(
        _sum_if(INCOME).alias("inc"), _sum_if(EXPENSE).alias("exp"),
        F.sum("amount").alias("net"), F.count(F.lit(1)).alias("entries"),
    )
    return agg.select(
        "username", "month", _total(F.col("inc")).alias("income"),
        _total(F.abs(F.col("exp"))).alias("expense"), _total(F.col("net")).alias("net"),
        F.col("entries").cast("long").alias("entries"),
    )


def category_month_totals(entries: DataFrame) -> DataFrame:
    """Per owner, month and expense category: spending by magnitude and entry count."""
    kept = entries.filter(
        _is(EXPENSE) & F.col("category").isNotNull() & F.col("transaction_date").isNotNull()
    ).withColumn("month", month_start("transaction_date"))
    return kept.groupBy("username", "month", "category").agg(
        F.sum(F.abs("amount")).cast("decimal(38,2)").alias("total"),
        F.count(F.lit(1)).cast("long").alias("entries"),
    )


def balance_drift(accounts: DataFrame, entries: DataFrame) -> DataFrame:
    """Per account: stored balance, the sum of all its entries, and the difference."""
    per_user = entries.groupBy("username").agg(
        F.sum("amount").alias("s"), F.count(F.lit(1)).alias("n")
    )
    joined = accounts.select("username", "balance").join(per_user, on="username", how="left")
    ledger_sum = _total(F.col("s"))
    return joined.select(
        "username", "balance", ledger_sum.alias("ledger_sum"),
        (F.col("balance") - ledger_sum).cast("decimal(38,2)").alias("drift"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("entries"),
    )


def account_activity(accounts: DataFrame, entries: DataFrame) -> DataFrame:
    """Per account: entry count, first and last dated entry, and months with a dated entry.

    Distinct months are counted in two grouping steps, (owner, month) then owner, so no task
    holds a hot account's rows.
    """
    monthly = entries.withColumn("month", month_start("transaction_date")).groupBy("username", "month").agg(
        F.count(F.lit(1)).alias("n"), F.min("transaction_date").alias("lo"), F.max("transaction_date").alias("hi")
    )
    per_user = monthly.groupBy("username").agg(
        F.sum("n").alias("n"), F.min("lo").alias("first_date"), F.max("hi").alias("last_date"),
        F.count("month").alias("active_months"),
    )
    joined = accounts.select("username").join(per_user, on="username", how="left")
    return joined.select(
        "username", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("entries"), "first_date", "last_date",
        F.coalesce(F.col("active_months"), F.lit(0)).cast("long").alias("active_months"),
    )


def category_amount_quantiles(entries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per expense category: exact entry count and approximate median and 90th percentile size.

    ``percentile_approx`` merges fixed-size quantile summaries, so a hot category costs no more
    memory than a small one; ``accuracy`` 10000 bounds the rank error at 0.01% of the count.
    """
    kept = entries.filter(_is(EXPENSE) & F.col("category").isNotNull())
    agg = kept.groupBy("category").agg(
        F.count(F.lit(1)).cast("long").alias("entries"),
        F.percentile_approx(F.abs("amount"), [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select(
        "category", "entries", F.col("q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("q")[1].cast("decimal(18,2)").alias("p90"),
    )


def distinct_spenders_by_category(entries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month and expense category: estimated number of distinct spending owners (HyperLogLog++)."""
    kept = entries.filter(
        _is(EXPENSE) & F.col("category").isNotNull() & F.col("transaction_date").isNotNull()
    ).withColumn("month", month_start("transaction_date"))
    agg = kept.groupBy("month", "category").agg(F.approx_count_distinct("username", rsd).alias("spenders"))
    return agg.select("month", "category", F.greatest(F.col("spenders"), F.lit(1)).cast("long").alias("spenders"))


# The same queries in SQL, over tables registered under their own names. {period} takes
# ``period_sql(period, as_of)`` and {search} a SQL search predicate.
INCOME_EXPENSE_STATS_SQL = """
WITH k AS (SELECT * FROM ledger_entries WHERE {period}),
g AS (
  SELECT username,
    AVG(CASE WHEN transaction_type = 'income' THEN CAST(amount AS DOUBLE) END) AS im,
    SUM(CASE WHEN transaction_type = 'income' THEN amount END) AS it,
    AVG(CASE WHEN transaction_type = 'expense' THEN CAST(amount AS DOUBLE) END) AS em,
    SUM(CASE WHEN transaction_type = 'expense' THEN amount END) AS et
  FROM k GROUP BY username
)
SELECT a.username, COALESCE(im, 0) AS income_mean, CAST(COALESCE(it, 0) AS DECIMAL(38,2)) AS income_total,
  COALESCE(em, 0) AS expense_mean, CAST(COALESCE(ABS(et), 0) AS DECIMAL(38,2)) AS expense_total
FROM ledger_accounts a LEFT JOIN g USING (username)
"""

INCOME_EXPENSE_SERIES_SQL = """
SELECT id, username, transaction_type,
  CAST(ROW_NUMBER() OVER (PARTITION BY username, transaction_type
                          ORDER BY transaction_date ASC NULLS LAST, id) AS INTEGER) AS position,
  transaction_date, amount
FROM ledger_entries WHERE transaction_type IN ('income', 'expense') AND {period}
"""

INCOME_BY_CATEGORY_SQL = """
SELECT username, category, CAST(SUM(amount) AS DECIMAL(38,2)) AS total
FROM ledger_entries WHERE transaction_type = 'income' AND category IS NOT NULL AND {period}
GROUP BY username, category
"""

EXPENSE_BY_CATEGORY_SQL = """
SELECT username, category, CAST(SUM(ABS(amount)) AS DECIMAL(38,2)) AS total
FROM ledger_entries WHERE transaction_type = 'expense' AND category IS NOT NULL AND {period}
GROUP BY username, category
"""

INCOME_SHARES_SQL = """
WITH t AS ({totals})
SELECT username, category, total,
  CASE WHEN SUM(total) OVER (PARTITION BY username) <> 0
       THEN CAST(total AS DOUBLE) / CAST(SUM(total) OVER (PARTITION BY username) AS DOUBLE) END AS share
FROM t
""".replace("{totals}", INCOME_BY_CATEGORY_SQL)

EXPENSE_SHARES_SQL = INCOME_SHARES_SQL.replace(INCOME_BY_CATEGORY_SQL, EXPENSE_BY_CATEGORY_SQL)

TOP_INCOME_CATEGORY_SQL = """
WITH t AS ({totals})
SELECT username, arg_min(category, (-total, category)) AS category, MAX(total) AS total
FROM t GROUP BY username
""".replace("{totals}", INCOME_BY_CATEGORY_SQL)

TOP_EXPENSE_CATEGORY_SQL = TOP_INCOME_CATEGORY_SQL.replace(INCOME_BY_CATEGORY_SQL, EXPENSE_BY_CATEGORY_SQL)

INCOME_VS_EXPENSE_SQL = """
WITH g AS (
  SELECT username, SUM(CASE WHEN transaction_type = 'income' THEN amount END) AS i,
    ABS(SUM(CASE WHEN transaction_type = 'expense' THEN amount END)) AS e
  FROM ledger_entries WHERE {period} GROUP BY username
), t AS (
  SELECT a.username, CAST(COALESCE(i, 0) AS DECIMAL(38,2)) AS income_total,
    CAST(COALESCE(e, 0) AS DECIMAL(38,2)) AS expense_total
  FROM ledger_accounts a LEFT JOIN g USING (username)
)
SELECT username, income_total, expense_total,
  CASE WHEN income_total + expense_total > 0
       THEN CAST(income_total AS DOUBLE) * 100 / CAST(income_total + expense_total AS DOUBLE) END AS income_pct,
  CASE WHEN income_total + expense_total > 0
       THEN CAST(expense_total AS DOUBLE) * 100 / CAST(income_total + expense_total AS DOUBLE) END AS expense_pct
FROM t
"""

ACCOUNT_SUMMARY_SQL = """
WITH g AS (
  SELECT username, SUM(CASE WHEN transaction_type = 'income' THEN amount END) AS i,
    ABS(SUM(CASE WHEN transaction_type = 'expense' THEN amount END)) AS e
  FROM ledger_entries WHERE {search} GROUP BY username
)
SELECT a.username, a.balance, CAST(COALESCE(i, 0) AS DECIMAL(38,2)) AS total_income,
  CAST(COALESCE(e, 0) AS DECIMAL(38,2)) AS total_expense
FROM ledger_accounts a LEFT JOIN g USING (username)
"""

MONTHLY_CASHFLOW_SQL = """
SELECT username, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
  CAST(COALESCE(SUM(CASE WHEN transaction_type = 'income' THEN amount END), 0) AS DECIMAL(38,2)) AS income,
  CAST(COALESCE(ABS(SUM(CASE WHEN transaction_type = 'expense' THEN amount END)), 0) AS DECIMAL(38,2)) AS expense,
  CAST(SUM(amount) AS DECIMAL(38,2)) AS net, COUNT(*) AS entries
FROM ledger_entries WHERE transaction_date IS NOT NULL GROUP BY 1, 2
"""

CATEGORY_MONTH_TOTALS_SQL = """
SELECT username, CAST(date_trunc('month', transaction_date) AS DATE) AS month, category,
  CAST(SUM(ABS(amount)) AS DECIMAL(38,2)) AS total, COUNT(*) AS entries
FROM ledger_entries
WHERE transaction_type = 'expense' AND category IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY 1, 2, 3
"""

BALANCE_DRIFT_SQL = """
WITH g AS (SELECT username, SUM(amount) AS s, COUNT(*) AS n FROM ledger_entries GROUP BY username)
SELECT a.username, a.balance, CAST(COALESCE(s, 0) AS DECIMAL(38,2)) AS ledger_sum,
  CAST(a.balance - COALESCE(s, 0) AS DECIMAL(38,2)) AS drift, COALESCE(n, 0) AS entries
FROM ledger_accounts a LEFT JOIN g USING (username)
"""

ACCOUNT_ACTIVITY_SQL = """
WITH g AS (
  SELECT username, COUNT(*) AS n, MIN(transaction_date) AS first_date, MAX(transaction_date) AS last_date,
    COUNT(DISTINCT date_trunc('month', transaction_date)) AS m
  FROM ledger_entries GROUP BY username
)
SELECT a.username, COALESCE(n, 0) AS entries, first_date, last_date, COALESCE(m, 0) AS active_months
FROM ledger_accounts a LEFT JOIN g USING (username)
"""
