"""Ledger data-quality findings: orphaned owners and accidental double submissions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.parsing import strip_white_space
from ledgerspark.functions.periods import epoch_micros

# Fields that must all be equal (nulls equal) for two entries to be the same submission.
SUBMISSION_FIELDS = ("username", "amount", "category", "transaction_type", "recurrence", "description")


def orphan_entries(accounts: DataFrame, entries: DataFrame) -> DataFrame:
    """Entry owners matching no account exactly, with the one account they match loosely, if any.

    Loosely means equal after trimming white space and lower-casing both sides; owners matching
    several accounts that way get no suggestion.
    """
    per_owner = entries.groupBy("username").agg(
        F.count(F.lit(1)).cast("long").alias("entries"), F.sum("amount").cast("decimal(38,2)").alias("amount_sum")
    )
    orphans = per_owner.join(accounts.select("username"), on="username", how="left_anti")
    loose = F.lower(strip_white_space("username"))
    candidates = accounts.select(loose.alias("_key"), "username").groupBy("_key").agg(
        F.count(F.lit(1)).alias("_n"), F.min("username").alias("_name")
    )
    suggestion = candidates.select("_key", F.when(F.col("_n") == 1, F.col("_name")).alias("near_account"))
    joined = orphans.withColumn("_key", loose).join(suggestion, on="_key", how="left")
    return joined.select("username", "entries", "amount_sum", "near_account")


def repeated_submissions(entries: DataFrame, window_seconds: int = 5) -> DataFrame:
    """Pairs (id, earlier_id) of entries equal in every submitted field and dated within the window.

    A band join: each entry is keyed by its time bucket of ``window_seconds`` and joined to the
    entries of its own and the previous bucket (two copies of each row cross the shuffle), so
    equal submissions are only paired when they are close in time, and each pair is kept once.
    """
    width = window_seconds * 1_000_000
    dated = entries.filter(F.col("transaction_date").isNotNull()).select(
        "id", *[f for f in SUBMISSION_FIELDS], "transaction_date",
    )
    dated = dated.withColumn("_us", epoch_micros("transaction_date"))
    dated = dated.withColumn("_b", F.expr(f"floor(_us / {width})").cast("long"))
    left = dated.alias("l")
    right = dated.select(
        *[F.col(c).alias(f"r_{c}") for c in ["id", *SUBMISSION_FIELDS, "_us", "_b"]],
        F.explode(F.array(F.col("_b"), F.col("_b") + 1)).alias("r_key"),
    )
    cond = [F.col("l._b") == F.col("r_key")]
    cond += [F.col(f"l.{f}").eqNullSafe(F.col(f"r_{f}")) for f in SUBMISSION_FIELDS]
    # A pair in one bucket meets twice (once per orientation) and keeps the one with the higher
    # id on the left; a pair in neighbouring buckets meets once, with the later bucket on the left.
    once = (F.col("l._b") > F.col("r__b")) | (F.col("l.id") > F.col("r_id"))
    close = F.abs(F.col("l._us") - F.col("r__us")) <= F.lit(width)
    pairs = left.join(right, on=cond, how="inner").filter(once & close)
    return pairs.select(
        F.greatest(F.col("l.id"), F.col("r_id")).alias("id"), F.least(F.col("l.id"), F.col("r_id")).alias("earlier_id")
    )


def repeats_earlier(username: Column | str = "username", window_seconds: int = 5) -> Column:
    """Whether ``repeated_submissions`` pairs an entry of ``username`` with an earlier one.

    A window over equal entries in order of time, so each entry crosses the shuffle once.
    """
    width, at = window_seconds * 1_000_000, epoch_micros("transaction_date")
    equal = Window.partitionBy(username, *SUBMISSION_FIELDS[1:]).orderBy(at).rangeBetween(-width, width)
    return F.col("transaction_date").isNotNull() & (F.min("id").over(equal) < F.col("id"))


ORPHAN_ENTRIES_SQL = """
WITH o AS (
  SELECT username, COUNT(*) AS entries, CAST(SUM(amount) AS DECIMAL(38,2)) AS amount_sum
  FROM ledger_entries WHERE username NOT IN (SELECT username FROM ledger_accounts) GROUP BY username
), k AS (
  SELECT lower(regexp_replace(username, '^\\s+|\\s+$', '', 'g')) AS key, COUNT(*) AS n, MIN(username) AS name
  FROM ledger_accounts GROUP BY 1
)
SELECT o.username, entries, amount_sum, CASE WHEN n = 1 THEN name END AS near_account
FROM o LEFT JOIN k ON k.key = lower(regexp_replace(o.username, '^\\s+|\\s+$', '', 'g'))
"""

REPEATED_SUBMISSIONS_SQL = """
SELECT l.id, r.id AS earlier_id
FROM ledger_entries l JOIN ledger_entries r
  ON l.username = r.username AND l.amount = r.amount
 AND l.category IS NOT DISTINCT FROM r.category
 AND l.transaction_type IS NOT DISTINCT FROM r.transaction_type
 AND l.recurrence IS NOT DISTINCT FROM r.recurrence
 AND l.description IS NOT DISTINCT FROM r.description
WHERE l.id > r.id AND l.transaction_date IS NOT NULL AND r.transaction_date IS NOT NULL
  AND abs(epoch_us(l.transaction_date) - epoch_us(r.transaction_date)) <= 5000000
"""
