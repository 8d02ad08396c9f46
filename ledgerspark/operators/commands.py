"""The log of write requests: parsing, ownership checks, bulk changes and ordered application.

Requests are rows of ``entry_commands``; a redelivered request repeats its ``seq`` and is applied
once. The single-purpose jobs (set_balances, add_entries, edit_entries, delete_entries) each apply
one kind of request to the stored ledger; ``apply_command_log`` applies the whole mixed log in
``seq`` order and reports every request's outcome and the balance after it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.periods import epoch_micros
from ledgerspark.functions.parsing import parse_amount, parse_recurrence, signed_amount
from ledgerspark.config import cut_lineage
from ledgerspark.functions.formatting import month_start
from ledgerspark.operators.filters import ENTRY_COLUMNS
from ledgerspark.operators.scan import in_ranges, prefix_max_before, with_ranges

ENTRY_OPS = ("add", "edit", "delete")
OPS = (*ENTRY_OPS, "set_balance")
OUTCOME_COLUMNS = ["seq", "username", "op", "tx_id", "status", "balance_after"]
MIN_SEQ = -(1 << 63)
# What statuses, balances and monthly totals need of a stored entry.
NAMED_COLUMNS = ["id", "username", "transaction_date", "amount", "transaction_type"]


def distinct_requests(commands: DataFrame) -> DataFrame:
    """One row per ``seq``; rows that share a ``seq`` are copies of one request."""
    return commands.dropDuplicates(["seq"])


def with_parsed_values(commands: DataFrame) -> DataFrame:
    """Add ``amount_value``, ``amount_ok``, ``recurrence_value`` and ``recurrence_ok``."""
    return (
        commands.withColumn("amount_value", parse_amount("amount"))
        .withColumn("amount_ok", F.col("amount_value").isNotNull())
        .withColumn("recurrence_value", parse_recurrence("recurrence"))
        .withColumn("recurrence_ok", F.col("recurrence_value").isNotNull())
    )


def parse_command_values(commands: DataFrame) -> DataFrame:
    """Per request: amount as exact cents and recurrence as whole days, each with an ok flag."""
    parsed = with_parsed_values(distinct_requests(commands))
    return parsed.select("seq", "amount_value", "amount_ok", "recurrence_value", "recurrence_ok")


def signed_amounts(commands: DataFrame) -> DataFrame:
    """Add and edit requests with a parsing amount, and that amount with its stored sign."""
    parsed = with_parsed_values(distinct_requests(commands))
    kept = parsed.filter(F.col("op").isin("add", "edit") & F.col("amount_ok"))
    return kept.select(
        "seq", "transaction_type", "amount_value",
        signed_amount("amount_value", "transaction_type").cast("decimal(18,2)").alias("signed_amount"),
    )


def command_ownership(commands: DataFrame, entries: DataFrame) -> DataFrame:
    """Edit and delete requests labelled ok, not_authorized or not_found against stored entries."""
    reqs = distinct_requests(commands).filter(F.col("op").isin("edit", "delete"))
    owners = entries.select(F.col("id").alias("tx_id"), F.col("username").alias("owner"))
    joined = reqs.join(owners, on="tx_id", how="left")
    status = (
        F.when(F.col("owner").isNull(), F.lit("not_found"))
        .when(F.col("owner") != F.col("username"), F.lit("not_authorized"))
        .otherwise(F.lit("ok"))
    )
    return joined.select("seq", "tx_id", status.alias("status"))


def _account_names(accounts: DataFrame) -> DataFrame:
    return accounts.select("username").distinct()


def set_balances(commands: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account: the latest valid set-balance value, or the stored balance; and whether it changed."""
    reqs = with_parsed_values(distinct_requests(commands)).filter(
        (F.col("op") == F.lit("set_balance")) & F.col("amount_ok")
    )
    latest = reqs.groupBy("username").agg(F.max_by("amount_value", "seq").alias("new_balance"))
    joined = accounts.join(latest, on="username", how="left")
    return joined.select(
        "username",
        F.when(F.col("new_balance").isNotNull(), F.col("new_balance")).otherwise(F.col("balance"))
        .cast("decimal(18,2)").alias("balance"),
        F.col("new_balance").isNotNull().alias("changed"),
    )


def updated_accounts(accounts: DataFrame, balances: DataFrame) -> DataFrame:
    """The accounts table with ``balance`` replaced from a (username, balance) table where present."""
    new = balances.select("username", F.col("balance").alias("_new_balance"))
    joined = accounts.join(new, on="username", how="left")
    return joined.select(
        "id", "first_name", "last_name", "email", "username",
        F.coalesce(F.col("_new_balance"), F.col("balance")).cast("decimal(18,2)").alias("balance"),
    )


def add_entries(commands: DataFrame, accounts: DataFrame, entries: DataFrame) -> DataFrame:
    """Accepted add requests as signed entries; the first valid add of an unused id wins."""
    reqs = with_parsed_values(distinct_requests(commands)).filter(F.col("op") == F.lit("add"))
    valid = (
        reqs.join(_account_names(accounts), on="username", how="left_semi")
        .filter(F.col("tx_id").isNotNull() & F.col("amount_ok") & F.col("recurrence_ok"))
        .join(entries.select(F.col("id").alias("tx_id")), on="tx_id", how="left_anti")
    )
    first = valid.groupBy("tx_id").agg(F.min("seq").alias("seq"))
    accepted = valid.join(first, on=["tx_id", "seq"], how="left_semi")
    return accepted.select(
        F.col("tx_id").alias("id"), "username", F.col("ts").alias("transaction_date"),
        signed_amount("amount_value", "transaction_type").cast("decimal(18,2)").alias("amount"),
        "category", "transaction_type", F.col("recurrence_value").alias("recurrence"), "description",
    )


def raise_balances(accounts: DataFrame, changes: DataFrame, value: str = "amount") -> DataFrame:
    """Accounts with ``balance`` (null as 0) moved by the per-owner sum of ``value`` in ``changes``."""
    moved = changes.groupBy("username").agg(F.sum(value).alias("_delta"))
    joined = accounts.join(moved, on="username", how="left")
    balance = F.when(
        F.col("_delta").isNotNull(), F.coalesce(F.col("balance"), F.lit(0)) + F.col("_delta")
    ).otherwise(F.col("balance"))
    return joined.select(
        "id", "first_name", "last_name", "email", "username", balance.cast("decimal(18,2)").alias("balance")
    )


def edit_entries(commands: DataFrame, entries: DataFrame) -> DataFrame:
    """Stored entries after their latest accepted edit, with the amount change of each."""
    reqs = with_parsed_values(distinct_requests(commands)).filter(
        (F.col("op") == F.lit("edit")) & F.col("amount_ok") & F.col("recurrence_ok")
    )
    owners = entries.select(F.col("id").alias("tx_id"), F.col("username").alias("owner"))
    accepted = reqs.join(owners, on="tx_id", how="inner").filter(F.col("owner") == F.col("username"))
    latest = accepted.groupBy("tx_id").agg(
        F.max_by(
            F.struct(
                signed_amount("amount_value", "transaction_type").cast("decimal(18,2)").alias("amount"),
                F.col("category"), F.col("transaction_type"),
                F.col("recurrence_value").alias("recurrence"), F.col("description"),
            ),
            "seq",
        ).alias("v")
    )
    joined = entries.join(latest.withColumnRenamed("tx_id", "id"), on="id", how="inner")
    return joined.select(
        "id", "username", "transaction_date", F.col("v.amount").alias("amount"),
        F.col("v.category").alias("category"), F.col("v.transaction_type").alias("transaction_type"),
        F.col("v.recurrence").alias("recurrence"), F.col("v.description").alias("description"),
        (F.col("v.amount") - F.col("amount")).cast("decimal(38,2)").alias("amount_change"),
    )


def deleted_entries(commands: DataFrame, entries: DataFrame) -> DataFrame:
    """Stored entries removed by a delete request from their own owner (each entry once)."""
    reqs = distinct_requests(commands).filter(F.col("op") == F.lit("delete"))
    keys = reqs.select(F.col("tx_id").alias("id"), "username").distinct()
    return entries.join(keys, on=["id", "username"], how="left_semi")


def delete_entries(commands: DataFrame, accounts: DataFrame, entries: DataFrame) -> DataFrame:
    """Per account owning a deleted entry: how many were deleted and the balance after removing them."""
    return balances_without(accounts, deleted_entries(commands, entries))


def balances_without(accounts: DataFrame, gone: DataFrame) -> DataFrame:
    """Per account owning an entry of ``gone``: how many they are and the balance after removing them."""
    per_user = gone.groupBy("username").agg(F.count(F.lit(1)).alias("deleted"), F.sum("amount").alias("s"))
    joined = accounts.select("username", "balance").join(per_user, on="username", how="inner")
    return joined.select(
        "username", F.col("deleted").cast("long").alias("deleted"),
        (F.coalesce(F.col("balance"), F.lit(0)) - F.col("s")).cast("decimal(38,2)").alias("balance"),
    )


# ---------------------------------------------------------------------------------------------
# Ordered application of the whole log


@dataclass
class LedgerChanges:
    """Result of applying a request log: outcomes, the new accounts table, and what became of entries.

    ``named`` has ``NAMED_COLUMNS`` of the stored entries that some request names, and ``requests`` each request
    with its parsed values.
    """

    outcomes: DataFrame
    accounts: DataFrame
    stored: DataFrame
    named: DataFrame
    requests: DataFrame

    @cached_property
    def accepted(self) -> DataFrame:
        """The requests that added, edited or deleted an entry; written, as several results come from them."""
        ok = self.outcomes.filter(F.col("op").isin(*ENTRY_OPS) & (F.col("status") == F.lit("ok"))).select("seq")
        return cut_lineage(self.requests.join(ok, on="seq", how="left_semi"))

    @cached_property
    def added(self) -> DataFrame:
        """The new entries as they were added."""
        return self.accepted.filter("op = 'add'").select(
            F.col("tx_id").alias("id"), "username", F.col("ts").alias("transaction_date"), F.col("signed").alias("amount"),
            "category", "transaction_type", F.col("recurrence_value").alias("recurrence"), "description")

    @cached_property
    def edits(self) -> DataFrame:
        """The last values ``v`` of edited entries."""
        values = F.struct(F.col("signed").alias("amount"), "category", "transaction_type",
                          F.col("recurrence_value").alias("recurrence"), "description")
        return self.accepted.filter("op = 'edit'").groupBy(F.col("tx_id").alias("id")).agg(F.max_by(values, "seq").alias("v"))

    @cached_property
    def deleted(self) -> DataFrame:
        """The ids of entries that are gone."""
        return self.accepted.filter("op = 'delete'").select(F.col("tx_id").alias("id"))

    @property
    def entries(self) -> DataFrame:
        """All entries after the log."""
        return self.after(self.stored)

    def after(self, entries: DataFrame) -> DataFrame:
        """What the log makes of ``entries``, stored ones with all that it touched, and the added ones: those columns that they have."""
        columns = [name for name in ENTRY_COLUMNS if name in entries.columns]
        same = entries.select(*columns).join(self.touched.select("id"), on="id", how="left_anti")
        return same.unionByName(self.renewed.select(*columns))

    @property
    def renewed(self) -> DataFrame:
        """The entries that were added or edited and not deleted, as they are now."""
        # An edit replaces all that ``touched`` lacks.
        before = self.touched.unionByName(self.added, allowMissingColumns=True)
        current = before.join(self.deleted, on="id", how="left_anti").join(self.edits, on="id", how="left")
        values = self.edits.schema["v"].dataType.fieldNames()

        def pick(name: str) -> Column:
            return F.when(F.col("v").isNotNull(), F.col(f"v.{name}")).otherwise(F.col(name)).alias(name)

        return current.select(*(pick(name) if name in values else name for name in ENTRY_COLUMNS))

    @cached_property
    def touched(self) -> DataFrame:
        """The stored entries that were edited or deleted, as they were before; written, as several results come from them."""
        ids = self.accepted.filter("op in ('edit', 'delete')").select(F.col("tx_id").alias("id"))
        return cut_lineage(self.named.join(ids, on="id", how="left_semi"))

    def changed_months(self) -> list[str | None]:
        """Months of the stored entries that were edited or deleted; None stands for undated ones."""
        return months_of(self.touched)


def months_of(entries: DataFrame) -> list[str | None]:
    """The distinct months of some entries, as ISO dates of their first day; None for undated ones."""
    months = entries.select(month_start("transaction_date").cast("string").alias("month")).distinct()
    return sorted((r["month"] for r in months.collect()), key=lambda m: m or "")


def judged_entry_requests(requests: DataFrame, stored: DataFrame, used_ids: DataFrame | None) -> DataFrame:
    """Requests that name an entry, with their ``status`` and the ``delta`` by which they move their owner's balance.

    All that happened to an entry is read once in order, its stored state first. The columns before each request
    tell when the entry ``begun`` or its id was taken, who owns it and whether it was deleted.
    """
    c = F.col
    known = lambda rows, op, username, amount: rows.select(
        c("id").alias("tx_id"), F.lit(MIN_SEQ).alias("seq"), F.lit(None).cast("long").alias("_bucket"), username.alias("username"),
        F.lit(op).alias("op"), F.lit(True).alias("has_account"), F.lit(True).alias("parsed"), amount.cast("decimal(18,2)").alias("signed"))
    events = requests.select("tx_id", "seq", "_bucket", "username", "op", "has_account", "parsed", "signed")
    events = events.unionByName(known(stored, "stored", c("username"), c("amount")))
    if used_ids is not None:
        # Used ids only matter to requests that would add an entry.
        wanted = requests.filter(c("op") == F.lit("add")).select(c("tx_id").alias("id"))
        used_ids = used_ids.join(wanted, on="id", how="left_semi")
        events = events.unionByName(known(used_ids, "used", F.lit(None).cast("string"), F.lit(None)))

    # "stored" comes before "used": an entry that is still there has an owner.
    in_order = Window.partitionBy("tx_id").orderBy("seq", "op")
    until = in_order.rowsBetween(Window.unboundedPreceding, 0)
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    begins = c("op").isin("stored", "used") | ((c("op") == F.lit("add")) & c("has_account") & c("parsed"))
    first = F.first(F.when(begins, F.struct("seq", "username")), ignorenulls=True).over(until)
    events = events.withColumn("first", first).withColumns({"begun": c("first.seq"), "owner": c("first.username")})
    ends = (c("op") == F.lit("delete")) & c("has_account") & (c("username") == c("owner"))
    events = events.withColumn("ended", F.min(F.when(ends, c("seq"))).over(until))

    is_add, is_change = c("op") == F.lit("add"), c("op").isin("edit", "delete")
    status = (
        F.when(~c("has_account"), F.lit("unknown_account"))
        .when(is_add & (c("begun") < c("seq")), F.lit("duplicate_id"))
        .when(is_change & (c("owner").isNull() | (c("ended") < c("seq"))), F.lit("not_found"))
        .when(is_change & (c("owner") != c("username")), F.lit("not_authorized"))
        .when((c("op") != F.lit("delete")) & ~c("parsed"), F.lit("invalid"))
        .otherwise(F.lit("ok"))
    )
    # Each accepted request moves the balance from the entry's amount before to the one after, 0 once deleted.
    amount = F.when(c("op") == F.lit("delete"), F.lit(0).cast("decimal(18,2)")).otherwise(c("signed"))
    events = events.withColumn("status", status).withColumn("version", F.when(c("status") == F.lit("ok"), amount))
    events = events.withColumn("previous", F.last("version", ignorenulls=True).over(before))
    delta = F.coalesce(c("version") - F.coalesce("previous", F.lit(0).cast("decimal(18,2)")), F.lit(0))
    return events.filter(c("op").isin(*ENTRY_OPS)).select(
        "seq", "username", "op", "tx_id", "status", "_bucket", "has_account", delta.cast("decimal(38,2)").alias("delta"),
        F.lit(None).cast("decimal(18,2)").alias("reset"))


def judged_other_requests(requests: DataFrame) -> DataFrame:
    """The same columns for requests that name no entry: those that set a balance, and faulty ones."""
    op = F.col("op")
    status = (
        F.when(~op.isin(*OPS) | op.isNull(), F.lit("unknown_op"))
        .when(~F.col("has_account"), F.lit("unknown_account"))
        .when(op == F.lit("add"), F.lit("duplicate_id"))
        .when(op.isin("edit", "delete"), F.lit("not_found"))
        .when(F.col("amount_value").isNull(), F.lit("invalid"))
        .otherwise(F.lit("ok"))
    )
    return requests.withColumn("status", status).select(
        "seq", "username", "op", "tx_id", "status", "_bucket", "has_account", F.lit(0).cast("decimal(38,2)").alias("delta"),
        F.when(F.col("status") == F.lit("ok"), F.col("amount_value")).alias("reset"))


def running_balances(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """``requests`` with ``balance_after``: their owner's balance, moved by each ``delta`` and set by each ``reset``.

    Requests are scanned within the ranges ``_bucket`` of ``seq``, so that no task gets all of a busy account. A
    reset is kept as its distance from the running sum of deltas, to which later requests add their own sum.
    Requests of unknown accounts have no balance.
    """
    c, money = F.col, "decimal(38,2)"
    within = Window.partitionBy("username", "_bucket").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    rows = requests.withColumn("moved", F.sum("delta").over(within).cast(money))
    rows = rows.withColumn("base", F.last((c("reset") - c("moved")).cast(money), ignorenulls=True).over(within))
    rows = cut_lineage(rows.drop("reset", "has_account"))

    ranges = rows.groupBy("username", "_bucket").agg(F.sum("delta").cast(money).alias("total"), F.max_by("base", "seq").alias("last_base"))
    until = Window.partitionBy("username").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("username").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("sum", F.sum("total").over(until).cast(money))
    # A base counts from the start of its range; here it counts from the first request.
    from_first = (c("last_base") + c("total") - c("sum")).cast(money)
    ranges = ranges.withColumn("from_first", from_first).withColumn("earlier_base", F.last("from_first", ignorenulls=True).over(before))
    start = F.coalesce("earlier_base", "balance", F.lit(0)) + c("sum") - c("total")
    ranges = ranges.join(accounts.select("username", "balance"), on="username").select("username", "_bucket", start.cast(money).alias("start"))
    return rows.join(ranges, on=["username", "_bucket"], how="left").withColumn(
        "balance_after", (F.coalesce("base", "start") + c("moved")).cast(money))


def apply_command_log(
    commands: DataFrame,
    accounts: DataFrame,
    entries: DataFrame,
    used_ids: DataFrame | None = None,
) -> LedgerChanges:
    """Apply add, edit, delete and set-balance requests in ``seq`` order.

    An add may not take the id of a stored entry, nor one of ``used_ids`` (column ``id``), by which later runs
    remember entries that are gone.

    Owners of entries never change, so the order only matters within an entry and within an
    account:

    1. an add is accepted if it is the first valid add of an unused id;
    2. each entry's life runs from its creation (stored, or its accepted add) to its first delete
       by its owner; edits and deletes outside that span are ``not_found``;
    3. each accepted version of an entry moves its owner's balance by new minus previous amount;
    4. per account, the balance after a request is the value of the latest accepted set-balance
       (or the stored balance) plus the deltas since.
    """
    c = F.col
    # Copies of a request share its range, so the shuffle that makes the ranges also brings copies together.
    # Texts are written once here; the steps below move only what they judge by.
    distinct = with_parsed_values(distinct_requests(in_ranges(commands, "seq", "_bucket")))
    requests = cut_lineage(distinct.select(
        "seq", "_bucket", "ts", "username", "op", "tx_id", "category", "transaction_type", "description", "amount_value",
        "recurrence_value", (c("amount_ok") & c("recurrence_ok")).alias("parsed"),
        signed_amount("amount_value", "transaction_type").cast("decimal(18,2)").alias("signed")))
    names_entry = F.coalesce(c("op").isin(*ENTRY_OPS) & c("tx_id").isNotNull(), F.lit(False))
    # Only stored entries that some request names can matter: one shuffle of the entries narrows them to those.
    named = requests.filter(names_entry).select(c("tx_id").alias("id")).distinct()
    stored = cut_lineage(entries.select(*NAMED_COLUMNS).join(named, on="id", how="left_semi"))

    names = accounts.select("username", F.lit(True).alias("has_account"))

    def of_accounts(part: DataFrame) -> DataFrame:
        return part.join(names, on="username", how="left").withColumn("has_account", F.coalesce("has_account", F.lit(False)))

    judged = judged_entry_requests(of_accounts(requests.filter(names_entry)), stored, used_ids).unionByName(
        judged_other_requests(of_accounts(requests.filter(~names_entry))))
    outcomes = cut_lineage(running_balances(judged, accounts).select(*OUTCOME_COLUMNS))

    last_balance = (
        outcomes.filter(c("status") == F.lit("ok"))
        .groupBy("username").agg(F.max_by("balance_after", "seq").alias("balance"))
    )
    return LedgerChanges(
        outcomes=outcomes, accounts=updated_accounts(accounts, last_balance), stored=entries, named=stored, requests=requests)


def command_outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Requests per (op, status), from the outcomes of ``apply_command_log``."""
    return outcomes.groupBy("op", "status").agg(F.count(F.lit(1)).cast("long").alias("commands"))


def late_commands(commands: DataFrame, limit_seconds: int = 3600) -> DataFrame:
    """Requests whose client time lags the latest earlier-arrived request by more than the limit.

    The latest earlier time is a prefix maximum over the whole log in ``seq`` order, computed in
    two levels over ``seq`` ranges so that no task scans the whole log.
    """
    reqs = with_ranges(distinct_requests(commands).select("seq", "username", "ts"), "seq", "_bucket")
    scanned = prefix_max_before(reqs, "ts", "_bucket", [F.col("seq")], "_prev_ts")
    lag_us = epoch_micros("_prev_ts") - epoch_micros("ts")
    lag = F.expr("floor(_lag_us / 1000000)").cast("long")
    late = scanned.withColumn("_lag_us", lag_us).withColumn("lag_seconds", lag)
    late = late.filter(F.col("lag_seconds") > F.lit(max(int(limit_seconds), 0)))
    return late.select("seq", "username", "ts", "lag_seconds")


# The same queries in SQL, over tables registered under their own names. Amounts parse with the same ASCII
# pattern and a cast to decimal(18,2); recurrences with a signed-digits pattern and a cast to int.
_PARSED_SQL = r"""
WITH d AS (SELECT * FROM entry_commands QUALIFY ROW_NUMBER() OVER (PARTITION BY seq ORDER BY seq) = 1),
p AS (
  SELECT *,
    CASE WHEN regexp_matches(regexp_replace(amount, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'),
                             '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(regexp_replace(amount, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(18,2)) END AS amount_value,
    CASE WHEN recurrence IS NULL THEN 0
         WHEN regexp_matches(regexp_replace(recurrence, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '^[+-]?[0-9]+$')
         THEN TRY_CAST(regexp_replace(recurrence, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS INTEGER) END AS recurrence_value
  FROM d
)
"""

PARSE_COMMAND_VALUES_SQL = _PARSED_SQL + """
SELECT seq, amount_value, amount_value IS NOT NULL AS amount_ok, recurrence_value,
  recurrence_value IS NOT NULL AS recurrence_ok FROM p
"""

SIGNED_AMOUNTS_SQL = _PARSED_SQL + """
SELECT seq, transaction_type, amount_value,
  CAST(CASE WHEN transaction_type = 'expense' THEN -ABS(amount_value) ELSE ABS(amount_value) END AS DECIMAL(18,2)) AS signed_amount
FROM p WHERE op IN ('add', 'edit') AND amount_value IS NOT NULL
"""

COMMAND_OWNERSHIP_SQL = """
WITH d AS (SELECT * FROM entry_commands QUALIFY ROW_NUMBER() OVER (PARTITION BY seq ORDER BY seq) = 1)
SELECT d.seq, d.tx_id,
  CASE WHEN e.id IS NULL THEN 'not_found' WHEN e.username <> d.username THEN 'not_authorized' ELSE 'ok' END AS status
FROM d LEFT JOIN ledger_entries e ON e.id = d.tx_id
WHERE d.op IN ('edit', 'delete')
"""

SET_BALANCES_SQL = _PARSED_SQL + """
, s AS (SELECT username, arg_max(amount_value, seq) AS v FROM p
        WHERE op = 'set_balance' AND amount_value IS NOT NULL GROUP BY username)
SELECT a.username, CAST(CASE WHEN s.v IS NOT NULL THEN s.v ELSE a.balance END AS DECIMAL(18,2)) AS balance,
  s.v IS NOT NULL AS changed
FROM ledger_accounts a LEFT JOIN s USING (username)
"""

ADD_ENTRIES_SQL = _PARSED_SQL + """
, v AS (
  SELECT * FROM p WHERE op = 'add' AND username IN (SELECT username FROM ledger_accounts)
    AND tx_id IS NOT NULL AND tx_id NOT IN (SELECT id FROM ledger_entries)
    AND amount_value IS NOT NULL AND recurrence_value IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY tx_id ORDER BY seq) = 1
)
SELECT tx_id AS id, username, ts AS transaction_date,
  CAST(CASE WHEN transaction_type = 'expense' THEN -ABS(amount_value) ELSE ABS(amount_value) END AS DECIMAL(18,2)) AS amount,
  category, transaction_type, recurrence_value AS recurrence, description
FROM v
"""

EDIT_ENTRIES_SQL = _PARSED_SQL + """
, v AS (
  SELECT p.* FROM p JOIN ledger_entries e ON e.id = p.tx_id AND e.username = p.username
  WHERE p.op = 'edit' AND amount_value IS NOT NULL AND recurrence_value IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY tx_id ORDER BY seq DESC) = 1
)
SELECT e.id, e.username, e.transaction_date,
  CAST(CASE WHEN v.transaction_type = 'expense' THEN -ABS(amount_value) ELSE ABS(amount_value) END AS DECIMAL(18,2)) AS amount,
  v.category, v.transaction_type, v.recurrence_value AS recurrence, v.description,
  CAST(CASE WHEN v.transaction_type = 'expense' THEN -ABS(amount_value) ELSE ABS(amount_value) END - e.amount AS DECIMAL(38,2)) AS amount_change
FROM v JOIN ledger_entries e ON e.id = v.tx_id
"""

DELETE_ENTRIES_SQL = """
WITH g AS (
  SELECT e.username, COUNT(*) AS deleted, SUM(e.amount) AS s FROM ledger_entries e
  WHERE EXISTS (SELECT 1 FROM entry_commands c WHERE c.op = 'delete' AND c.tx_id = e.id AND c.username = e.username)
  GROUP BY e.username
)
SELECT a.username, g.deleted, CAST(COALESCE(a.balance, 0) - g.s AS DECIMAL(38,2)) AS balance
FROM ledger_accounts a JOIN g USING (username)
"""

LATE_COMMANDS_SQL = """
WITH d AS (SELECT * FROM entry_commands QUALIFY ROW_NUMBER() OVER (PARTITION BY seq ORDER BY seq) = 1),
w AS (SELECT seq, username, ts,
        MAX(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM d)
SELECT seq, username, ts, CAST(floor((epoch_us(prev) - epoch_us(ts)) / 1000000) AS BIGINT) AS lag_seconds
FROM w WHERE prev IS NOT NULL AND floor((epoch_us(prev) - epoch_us(ts)) / 1000000) > greatest({limit_seconds}, 0)
"""
