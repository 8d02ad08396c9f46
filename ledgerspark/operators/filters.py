"""Row filters and lookups over entries, accounts and questions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.formatting import date_text, money_text
from ledgerspark.functions.parsing import has_visible_text
from ledgerspark.functions.periods import in_period
from ledgerspark.functions.search import matches_search

ENTRY_COLUMNS = [
    "id", "username", "transaction_date", "amount", "category", "transaction_type", "recurrence",
    "description",
]


def _id_frame(df: DataFrame, ids: DataFrame | Iterable[int]) -> DataFrame:
    """Ids as a one-column DataFrame; the planner decides by size whether to broadcast it."""
    if isinstance(ids, DataFrame):
        return ids.select(F.col(ids.columns[0]).cast("long").alias("id"))
    values = sorted({int(i) for i in ids if i is not None})
    return df.sparkSession.createDataFrame([(v,) for v in values], "id long")


def period_entries(entries: DataFrame, period: str, as_of) -> DataFrame:
    """Entries dated within the report period (all rows for 'all' and unknown periods)."""
    return in_period(entries, period, as_of).select("id", "username", "transaction_date", "amount")


def typed_entries(entries: DataFrame, kind: str, period: str, as_of) -> DataFrame:
    """The report frame of entries typed exactly ``kind`` within the period; signs are not looked at."""
    kept = in_period(entries, period, as_of).filter(F.col("transaction_type") == F.lit(kind))
    return kept.select("id", "username", "transaction_date", "amount", "category")


def entries_for_user(entries: DataFrame, user: str) -> DataFrame:
    """All entries whose owner equals ``user`` exactly (case, spaces and Unicode form count)."""
    return entries.filter(F.col("username") == F.lit(user)).select(*ENTRY_COLUMNS)


def entries_by_id(entries: DataFrame, ids: DataFrame | Iterable[int]) -> DataFrame:
    """Entries whose id is in ``ids``; repeated ids give one row and unknown ids nothing."""
    return entries.join(_id_frame(entries, ids), on="id", how="left_semi").select(*ENTRY_COLUMNS)


def accounts_by_id(accounts: DataFrame, ids: DataFrame | Iterable[int]) -> DataFrame:
    """Accounts whose id is in ``ids``; repeated ids give one row and unknown ids nothing."""
    cols = ["id", "first_name", "last_name", "email", "username", "balance"]
    return accounts.join(_id_frame(accounts, ids), on="id", how="left_semi").select(*cols)


def search_entries(entries: DataFrame, q: str) -> DataFrame:
    """Entries whose category or description contains ``q`` (ASCII case folded, wildcards kept)."""
    return entries.filter(matches_search(q, "category", "description")).select("id", "username")


def statement_export(entries: DataFrame, q: str) -> DataFrame:
    """The searched statement with display-formatted date and amount, as the dashboard table shows."""
    kept = entries.filter(matches_search(q, "category", "description"))
    return kept.select(
        "id",
        "username",
        date_text("transaction_date").alias("date_text"),
        "category",
        money_text("amount").alias("amount_text"),
        "transaction_type",
        "description",
        "recurrence",
    )


def nonblank_questions(questions: DataFrame) -> DataFrame:
    """Questions holding at least one character that is not white space; text is kept as it is."""
    return questions.filter(has_visible_text("question")).select("question_id", "username", "question")


# The same queries in SQL, over tables registered under their own names. {period} takes a period predicate,
# {search} a search predicate (see ``search_sql``), {user} a quoted owner, {ids} an id subquery.
PERIOD_ENTRIES_SQL = "SELECT id, username, transaction_date, amount FROM ledger_entries WHERE {period}"

TYPED_ENTRIES_SQL = """
SELECT id, username, transaction_date, amount, category FROM ledger_entries
WHERE transaction_type = '{kind}' AND {period}
"""

ENTRIES_FOR_USER_SQL = """
SELECT id, username, transaction_date, amount, category, transaction_type, recurrence, description
FROM ledger_entries WHERE username = {user}
"""

ENTRIES_BY_ID_SQL = """
SELECT id, username, transaction_date, amount, category, transaction_type, recurrence, description
FROM ledger_entries WHERE id IN ({ids})
"""

ACCOUNTS_BY_ID_SQL = """
SELECT id, first_name, last_name, email, username, balance FROM ledger_accounts WHERE id IN ({ids})
"""

SEARCH_ENTRIES_SQL = "SELECT id, username FROM ledger_entries WHERE {search}"

STATEMENT_EXPORT_SQL = """
SELECT id, username, strftime(transaction_date, '%m/%d/%Y') AS date_text, category,
  '$' || CAST(amount AS VARCHAR) AS amount_text, transaction_type, description, recurrence
FROM ledger_entries WHERE {search}
"""

NONBLANK_QUESTIONS_SQL = r"""
SELECT question_id, username, question FROM questions
WHERE regexp_matches(question, '[^\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]')
"""


def search_sql(q: str) -> str:
    """The search predicate in SQL (ASCII-only case folding, wildcards kept, backslash literal)."""
    from ledgerspark.functions.search import contains_pattern

    if not q:
        return "TRUE"
    pattern = contains_pattern(q).replace("'", "''")

    def fold(c: str) -> str:
        return f"translate({c}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

    return (
        f"(COALESCE({fold('category')} LIKE '{pattern}' ESCAPE '\\', FALSE) "
        f"OR COALESCE({fold('description')} LIKE '{pattern}' ESCAPE '\\', FALSE))"
    )
