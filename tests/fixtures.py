"""Small hand-worked ledgers that exercise ties, bounds, odd types and odd text.

Every row here, names, emails and passwords included, is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerspark.sources.schemas import ACCOUNTS, COMMANDS, ENTRIES, SIGNUPS

AS_OF = "2024-03-31 12:00:00"


def D(s):
    return Decimal(s)


def T(s):
    return dt.datetime.fromisoformat(s)


def accounts(spark):
    rows = [
        (1, "Ana", "A", "ana@example.com", "ana", D("1000.00")),
        (2, "Bo", "B", "bo@example.com", "bo", D("50.00")),
        (3, "Cy", "C", "cy@example.com", "cy", D("0.00")),
    ]
    return spark.createDataFrame(rows, ACCOUNTS)


def entries(spark):
    rows = [
        (1, "ana", T("2023-01-15 09:00"), D("500.00"), "Salary", "income", 30, "January pay"),
        (2, "ana", T("2024-03-01 12:00"), D("200.00"), "Salary", "income", 30, "March pay"),
        (3, "ana", T("2024-03-10 08:00"), D("-40.00"), "Food", "expense", 0, "50% off lunch"),
        (4, "ana", T("2024-03-24 12:00"), D("-40.00"), "Books", "expense", 0, None),
        (5, "ana", T("2024-03-24 12:00"), D("-10.00"), None, "expense", 0, "CAFÉ"),
        (6, "ana", T("2024-03-31 12:00"), D("25.00"), "Gift", "transfer", 0, "a\\b"),
        (7, "ana", T("2024-04-02 00:00"), D("-5.00"), "Food", "expense", 0, "snack"),
        (8, "bo", T("2024-03-30 10:00"), D("0.00"), "Misc", "expense", 0, ""),
    ]
    return spark.createDataFrame(rows, ENTRIES)


def commands(spark):
    t = T("2024-04-01 09:00")
    rows = [
        (1, t, "ana", "add", 9, "-30", "Food", "expense", None, "x"),
        (2, t, "ana", "edit", 3, "15", "Food", "income", "0", "y"),
        (3, t, "bo", "delete", 3, None, None, None, None, None),
        (4, t, "ana", "set_balance", None, "100", None, None, None, None),
        (5, t, "ana", "delete", 3, None, None, None, None, None),
        (6, t, "ana", "delete", 3, None, None, None, None, None),
        (7, t, "ana", "add", 10, "abc", "Food", "income", None, None),
        (8, t, "ana", "add", 11, "-20", "Food", "Expense", None, None),
        (8, t, "ana", "add", 11, "-20", "Food", "Expense", None, None),
    ]
    return spark.createDataFrame(rows, COMMANDS)


def signups(spark):
    def row(seq, user, email, pw="password1", confirm="password1", code="0042"):
        return (seq, 100 + seq, "F", "L", email, user, pw, confirm, code)

    rows = [
        row(1, "u1", "e1@example.com"),
        row(2, "u1", "e2@example.com"),
        row(3, "u2", "e2@example.com"),
        row(4, "u3", "e1@example.com"),
        row(5, "u3", "e3@example.com"),
        row(6, "u1", "e1@example.com"),
    ]
    return spark.createDataFrame(rows, SIGNUPS)
