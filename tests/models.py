"""One-row-at-a-time Python models of the ordered jobs, used as brute-force checks."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

_DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_INTEGER = re.compile(r"[+-]?[0-9]+")
OPS = ("add", "edit", "delete", "set_balance")


def strip_ws(s: str) -> str:
    return s.strip()


def parse_amount(s):
    if s is None:
        return None
    t = strip_ws(s)
    if not _DECIMAL.fullmatch(t):
        return None
    try:
        v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    if abs(v) >= Decimal(10) ** 16:
        return None
    return v


def parse_recurrence(s):
    """(value, ok)."""
    if s is None:
        return 0, True
    t = strip_ws(s)
    if not _INTEGER.fullmatch(t):
        return None, False
    v = int(t)
    if not -(2**31) <= v < 2**31:
        return None, False
    return v, True


def signed(amount, kind):
    return -abs(amount) if kind == "expense" else abs(amount)


def simulate_log(accounts, entries, commands):
    """accounts: {username: balance}; entries: {id: (owner, amount)}; commands: iterable of dicts.

    Returns ({seq: (status, balance_after)}, final balances, final entries).
    """
    balances = dict(accounts)
    current = dict(entries)
    used = set(entries)
    seen = set()
    out = {}
    for cmd in sorted(commands, key=lambda r: r["seq"]):
        seq = cmd["seq"]
        if seq in seen:
            continue
        seen.add(seq)
        u, op, x = cmd["username"], cmd["op"], cmd["tx_id"]
        amount = parse_amount(cmd["amount"])
        rec, rec_ok = parse_recurrence(cmd["recurrence"])
        if op not in OPS:
            status = "unknown_op"
        elif u not in balances:
            status = "unknown_account"
        elif op == "add":
            if x is None or x in used:
                status = "duplicate_id"
            elif amount is None or not rec_ok:
                status = "invalid"
            else:
                status = "ok"
                used.add(x)
                value = signed(amount, cmd["transaction_type"])
                current[x] = (u, value)
                balances[u] = (balances[u] or 0) + value
        elif op in ("edit", "delete"):
            if x not in current:
                status = "not_found"
            elif current[x][0] != u:
                status = "not_authorized"
            elif op == "edit" and (amount is None or not rec_ok):
                status = "invalid"
            else:
                status = "ok"
                old = current[x][1]
                if op == "edit":
                    value = signed(amount, cmd["transaction_type"])
                    current[x] = (u, value)
                    balances[u] = (balances[u] or 0) + value - old
                else:
                    del current[x]
                    balances[u] = (balances[u] or 0) - old
        else:
            if amount is None:
                status = "invalid"
            else:
                status = "ok"
                balances[u] = amount
        after = None if u not in balances else (balances[u] if balances[u] is not None else Decimal("0.00"))
        out[seq] = (status, after)
    return out, balances, current


def simulate_signups(existing, signups):
    """existing: iterable of (username, email); signups: dicts. Returns {seq: status}."""
    users = {u for u, _ in existing}
    emails = {e for _, e in existing}
    out = {}
    required = ("first_name", "last_name", "email", "username", "password", "security_code")
    for row in sorted(signups, key=lambda r: r["seq"]):
        if any(row[f] is None for f in required):
            status = "missing_field"
        elif row["username"] in users:
            status = "username_taken"
        elif row["email"] in emails:
            status = "email_taken"
        else:
            status = "ok"
            users.add(row["username"])
            emails.add(row["email"])
        out[row["seq"]] = status
    return out
