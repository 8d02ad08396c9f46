"""Search-text matching with the entry form's semantics.

``%`` and ``_`` in the search text stay wildcards, a backslash is an ordinary character, case is
folded for A to Z only (``É`` and ``é`` stay different), and a null field never matches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_ASCII_LOWER = str.maketrans(_UPPER, _LOWER)


def ascii_lower(c: Column | str) -> Column:
    """Lower-case A to Z only; every other character is left as it is."""
    return F.translate(F.col(c) if isinstance(c, str) else c, _UPPER, _LOWER)


def contains_pattern(q: str) -> str:
    """The LIKE pattern for 'contains q' with q's wildcards kept and its backslashes literal."""
    return "%" + q.translate(_ASCII_LOWER).replace("\\", "\\\\") + "%"


def matches_search(q: str | None, *fields: str) -> Column:
    """True when any of ``fields`` contains ``q``; an empty or absent ``q`` matches every row."""
    if not q:
        return F.lit(True)
    pattern = contains_pattern(q)
    cond = None
    for name in fields:
        one = F.coalesce(ascii_lower(name).like(pattern), F.lit(False))
        cond = one if cond is None else (cond | one)
    return cond
