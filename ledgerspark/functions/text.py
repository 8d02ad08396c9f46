"""Tokens and Porter stems of free text.

Tokenizing is a JVM-side regular expression. Stemming follows the published Porter (1980) rules;
it is a small pure-Python helper run through an Arrow-batched pandas UDF, with a bounded
per-worker cache because the same few thousand words make up most text.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.functions.parsing import WHITE_SPACE

_WORD = r"\p{L}\p{M}\p{Nd}"
# A token is a maximal run of Unicode letters, combining marks and decimal digits, or any other
# single character that is not white space.
TOKEN_PATTERN = rf"[{_WORD}]+|[^{_WORD}{WHITE_SPACE}]"

# Tokens dropped before a corpus pattern contributes to the vocabulary.
IGNORED_TOKENS = ("?", ".", "!")


def tokenize(c: Column | str) -> Column:
    """Tokens of a text in order, case kept; null or blank text gives an empty list."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract_all(F.coalesce(col, F.lit("")), F.lit(TOKEN_PATTERN), F.lit(0))


# ---------------------------------------------------------------------------------------------
# Porter (1980) stemmer


_VOWELS = frozenset("aeiou")


def _consonant_flags(word: str) -> list[bool]:
    flags: list[bool] = []
    for i, ch in enumerate(word):
        if ch in _VOWELS:
            flags.append(False)
        elif ch == "y":
            flags.append(True if i == 0 else not flags[i - 1])
        else:
            flags.append(True)
    return flags


def _measure(stem: str) -> int:
    """m in [C](VC){m}[V]."""
    m = 0
    seen_vowel = False
    for is_cons in _consonant_flags(stem):
        if not is_cons:
            seen_vowel = True
        elif seen_vowel:
            m += 1
            seen_vowel = False
    return m


def _has_vowel(stem: str) -> bool:
    return not all(_consonant_flags(stem))


def _double_consonant(stem: str) -> bool:
    return len(stem) >= 2 and stem[-1] == stem[-2] and _consonant_flags(stem)[-1]


def _cvc(stem: str) -> bool:
    if len(stem) < 3:
        return False
    f = _consonant_flags(stem)
    return f[-3] and not f[-2] and f[-1] and stem[-1] not in "wxy"


# Step 2 and 3 rules, (suffix, replacement), applied when the remaining stem has m > 0.
_STEP2 = [
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
    ("izer", "ize"), ("abli", "able"), ("alli", "al"), ("entli", "ent"), ("eli", "e"),
    ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"), ("ator", "ate"), ("alism", "al"),
    ("iveness", "ive"), ("fulness", "ful"), ("ousness", "ous"), ("aliti", "al"),
    ("iviti", "ive"), ("biliti", "ble"),
]
_STEP3 = [
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"),
    ("ful", ""), ("ness", ""),
]
# Step 4 suffixes, removed when the remaining stem has m > 1 ("ion" also needs s or t before it).
_STEP4 = [
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ion",
    "ou", "ism", "ate", "iti", "ous", "ive", "ize",
]


def _by_length(rules):
    return sorted(rules, key=lambda r: -len(r[0] if isinstance(r, tuple) else r))


_STEP2_ORDERED = _by_length(_STEP2)
_STEP3_ORDERED = _by_length(_STEP3)
_STEP4_ORDERED = _by_length(_STEP4)


def _replace_longest(word: str, rules, min_measure: int) -> str:
    for suffix, replacement in rules:
        if word.endswith(suffix):
            stem = word[: len(word) - len(suffix)]
            return stem + replacement if _measure(stem) > min_measure else word
    return word


def porter_stem(word: str) -> str:
    """Stem one lower-case word with the Porter (1980) rules as published.

    >>> [porter_stem(w) for w in ("organize", "organizes", "organizing")]
    ['organ', 'organ', 'organ']
    """
    w = word
    # Step 1a: plurals.
    if w.endswith("sses") or w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("ss"):
        pass
    elif w.endswith("s"):
        w = w[:-1]
    # Step 1b: -eed, -ed, -ing.
    removed = False
    if w.endswith("eed"):
        if _measure(w[:-3]) > 0:
            w = w[:-1]
    elif w.endswith("ed"):
        if _has_vowel(w[:-2]):
            w, removed = w[:-2], True
    elif w.endswith("ing"):
        if _has_vowel(w[:-3]):
            w, removed = w[:-3], True
    if removed:
        if w.endswith("at") or w.endswith("bl") or w.endswith("iz"):
            w += "e"
        elif _double_consonant(w) and w[-1] not in "lsz":
            w = w[:-1]
        elif _measure(w) == 1 and _cvc(w):
            w += "e"
    # Step 1c: y -> i.
    if w.endswith("y") and _has_vowel(w[:-1]):
        w = w[:-1] + "i"
    # Steps 2 and 3: double and single suffixes.
    w = _replace_longest(w, _STEP2_ORDERED, 0)
    w = _replace_longest(w, _STEP3_ORDERED, 0)
    # Step 4: remove a suffix from a long stem.
    for suffix in _STEP4_ORDERED:
        if w.endswith(suffix):
            stem = w[: len(w) - len(suffix)]
            if _measure(stem) > 1 and (suffix != "ion" or stem[-1:] in ("s", "t")):
                w = stem
            break
    # Step 5a: final e.
    if w.endswith("e"):
        stem = w[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _cvc(stem)):
            w = stem
    # Step 5b: final double l.
    if w.endswith("ll") and _measure(w) > 1:
        w = w[:-1]
    return w


_STEM_CACHE: dict[str, str] = {}
_STEM_CACHE_LIMIT = 1 << 18


def stem_token(token: str) -> str:
    """Lower-case a token, then Porter-stem it; punctuation passes through unchanged.

    Results are memoized per worker process in a bounded cache.
    """
    cached = _STEM_CACHE.get(token)
    if cached is None:
        if len(_STEM_CACHE) >= _STEM_CACHE_LIMIT:
            _STEM_CACHE.clear()
        cached = porter_stem(token.lower())
        _STEM_CACHE[token] = cached
    return cached


def stem_list(tokens) -> list[str]:
    if tokens is None:
        return []
    return [stem_token(t) for t in tokens]


@F.pandas_udf(T.ArrayType(T.StringType()))
def _stem_arrays(tokens: pd.Series) -> pd.Series:
    return pd.Series([stem_list(t) for t in tokens])


def stems(tokens: Column | str) -> Column:
    """Lower-cased Porter stems of an array of tokens, one per token, in order."""
    return _stem_arrays(F.col(tokens) if isinstance(tokens, str) else tokens)


def drop_ignored(tokens: Column | str) -> Column:
    """The tokens without '?', '.' and '!'."""
    col = F.col(tokens) if isinstance(tokens, str) else tokens
    ignored = F.array(*[F.lit(t) for t in IGNORED_TOKENS])
    return F.filter(col, lambda t: ~F.array_contains(ignored, t))


@F.pandas_udf(T.StringType())
def _stem_words(words: pd.Series) -> pd.Series:
    return pd.Series([None if w is None else stem_token(w) for w in words])


def stem_word(c: Column | str) -> Column:
    """Lower-cased Porter stem of one token per row."""
    return _stem_words(F.col(c) if isinstance(c, str) else c)
