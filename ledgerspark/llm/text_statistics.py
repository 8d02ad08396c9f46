"""Word, line and character statistics of texts, computed for a block of texts at a time."""

from __future__ import annotations

import numpy as np
import pandas as pd

# Characters that mark up or pad a text rather than spell words.
SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8
UPPER = bytes(range(ord("A"), ord("Z") + 1))
# ASCII punctuation and symbols.
OTHER = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum())
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_doubled", "n_upper",
              "n_marks", "n_other")
STATISTICS_SCHEMA = ", ".join(f"{name} long" for name in STATISTICS)


def repeated_lines(raw: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def text_statistics(texts: list[str]) -> list[np.ndarray]:
    """One array per name in ``STATISTICS``, with an entry for each text.

    Words are stretches without ASCII white space. ``n_repeat_words`` counts the words inside
    eight-word windows that occur at least twice in the text, ``n_doubled`` words equal to the one
    before, ``n_upper`` capital letters A-Z, ``n_marks`` exclamation marks and ``n_other`` ASCII
    punctuation and symbols.
    """
    raws = [text.encode() for text in texts]
    words = [raw.split() for raw in raws]
    n_words = np.fromiter(map(len, words), np.int64, len(texts))
    spelled = np.fromiter((sum(map(len, w)) for w in words), np.int64, len(texts))
    counted = [
        np.fromiter((len(t) - len(r) for t, r in zip(texts, raws, strict=True)), np.int64, len(texts)) + spelled,
        np.fromiter((sum(raw.count(c) for c in SYMBOLS) for raw in raws), np.int64, len(texts)),
        np.fromiter(map(repeated_lines, raws), np.int64, len(texts)),
    ]
    owner = np.repeat(np.arange(len(texts)), n_words)
    hashes = np.fromiter((hash(w) for part in words for w in part), np.int64, len(owner)).view(np.uint64)
    doubled = np.flatnonzero((hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1]))
    counted += [
        np.bincount(owner[repeated_windows(hashes, owner)], minlength=len(texts)),
        np.bincount(owner[doubled], minlength=len(texts)),
        np.fromiter((len(raw) - len(raw.translate(None, UPPER)) for raw in raws), np.int64, len(texts)),
        np.fromiter((raw.count(b"!") for raw in raws), np.int64, len(texts)),
        np.fromiter((len(raw) - len(raw.translate(None, OTHER)) for raw in raws), np.int64, len(texts)),
    ]
    return [n_words, *counted]


def repeated_windows(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which words lie in a window of ``WINDOW_WORDS`` words that its text holds more than once."""
    covered = np.zeros(len(hashes) + 1, np.int64)
    last = len(hashes) - WINDOW_WORDS + 1
    if last > 0:
        window = owner[:last].astype(np.uint64)  # windows of different texts get different keys
        for i in range(WINDOW_WORDS):
            window = window * np.uint64(0x9E3779B97F4A7C15) + hashes[i:last + i]
            window ^= window >> np.uint64(29)
        inside = np.flatnonzero(owner[:last] == owner[WINDOW_WORDS - 1:])
        again = inside[pd.Series(window[inside]).duplicated(keep=False).to_numpy()]
        covered[again] += 1
        covered[again + WINDOW_WORDS] -= 1
    return np.cumsum(covered[:-1]) > 0
