"""Exact token counts under a byte-level BPE vocabulary.

Texts are cut into pre-tokens as the vocabulary's own library cuts them. All pre-tokens of a block
lie end to end in one array of symbols; in each step every pre-token merges its lowest-ranked
pair, wherever it occurs, until none has a pair left. What remains of each is its token count.
"""

from __future__ import annotations

import json
import re
import unicodedata
from itertools import islice

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.batches import map_texts

# The split pattern of byte-level BPE vocabularies.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Characters below this one (Latin, Greek, Cyrillic) have UTF-8 bytes below EARLY_BYTE.
EARLY_END, EARLY_BYTE = 0x540, 0xD5
NO_PAIR = np.iinfo(np.int32).max
# Most distinct pre-tokens a task remembers, and most it holds at once.
CACHE_SIZE = 500_000
PIECES_AT_ONCE = 400_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for characters from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def char_ranges(member, end: int) -> str:
    """The code points below ``end`` for which ``member`` holds, as the inside of a character class."""
    ranges: list[list[int]] = []
    for code in range(end):
        if member(chr(code)):
            if ranges and ranges[-1][1] == code - 1:
                ranges[-1][1] = code
            else:
                ranges.append([code, code])
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in ranges)


def early_pre_tokens() -> str:
    """``PRE_TOKENS`` for texts of characters below ``EARLY_END``, for Python's faster ``re``."""
    letter, digit, space = (
        char_ranges(regex.compile(kind).match, EARLY_END) for kind in (r"\p{L}", r"\p{N}", r"\s"))
    return (rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{digit}]+| ?[^{space}{letter}{digit}]+"
            rf"|[{space}]+(?![^{space}])|[{space}]+")


def recently_assigned() -> str:
    """A pattern of the letters and digits that ``regex`` knows but Python's older tables do not.

    Unicode libraries of different age cut these few apart differently.
    """
    known = regex.compile(r"[\p{L}\p{N}]").match
    inside = char_ranges(lambda c: unicodedata.category(c) == "Cn" and known(c), 0x110000)
    return f"[{inside}]" if inside else "(?!)"


class MergeTable:
    """The merges of a vocabulary as sorted arrays; small enough to travel with each task."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            stored = json.load(f)
        model, before = stored["model"], stored.get("pre_tokenizer") or {}
        if model["type"] != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space"):
            raise ValueError(f"{tokenizer_file} holds no byte-level BPE vocabulary without prefix space")
        ids = model["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.width = max(ids.values()) + 1
        keys = np.array([ids[a] * self.width + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        self.bytes = np.array([ids[c] for c in byte_characters()], np.int64)
        self.special = [t["content"] for t in stored.get("added_tokens", [])]
        self.early, self.recent = early_pre_tokens(), recently_assigned()

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, ``NO_PAIR`` where no merge joins them."""
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_PAIR)

    def token_counts(self, pieces: list[bytes]) -> np.ndarray:
        """Tokens of each non-empty pre-token."""
        counts = np.fromiter(map(len, pieces), np.int64, len(pieces))
        symbols = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), counts)
        ranks = np.full(len(symbols), NO_PAIR, np.int32)  # of the pair that starts at each symbol
        inside = np.flatnonzero(owner[:-1] == owner[1:])
        ranks[inside] = self.rank(symbols[inside], symbols[inside + 1])
        while len(symbols):
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            length = np.diff(np.r_[first, len(symbols)])
            best = np.repeat(np.minimum.reduceat(ranks, first), length)
            hits = np.flatnonzero((ranks == best) & (best != NO_PAIR))
            # In a run like "aaa" the pairs overlap: each second one gives way.
            run = np.flatnonzero(np.r_[True, np.diff(hits) != 1]) if len(hits) else hits
            hits = hits[(np.arange(len(hits)) - np.repeat(run, np.diff(np.r_[run, len(hits)]))) % 2 == 0]
            counts -= np.bincount(owner[hits], minlength=len(counts))
            symbols[hits] = self.merged[ranks[hits]]
            stays = best != NO_PAIR  # finished pre-tokens leave the arrays
            stays[hits + 1] = False
            moved = np.cumsum(stays) - 1
            changed = np.r_[moved[hits], np.maximum(moved[hits] - 1, 0)]
            symbols, owner, ranks = symbols[stays], owner[stays], ranks[stays]
            following = np.minimum(changed + 1, len(symbols) - 1)
            ranks[changed] = np.where(
                (owner[changed] == owner[following]) & (following > changed),
                self.rank(symbols[changed], symbols[following]), NO_PAIR)
        return counts


class TextCounter:
    """Counts the tokens of texts; remembers the counts of pre-tokens it has met."""

    def __init__(self, table: MergeTable):
        self.table, self.known = table, {}
        self.split, self.split_early = regex.compile(PRE_TOKENS), re.compile(table.early)
        self.recent = regex.compile(table.recent)
        words = sorted(table.special, key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, words)) or "(?!)")

    def pieces(self, text: str):
        """Lists of the pre-tokens of a text without special strings."""
        early = text.isascii() or np.frombuffer(text.encode(), np.uint8).max() < EARLY_BYTE
        split = self.split_early if early else self.split
        if not early and self.recent.search(text):
            from tokenizers.pre_tokenizers import ByteLevel

            cut = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
            yield [text[a:b] for _, (a, b) in cut]
        elif len(text) < PIECES_AT_ONCE:
            yield split.findall(text)
        else:
            found = (m[0] for m in split.finditer(text))
            while part := list(islice(found, PIECES_AT_ONCE)):
                yield part

    def learn(self, pieces: set[str]) -> None:
        new = [p for p in pieces if p not in self.known]
        if len(self.known) + len(new) > CACHE_SIZE:
            self.known.clear()
            new = list(pieces)
        if new:
            counts = self.table.token_counts([p.encode() for p in new])
            self.known.update(zip(new, counts.tolist(), strict=True))

    def __call__(self, texts: list[str]) -> tuple[list[int], list[int]]:
        sizes, totals, waiting, held = [len(t.encode()) for t in texts], [0] * len(texts), [], 0

        def settle():
            self.learn(set().union(*(part for _, part in waiting)))
            for i, part in waiting:
                totals[i] += sum(map(self.known.__getitem__, part))
            waiting.clear()

        for i, text in enumerate(texts):
            plain = self.special.split(text)
            totals[i] += len(plain) - 1
            for part in (p for stretch in plain for p in self.pieces(stretch)):
                waiting.append((i, part))
                held += len(part)
                if held >= PIECES_AT_ONCE:
                    settle()
                    held = 0
        settle()
        return sizes, totals


def count_tokens(docs: DataFrame, tokenizer_file: str, most_tokens: int = 1024) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    Special strings inside a text count as one token each, as the vocabulary's library has it by
    default. A null text counts as empty, with no bytes and no tokens. Repeated rows give repeated
    results; other columns of ``docs`` are ignored.
    """
    table = MergeTable(tokenizer_file)
    counted = map_texts(docs.select("doc_id", "text"), "n_bytes long, n_tokens long", lambda: TextCounter(table))
    return counted.withColumn("over_limit", F.col("n_tokens") > most_tokens)
