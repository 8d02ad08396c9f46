"""Find personal data in texts, and label the mentions of a document consistently.

Patterns find mail addresses, IP addresses, card and phone numbers with certainty. Other mentions,
such as keys and passwords or a phone number written another way, are labelled by a skip-chain
conditional random field: a mention's own look and the words before it, the mention next to it, and
distant mentions that repeat it or resemble it all speak for one label or another. Loopy belief
propagation lets them agree.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.batches import collect_described, is_sampled, map_texts

KINDS = ("email", "ip", "card", "phone", "secret")
BASE_KINDS = KINDS[:4]
NONE = len(KINDS)
LABELS = NONE + 1

MAIL_NAME = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]++(\.[A-Za-z0-9-]+)+")
# A match starts at the first digit of a run, which keeps long runs of digits cheap.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# What may be personal data besides: anything with an at sign, groups of digits, and tokens with a digit in
# them. All of these are found from their first digit or at sign outwards.
NEAR_MENTION = re.compile(r"[0-9@]")
UNBROKEN = re.compile(r"[^\s@]*")
AFTER_AT = re.compile(r"@[^\s@]+")
DIGIT_GROUPS = re.compile(r"[0-9](?:[().\x20-]{0,2}[0-9])*+")
TOKEN = re.compile(r"[A-Za-z0-9_+/-]+")
LETTERS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
BEFORE_DIGIT = LETTERS | frozenset("_+/-")
# Words that announce a secret, and the form of widely used access keys; they label the examples
# from which the model learns what secrets look like.
ANNOUNCES = re.compile(r"(?:password|passwd|pwd|token|secret|api_?key)\s*[=:]\s*[\"']?$", re.IGNORECASE)
ASSIGNED = re.compile(r"[=:]\s*[\"']?$")
ACCESS_KEY = re.compile(r"AKIA[0-9A-Z]{16}")
SECRET_LENGTH = 12

BUCKETS = 4096
# The model is fitted to about so many documents with mentions, chosen by a hash.
FIT_DOCUMENTS = 4000
SWEEPS = 5
# Before anything is learned: a mention is nothing personal, and mentions that are alike agree.
DOUBT, AGREEMENT = 6.0, 12.0


def mail_addresses(text: str) -> list[tuple[int, int]]:
    """Spans of mail addresses. The search goes from one at sign to the next."""
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in MAIL_NAME:
            start -= 1
        host = MAIL_HOST.match(text, at) if start < at else None
        if host:
            spans.append((start, host.end()))
            free = host.end()
        at = text.find("@", max(at + 1, free))
    return spans


def mentions(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Spans in ``text[start:end]`` that may be personal data, in time proportional to its length.

    At each place, an address-like span goes first, then groups of digits without a letter after them, then a
    token. What one digit has told about the text after it is kept for the next ones.
    """
    unbroken_to = lettered_to = start
    while near := NEAR_MENTION.search(text, start, end):
        at = first = near.start()
        if at >= unbroken_to:
            unbroken_to = UNBROKEN.match(text, at, end).end()
        if host := AFTER_AT.match(text, unbroken_to, end):
            while first > start and not text[first - 1].isspace() and text[first - 1] != "@":
                first -= 1
            start = host.end()
        elif text[at] == "@":
            start = at + 1
            continue
        else:
            groups = DIGIT_GROUPS.match(text, at, end).end() if at >= lettered_to else at
            if groups < end and text[groups] in LETTERS:
                lettered_to = groups
            while first > start and text[first - 1] in BEFORE_DIGIT:
                first -= 1
            sign = at - (at > start and text[at - 1] in "+(")
            if at >= lettered_to and sign <= first:
                first, start = sign, groups
            else:
                start = TOKEN.match(text, at, end).end()
        yield first, start


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """What the patterns find, as ``kind, start, end`` in the order of kinds and places."""
    found = [(0, a, b) for a, b in mail_addresses(text)]
    if not NEAR_MENTION.search(text):
        return found
    found += [(1, *m.span()) for m in IP.finditer(text)
              if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m[0].split("."))]
    found += [(2, *m.span()) for m in CARD.finditer(text)
              if 16 <= len(d := digits_of(m[0])) <= 19 and passes_luhn(d)]
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15]
    return found


class Document:
    """The mentions of a text: where they are, what is certain about them, and how they relate."""

    def __init__(self, text: str):
        self.certain = certain_spans(text)
        self.spans: list[tuple[int, int]] = []
        self.known: list[int] = []  # the label of a certain mention, else -1
        self.features: list[list[int]] = []
        self.keys: list[str] = []
        covered = sorted((a, b, kind) for kind, a, b in self.certain)
        taken = 0
        for start, end, kind in covered:
            if start >= taken:
                self._free(text, taken, start)
                self._add(text, start, end, kind)
            taken = max(taken, end)
        self._free(text, taken, len(text))
        self.links = self._links()

    def _free(self, text: str, start: int, end: int) -> None:
        for a, b in mentions(text, start, end):
            # Short numbers say nothing about a person.
            if b - a >= 7:
                self._add(text, a, b, -1)

    def _add(self, text: str, start: int, end: int, kind: int) -> None:
        mention, before = text[start:end], text[max(0, start - 24):start]
        lower, upper, digits = (bool(re.search(p, mention)) for p in ("[a-z]", "[A-Z]", "[0-9]"))
        looks = [
            f"look{lower}{upper}{digits}", f"length{min(len(mention) // 4, 12)}", f"digits{min(len(digits_of(mention)), 20)}",
            "marks" + "".join(sorted(set(re.sub(r"\w", "", mention)))), f"start{mention[:4]}",
            "before" + (re.findall(r"[^\W\d_]+", before.lower()) or [""])[-1],
            f"assigned{bool(ASSIGNED.search(before))}",
        ]
        self.spans.append((start, end))
        self.known.append(kind)
        self.features.append([zlib.crc32(x.encode()) % BUCKETS for x in looks])
        # Mentions with the same last seven digits, or the same letters and digits, are alike.
        digits_only = digits_of(mention)
        letters = re.sub(r"[\W_]", "", mention).lower()
        self.keys.append(digits_only[-7:] if len(digits_only) >= 7 and letters == digits_only else letters)

    def _links(self) -> list[tuple[int, int, int]]:
        """Neighbours (kind 0), and each mention with the last one like it (kind 1)."""
        links = [(i, i + 1, 0) for i in range(len(self.spans) - 1)]
        last: dict[str, int] = {}
        for i, key in enumerate(self.keys):
            if key in last:
                links.append((last[key], i, 1))
            last[key] = i
        return links

    def examples(self, text: str) -> list[int]:
        """Labels to learn from: certain mentions, announced secrets and access keys, else none.

        Nothing is learned (-1) from a mention that only resembles one of these.
        """
        labels = []
        for (start, end), kind in zip(self.spans, self.known, strict=True):
            mention = text[start:end]
            announced = ANNOUNCES.search(text, max(0, start - 24), start) and len(mention) >= SECRET_LENGTH
            secret = kind < 0 and (announced or ACCESS_KEY.fullmatch(mention))
            labels.append(KINDS.index("secret") if secret else NONE if kind < 0 else kind)
        personal = {key for key, label in zip(self.keys, labels, strict=True) if label != NONE}
        return [-1 if label == NONE and key in personal else label for key, label in zip(self.keys, labels, strict=True)]


class ConsistentLabels:
    """The conditional random field: weights of looks, and of label pairs for both kinds of links."""

    def __init__(self, looks: np.ndarray, pairs: np.ndarray):
        self.looks, self.pairs = looks, pairs

    @classmethod
    def fit(cls, sample: list[dict[str, list[int]]], rounds: int = 400) -> ConsistentLabels:
        """Learn by pseudo-likelihood: each label given its mention's looks and the linked labels.

        ``sample`` holds what ``described`` gives for each document.
        """
        owner, buckets, labels, near = [], [], [], []
        for doc in sample:
            own, base, looks_each = doc["labels"], len(labels), len(doc["looks"]) // max(len(doc["labels"]), 1)
            linked = np.zeros((len(own), 2, LABELS))
            for i, j, kind in np.reshape(doc["links"], (-1, 3)).astype(int).tolist():
                linked[i, kind, own[j]] += own[j] >= 0
                linked[j, kind, own[i]] += own[i] >= 0
            owner += [base + i for i in range(len(own)) for _ in range(looks_each)]
            buckets += doc["looks"]
            labels += own
            near.append(linked)
        looks, pairs = np.zeros((BUCKETS, LABELS)), np.zeros((2, LABELS, LABELS))
        pairs[1] = AGREEMENT * np.eye(LABELS)
        if not labels:
            return cls(looks, pairs)
        owner, buckets, linked = np.array(owner), np.array(buckets), np.concatenate(near)
        right, learned = np.eye(LABELS)[labels], np.array(labels)[:, None] >= 0
        for step in range(rounds):
            total = np.einsum("nkl,klm->nm", linked, pairs) + DOUBT * (np.arange(LABELS) == NONE)
            for label in range(LABELS):
                total[:, label] += np.bincount(owner, looks[buckets, label], len(labels))
            guess = np.exp(total - total.max(1, keepdims=True))
            error = (right - guess / guess.sum(1, keepdims=True)) * learned
            rate = 2.0 / (1 + step / 50) / len(labels)
            slope = np.einsum("nkl,nm->klm", linked, error)
            pairs += rate * (slope + slope.transpose(0, 2, 1)) / 2
            for label in range(LABELS):
                looks[:, label] += 5 * rate * np.bincount(buckets, error[owner, label], BUCKETS)
        return cls(looks, pairs)

    def labels(self, doc: Document) -> np.ndarray:
        """The likeliest label of each mention after ``SWEEPS`` rounds of messages along the links."""
        own = np.array([self.looks[f].sum(0) for f in doc.features])
        own[:, NONE] += DOUBT
        for i, kind in enumerate(doc.known):
            if kind >= 0:
                own[i] = np.where(np.arange(LABELS) == kind, 0, -50)
        ends = np.array([(i, j, kind) for a, b, kind in doc.links for i, j in ((a, b), (b, a))], int).reshape(-1, 3)
        source, target, kind = ends.T
        messages = np.zeros((len(ends), LABELS))
        back = np.arange(len(ends)) ^ 1  # the same link the other way
        for _ in range(SWEEPS if len(ends) else 0):
            belief = own.copy()
            np.add.at(belief, target, messages)
            sent = (belief[source] - messages[back])[:, :, None] + self.pairs[kind]
            peak = sent.max(1, keepdims=True)
            messages = np.log(np.exp(sent - peak).sum(1)) + peak[:, 0]
            messages -= messages.max(1, keepdims=True)
        np.add.at(own, target, messages)
        return own.argmax(1)

    def added_spans(self, text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
        """The certain spans of a text, and those that the model adds."""
        doc = Document(text)
        if all(kind >= 0 for kind in doc.known):
            return doc.certain, []
        labels = self.labels(doc)
        return doc.certain, [(int(label), a, b) for label, known, (a, b) in zip(labels, doc.known, doc.spans, strict=True)
                             if known < 0 and label != NONE]


def written(spans: list[tuple[int, int, int]]) -> str:
    """Spans as text: ``kind:start:end``, by kind and place, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{a}:{b}" for kind, a, b in sorted(spans))


def described(texts: list[str]) -> tuple[list[list[int]], list[list[int]], list[list[int]]]:
    """What the model learns from each text: labels of its mentions, their looks in a row, and their links in a row."""
    docs = [Document(text) for text in texts]
    return ([doc.examples(text) for doc, text in zip(docs, texts, strict=True)],
            [list(chain(*doc.features)) for doc in docs], [list(chain(*doc.links)) for doc in docs])


def fit_labels(docs: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> ConsistentLabels:
    """Fit the model to about ``fit_documents`` of the texts with a digit or an at sign.

    Tasks describe their mentions by numbers; the texts don't leave them.
    """
    texts = docs.where(F.col("text").rlike("[0-9@]")).select("text")
    chosen = texts.where(is_sampled("text", fit_documents / max(texts.count(), 1)))
    sample = collect_described(chosen, "labels array<int>, looks array<int>, links array<int>", described)
    return ConsistentLabels.fit(sample.to_pylist())


def find_personal_data(docs: DataFrame, model: ConsistentLabels) -> DataFrame:
    """Return ``doc_id, base_spans, spans`` for every row of ``docs``.

    ``base_spans`` is what the patterns find, ``spans`` that and what the model adds, both written
    as ``kind:start:end`` in characters, the end excluded. A null or empty text has none, and a very long
    one takes time in proportion to its length. Other columns are ignored.
    """
    def find(texts: list[str]) -> tuple[list[str], list[str]]:
        found = [model.added_spans(text) for text in texts]
        return [written(base) for base, _ in found], [written(base + added) for base, added in found]

    return map_texts(docs.select("doc_id", "text"), "base_spans string, spans string", lambda: find)
