"""Tell the language of a text by prediction by partial matching.

For each language, a tree of byte contexts says how likely each next byte is. A byte that a context
has never seen escapes to the next shorter context, down to equal chances for all 256 bytes. The
counts are frozen after learning; the language under which a text has the shortest code wins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.batches import map_texts

# Longest context in bytes. A context and the byte after it make one number of four bytes.
MAX_CONTEXT = 3
# Each language is learned from about so many distinct texts, chosen by a hash.
FIT_DOCUMENTS = 2000
# What a text is taken to follow.
START = b"\n" * MAX_CONTEXT
# Positions scored at once.
BYTES_AT_ONCE = 1 << 20
UNKNOWN = "und"


def contexts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the texts, the number of its text, and itself with the bytes before it.

    The byte lies in the lowest eight bits, so a shorter context is a remainder.
    """
    raws = [START + text.encode() for text in texts]
    joined = np.frombuffer(b"".join(raws), np.uint8).astype(np.uint32)
    sizes = np.fromiter(map(len, raws), np.int64, len(raws))
    grams = joined.copy()
    for back in range(1, MAX_CONTEXT + 1):
        grams[back:] |= joined[:-back] << np.uint32(8 * back)
    own = np.ones(len(joined), bool)
    for i in range(MAX_CONTEXT):
        own[np.cumsum(sizes) - sizes + i] = False
    return np.repeat(np.arange(len(raws)), sizes)[own], grams[own]


class ContextTree:
    """Code lengths in bits of every byte seen after a context, for all languages at once.

    For each context length there are sorted keys (context and byte) with a row of bits per
    language, and sorted contexts with the bits that an escape from them costs.
    """

    def __init__(self, languages: list[str], counts: list[tuple[np.ndarray, np.ndarray]]):
        """``counts`` has the distinct grams and their numbers for each language."""
        self.languages = languages
        self.seen, self.escapes = [], []
        for length in range(MAX_CONTEXT + 1):
            width = 8 * (length + 1)
            folded = []
            for grams, numbers in counts:
                keys, at = np.unique(grams & np.uint32((1 << width) - 1), return_inverse=True)
                folded.append((keys, np.bincount(at, numbers, len(keys))))
            keys = np.unique(np.concatenate([k for k, _ in folded]))
            heads, head_of = np.unique(keys >> np.uint32(8), return_inverse=True)
            bits = np.zeros((len(keys), len(languages)), np.float32)
            escape = np.zeros((len(heads), len(languages)), np.float32)
            fallback = self.code_lengths(keys & np.uint32((1 << (width - 8)) - 1), length - 1)
            for column, (own, numbers) in enumerate(folded):
                here = np.zeros(len(keys))
                here[np.searchsorted(keys, own)] = numbers
                total = np.bincount(head_of, here, len(heads))
                kinds = np.bincount(head_of, here > 0, len(heads))
                # An escape is as likely as there were new bytes after the context (method C); a
                # context that was never seen costs nothing.
                chances = np.maximum(total + kinds, 1)
                escape[:, column] = np.log2(chances / np.maximum(kinds, 1))
                bits[:, column] = np.where(here > 0, np.log2(chances[head_of] / np.maximum(here, 1)),
                                           escape[head_of, column] + fallback[:, column])
            self.seen.append((keys, bits))
            self.escapes.append((heads, escape))

    def code_lengths(self, grams: np.ndarray, length: int = MAX_CONTEXT) -> np.ndarray:
        """Bits of each gram's last byte after contexts of up to ``length`` bytes, a column per language."""
        if length < 0:
            return np.full((len(grams), len(self.languages)), 8.0, np.float32)
        keys, bits = self.seen[length]
        at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        found = bits[at]
        missing = np.flatnonzero(keys[at] != grams)
        if len(missing):
            # No language has seen the byte here: all escape, as far as they know the context.
            heads, escape = self.escapes[length]
            before = grams[missing] >> np.uint32(8)
            head = np.minimum(np.searchsorted(heads, before), len(heads) - 1)
            known = (heads[head] == before)[:, None]
            shorter = grams[missing] & np.uint32((1 << (8 * length)) - 1)
            found[missing] = np.where(known, escape[head], 0) + self.code_lengths(shorter, length - 1)
        return found

    def text_bits(self, texts: list[str]) -> np.ndarray:
        """Code length of each text under each language."""
        owner, grams = contexts(texts)
        total = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(grams), BYTES_AT_ONCE):
            part = slice(start, start + BYTES_AT_ONCE)
            lengths = self.code_lengths(grams[part])
            for column in range(len(self.languages)):
                total[:, column] += np.bincount(owner[part], lengths[:, column], len(texts))
        return total

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text, and its probability if all are as likely beforehand."""
        bits = self.text_bits(texts)
        ahead = bits.min(1, keepdims=True) - bits
        return ([self.languages[i] for i in bits.argmin(1)], 1 / np.exp2(np.maximum(ahead, -1000)).sum(1))


def learn_languages(docs: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> ContextTree | None:
    """Learn from ``text`` and ``lang`` of the rows of ``docs`` that have both; None if none has.

    Each language takes about ``fit_documents`` distinct texts, whole ones, chosen by a hash of the
    text, or all if it has no more; copies count once. Tasks count the contexts of their texts, and Spark adds the counts up.
    """
    known = docs.where("lang is not null and text is not null").select("lang", "text")
    distinct = known.select("lang", F.xxhash64("text").alias("hash")).distinct()
    sizes = {r["lang"]: r["count"] for r in distinct.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, fit_documents / n))))
    chosen = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000

    def count(batches):
        for batch in batches:
            langs, texts = (column.to_pylist() for column in batch.columns)
            for lang in sorted(set(langs)):
                grams, numbers = np.unique(
                    contexts([t for of, t in zip(langs, texts, strict=True) if of == lang])[1], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(numbers)],
                    ["lang", "gram", "n"])

    counted = known.where(chosen).distinct().mapInArrow(count, "lang string, gram long, n long")
    table = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas().sort_values(["lang", "gram"])
    languages = sorted(table["lang"].unique())
    parts = [table[table["lang"] == lang] for lang in languages]
    if not parts:
        return None
    return ContextTree(languages, [(p["gram"].to_numpy(np.uint32), p["n"].to_numpy(float)) for p in parts])


def predict_languages(docs: DataFrame, tree: ContextTree | None) -> DataFrame:
    """Return ``doc_id, lang_pred, score`` for every row of ``docs``.

    ``score`` is the probability of the predicted language among those learned. A null text and one
    without letters are ``und`` with score 0, and so is every text if nothing was learned. Only the
    text is looked at.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"), "text")
    if tree is None:
        return texts.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    guessed = map_texts(texts, "lang_pred string, score double", lambda: tree.predict)
    return guessed.select("doc_id", F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                          F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"))
