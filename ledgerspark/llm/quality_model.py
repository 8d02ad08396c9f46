"""A text quality classifier learned without hand-made labels.

Several rough labellers vote on every document. Expectation maximisation over the counts of their
vote patterns estimates how reliable each one is, and gives each pattern a probability of being
junk. A linear model over hashed word shapes then learns these probabilities, and so also judges
texts on which the labellers abstain.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.config import cut_lineage
from ledgerspark.llm.batches import blocks, collect_described, is_sampled, map_texts
from ledgerspark.llm.text_statistics import STATISTICS, text_statistics

GOOD, BAD, ABSTAIN = 0, 1, 2
# Each labeller: the statistic it looks at, what it is relative to, the share from which it calls a
# text junk, and the share up to which it calls it good. In between it abstains. Each kind of junk
# shows in at least two of them; that overlap is what their reliability is estimated from.
LABELLERS = (
    ("n_symbols", "n_words", 0.2, 0.02),
    ("n_marks", "n_words", 0.2, 0.02),
    ("n_upper", "word_chars", 0.3, 0.1),
    ("n_doubled", "n_words", 0.2, 0.02),
    ("n_repeat_words", "n_words", 0.3, 0.0),
    ("n_other", "word_chars", 0.1, 0.06),
)
# Texts shorter than this say too little; the labellers abstain.
LEAST_WORDS = 5
BUCKETS = 4096
# The scorer is fitted to about so many documents, chosen by a hash of their text.
FIT_ROWS = 20_000

SHAPE = bytes(97 if 97 <= b < 123 or b >= 128 else 65 if 65 <= b < 91 else 57 if 48 <= b < 58 else b
              for b in range(256))
RUNS = re.compile(rb"(a)a+|(A)A+|(9)9+")


def votes(texts: list[str]) -> np.ndarray:
    """The labellers' votes on each text as one number, a base-3 digit for each labeller."""
    stats = dict(zip(STATISTICS, text_statistics(texts), strict=True))
    pattern = np.zeros(len(texts), np.int64)
    for name, whole, bad_from, good_to in LABELLERS:
        share = stats[name] / np.maximum(stats[whole], 1)
        vote = np.select([stats["n_words"] < LEAST_WORDS, share >= bad_from, share <= good_to],
                         [ABSTAIN, BAD, GOOD], ABSTAIN)
        pattern = pattern * 3 + vote
    return pattern


def junk_probabilities(counts: dict[int, int], rounds: int = 100) -> dict[int, float]:
    """Posterior probability of junk for each vote pattern, by expectation maximisation.

    The model: a document is junk with some probability, and each labeller votes independently
    given that, with its own error rates; abstaining says nothing. It starts from the belief that
    one vote for junk suffices.
    """
    patterns = np.array(sorted(counts), np.int64)
    weight = np.array([counts[p] for p in patterns.tolist()], float)
    digits = np.column_stack([patterns // 3 ** k % 3 for k in range(len(LABELLERS))])
    cast = np.stack([digits == v for v in (GOOD, BAD)], 2).astype(float)
    junk = np.clip((digits == BAD).any(1), 0.05, 0.95)
    for _ in range(rounds):
        likelihood = []
        for belief in (1 - junk, junk):
            mass = weight * belief
            given = np.einsum("p,plv->lv", mass, cast) + 0.5
            rates = np.log(given / given.sum(1, keepdims=True))
            likelihood.append(np.log((mass.sum() + 1) / (weight.sum() + 2)) + np.einsum("plv,lv->p", cast, rates))
        junk = 1 / (1 + np.exp(np.clip(likelihood[0] - likelihood[1], -50, 50)))
    return dict(zip(patterns.tolist(), junk.tolist(), strict=True))


def shape_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed word shapes of each text: the text's index, the bucket, and the value.

    A shape keeps a word's punctuation and writes each run of letters or digits as one. A word equal
    to the one before has a shape of its own. Values are square roots of shares of the words.
    """
    owners, buckets, values = [], [], []
    for i, text in enumerate(texts):
        raw = text.encode()
        shapes = Counter(RUNS.sub(rb"\1\2\3", raw.translate(SHAPE)).split())
        words = raw.split()
        shapes[b"\0again"] = sum(map(bytes.__eq__, words, words[1:]))
        shapes[b"\0"] = len(words)
        owners += [i] * len(shapes)
        buckets += [zlib.crc32(s) % BUCKETS for s in shapes]
        values += [(n / max(len(words), 1)) ** 0.5 for n in shapes.values()]
    return np.array(owners, np.int64), np.array(buckets, np.int64), np.array(values, float)


def examples(texts: list[str]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """The votes on each text, and its features: each bucket once, so at most ``BUCKETS`` of them."""
    owners, buckets, values = shape_features(texts)
    places, at = np.unique(owners * BUCKETS + buckets, return_inverse=True)
    ends = np.searchsorted(places, np.arange(1, len(texts)) * BUCKETS)
    return votes(texts), np.split((places % BUCKETS).astype(np.int32), ends), np.split(np.bincount(at, values), ends)


def fit_scorer(sample: pa.Table, junk: np.ndarray, rounds: int = 400, penalty: float = 1e-5) -> np.ndarray:
    """Weights of a logistic model from the features of ``examples`` to the probability of junk."""
    lists = sample["buckets"].combine_chunks()
    owners = np.repeat(np.arange(len(junk)), lists.value_lengths().to_numpy())
    buckets, values = lists.flatten().to_numpy(), sample["shares"].combine_chunks().flatten().to_numpy()
    weights, speed, size = np.zeros(BUCKETS), np.zeros(BUCKETS), np.full(BUCKETS, 1e-8)
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.bincount(owners, weights[buckets] * values, len(junk))))
        slope = np.bincount(buckets, (guess - junk)[owners] * values, BUCKETS) / len(junk) + penalty * weights
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope ** 2
        weights -= 0.1 * speed / np.sqrt(size)
    return weights


class QualityModel:
    """Scores texts by the fitted weights."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def junk(self, texts: list[str]) -> np.ndarray:
        """Probability of junk for each text; 0 for an empty one, which holds nothing to reject."""
        owners, buckets, values = shape_features(texts)
        total = np.bincount(owners, self.weights[buckets] * values, len(texts))
        return np.where([bool(t.strip()) for t in texts], 1 / (1 + np.exp(-total)), 0.0)

    def score(self, text: Column) -> Column:
        """Probability of junk of a text column."""
        def run(column: pd.Series) -> pd.Series:
            texts = column.fillna("").tolist()
            return pd.Series(np.concatenate([self.junk(texts[part]) for part in blocks(texts)] or [np.zeros(0)]))

        run.__annotations__ = {"column": pd.Series, "return": pd.Series}
        return F.pandas_udf(run, "double")(text)


def fit_quality_model(docs: DataFrame, fit_rows: int = FIT_ROWS) -> QualityModel:
    """Learn a model from the texts of ``docs``.

    The labellers' votes are counted over all documents. About ``fit_rows`` of them, chosen by a
    hash of the text, fit the scorer; only their features leave the tasks. An empty table gives a
    model that rejects nothing.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    voted = cut_lineage(map_texts(
        texts.select(F.xxhash64("text").alias("text_hash"), "text"), "pattern long", lambda: lambda t: [votes(t)]))
    counts = {r["pattern"]: r["count"] for r in voted.groupBy("pattern").count().collect()}
    if not counts:
        return QualityModel(np.zeros(BUCKETS) - 1)
    schema = "pattern long, buckets array<int>, shares array<double>"
    sample = collect_described(texts.where(is_sampled("text", fit_rows / sum(counts.values()))), schema, examples)
    if not len(sample):
        sample = collect_described(texts.limit(1), schema, examples)
    junk = junk_probabilities(counts)
    return QualityModel(fit_scorer(sample, np.array([junk[p] for p in sample["pattern"].to_pylist()])))


def judge_quality(docs: DataFrame, most_junk: float = 0.5) -> DataFrame:
    """Return ``doc_id, junk, kept`` for every row of ``docs``.

    ``junk`` is the probability that the text is junk; documents below ``most_junk`` are kept. A
    null or empty text scores 0 and is kept. Repeated rows are judged alike.
    """
    model = fit_quality_model(docs)
    scored = docs.select("doc_id", model.score(F.col("text")).alias("junk"))
    return scored.withColumn("kept", F.col("junk") < most_junk)


def keep_good(docs: DataFrame, most_junk: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text is not junk, with their columns as they are."""
    return docs.where(fit_quality_model(docs).score(F.col("text")) < most_junk)
