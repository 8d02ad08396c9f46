"""Find documents with anomalous text statistics by an isolation forest.

Random splits of the statistics set unusual documents apart after few steps. The shorter a
document's path through the trees, the more anomalous it is; labelled documents tell how short is
too short.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.config import cut_lineage
from ledgerspark.llm.batches import map_texts
from ledgerspark.llm.text_statistics import STATISTICS, STATISTICS_SCHEMA, text_statistics

# Rows that each tree splits, the trees' depth, and how many trees there are; the forest as a
# whole is grown from about TREES * TREE_ROWS rows, chosen by a hash.
TREE_ROWS, DEPTH, TREES = 256, 8, 100
LEAST_WORDS, MOST_REPEATED_PERCENT = 20, 30
SCORE_STEPS = 1000
# The score above which a document counts as anomalous when there are no labels to learn it from.
USUAL_THRESHOLD = 0.6


def rule_ratios(stats: dict[str, np.ndarray]) -> np.ndarray:
    """Statistics relative to the length of the text, one row per document."""
    words = np.maximum(stats["n_words"], 1)
    chars = np.maximum(stats["word_chars"], 1)
    per_word = [stats[n] / words for n in ("n_symbols", "n_repeat_words", "n_doubled", "n_marks", "n_dup_lines")]
    return np.column_stack([*per_word, stats["n_upper"] / chars, stats["n_other"] / chars, chars / words])


def unfinished_length(rows: int) -> float:
    """Mean further path length of a leaf that still holds so many rows."""
    return 2 * (np.log(rows - 1) + np.euler_gamma) - 2 * (rows - 1) / rows if rows > 1 else 0.0


class IsolationForest:
    """Trees in heap order: node ``i`` has the children ``2 i + 1`` and ``2 i + 2``."""

    def __init__(self, rows: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        nodes = 2 ** (DEPTH + 1) - 1
        self.feature = np.full((TREES, nodes), -1)
        self.split = np.zeros((TREES, nodes))
        self.length = np.zeros((TREES, nodes))
        self.rows = min(TREE_ROWS, len(rows))
        for tree in range(TREES):
            self._grow(tree, 0, 0, rows[rng.choice(len(rows), self.rows, replace=False)], rng)

    def _grow(self, tree: int, node: int, depth: int, rows: np.ndarray, rng) -> None:
        low, high = (rows.min(0), rows.max(0)) if len(rows) else (np.zeros(1), np.zeros(1))
        varied = np.flatnonzero(high > low)
        if depth == DEPTH or not len(varied):
            self.length[tree, node] = depth + unfinished_length(len(rows))
            return
        feature = rng.choice(varied)
        split = rng.uniform(low[feature], high[feature])
        self.feature[tree, node], self.split[tree, node] = feature, split
        below = rows[:, feature] <= split
        self._grow(tree, 2 * node + 1, depth + 1, rows[below], rng)
        self._grow(tree, 2 * node + 2, depth + 1, rows[~below], rng)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row, from 0 to 1; ordinary rows lie below a half."""
        total, each = np.zeros(len(rows)), np.arange(len(rows))
        for feature, split, length in zip(self.feature, self.split, self.length, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                at = feature[node]
                below = rows[each, at] <= split[node]
                node = np.where(at < 0, node, 2 * node + 2 - below)
            total += length[node]
        usual = unfinished_length(self.rows) or 1.0
        return 2.0 ** (-total / TREES / usual)


def grow_forest(stats: DataFrame) -> IsolationForest | None:
    """A forest over about ``TREES * TREE_ROWS`` rows chosen by hash, or None for an empty table."""
    rows = stats.count()
    share = min(1.0, TREES * TREE_ROWS / max(rows, 1))
    chosen = F.pmod(F.xxhash64("doc_id", *STATISTICS), F.lit(1_000_000)) < int(np.ceil(share * 1_000_000))
    sample = stats.where(chosen).orderBy("doc_id", *STATISTICS).toPandas() if rows else []
    return IsolationForest(rule_ratios({n: sample[n].to_numpy() for n in STATISTICS})) if len(sample) else None


def add_scores(stats: DataFrame, forest: IsolationForest) -> DataFrame:
    """Append ``anomaly``, the forest's score."""
    def run(frames):
        for frame in frames:
            ratios = rule_ratios({n: frame[n].to_numpy() for n in STATISTICS})
            yield frame.assign(anomaly=forest.scores(ratios))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in stats.schema)
    return stats.mapInPandas(run, f"{fields}, anomaly double")


def calibrated_threshold(scored: DataFrame, labels: DataFrame) -> float:
    """The score that tells labelled good (1) from bad (0) documents with the fewest errors."""
    step = F.floor(F.col("anomaly") * SCORE_STEPS).cast("int")
    known = labels.where("quality in (0, 1)").select("doc_id", "quality").distinct()
    by_step = (scored.join(known, "doc_id").groupBy(step.alias("step"))
               .agg(F.sum(1 - F.col("quality")).alias("bad"), F.sum("quality").alias("good")).toPandas())
    if by_step.empty:
        return USUAL_THRESHOLD
    good, bad = (np.bincount(by_step["step"], by_step[n].astype(float), SCORE_STEPS + 2) for n in ("good", "bad"))
    # Errors when all steps from t on are dropped: the good ones there and the bad ones below.
    errors = good[::-1].cumsum()[::-1] + np.r_[0, bad.cumsum()[:-1]]
    best = np.flatnonzero(errors == errors.min())
    return float(best[len(best) // 2]) / SCORE_STEPS


def judge_statistics(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the text statistics of every document, ``base_failed``, ``anomaly`` and ``kept``.

    ``base_failed`` marks texts of under ``LEAST_WORDS`` words or with over
    ``MOST_REPEATED_PERCENT`` percent of their words in repeated windows. ``kept`` is false for
    those and for documents whose anomaly reaches the threshold learned from ``labels``. A null
    text counts as empty. Repeated rows are judged alike; an empty table gives an empty result.
    Labels other than 0 and 1 are ignored, as are other columns.
    """
    stats = cut_lineage(map_texts(docs.select("doc_id", "text"), STATISTICS_SCHEMA, lambda: text_statistics))
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    forest = grow_forest(stats)
    if forest is None:
        return stats.select("*", failed.alias("base_failed"), F.lit(0.0).alias("anomaly"), F.lit(True).alias("kept"))
    scored = add_scores(stats, forest)
    threshold = calibrated_threshold(scored, labels)
    return scored.select("*", failed.alias("base_failed"), (~failed & (F.col("anomaly") < threshold)).alias("kept"))
