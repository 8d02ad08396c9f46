"""Training the assistant's tag classifier.

Examples are the corpus patterns; features are 0/1 stem indicators over the sorted vocabulary and
labels the sorted tags. The network has two hidden sigmoid layers and a softmax output, and is
trained on cross-entropy with full-batch L-BFGS: each step is one Spark job that adds up the loss
and its gradient over all examples. Spark ML's perceptron does the same but keeps each example as
a dense vector, so its work grows with the vocabulary; here an example costs what its own stems do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.config import cut_lineage
from ledgerspark.functions.text import drop_ignored, stems, tokenize
from ledgerspark.operators.intents import (
    MAX_MODEL_VALUES,
    IntentModel,
    best_label,
    intent_vocabulary,
    label_index,
    shared_model,
    training_examples,
)


@dataclass
class TrainedModel:
    model: IntentModel
    loss: list[float]
    predictions: DataFrame


def model_tables(spark: SparkSession, model: IntentModel) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The (layers, terms, tags) tables of a model."""
    layers = spark.createDataFrame(
        [(i, w.tolist(), b.tolist(), act) for i, (w, b, act) in enumerate(model.layers)],
        "layer int, weights array<array<double>>, bias array<double>, activation string",
    )
    terms = spark.createDataFrame(list(enumerate(model.terms)), "idx int, term string")
    tags = spark.createDataFrame(list(enumerate(model.tags)), "label int, tag string")
    return layers, terms, tags


def _layers_from_weights(flat: np.ndarray, sizes: list[int]) -> list[tuple[np.ndarray, np.ndarray, str]]:
    """Split a flat weight vector into per-layer (inputs x outputs) matrices and biases."""
    layers, offset = [], 0
    for k, (n_in, n_out) in enumerate(zip(sizes, sizes[1:])):
        w = flat[offset: offset + n_in * n_out].reshape(n_in, n_out)
        offset += n_in * n_out
        b = flat[offset: offset + n_out]
        offset += n_out
        act = "none" if k == len(sizes) - 2 else "sigmoid"
        layers.append((w.copy(), b.copy(), act))
    return layers


# Scores that a task computes at a time: examples times tags.
MOST_SCORES = 1 << 18
# Numbers that the tasks of one training step may send to the driver together.
MOST_SENT = 1 << 24


def loss_and_gradient(flat: np.ndarray, sizes: list[int], labels: np.ndarray, rows: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Number of examples, their summed cross-entropy, and its gradient by each weight, in one vector.

    ``rows`` and ``terms`` name the inputs that are 1.
    """
    (w1, b1, _), (w2, b2, _), (w3, b3, _) = _layers_from_weights(flat, sizes)
    n, of_tag = len(labels), (labels, np.arange(len(labels)))
    # One column per example.
    inputs = np.stack([np.bincount(rows, unit[terms], n) for unit in np.ascontiguousarray(w1.T)])
    first = 1.0 / (1.0 + np.exp(-inputs - b1[:, None]))
    second = 1.0 / (1.0 + np.exp(-(w2.T @ first) - b2[:, None]))
    scores = w3.T @ second
    scores += b3[:, None]
    scores -= scores.max(axis=0)
    loss = -scores[of_tag].sum()
    d3 = np.exp(scores, out=scores)
    total = d3.sum(axis=0)
    loss += np.log(total).sum()
    d3 /= total
    d3[of_tag] -= 1.0
    d2 = (w3 @ d3) * second * (1.0 - second)
    d1 = (w2 @ d2) * first * (1.0 - first)
    by_input = np.stack([np.bincount(terms, unit[rows], len(w1)) for unit in d1], axis=1)
    parts = [by_input, d1.sum(axis=1), first @ d2.T, d2.sum(axis=1), second @ d3.T, d3.sum(axis=1)]
    return np.concatenate([[n, loss], *(part.ravel() for part in parts)])


def minimize(evaluate: Callable, x: np.ndarray, max_iter: int, tol: float, memory: int = 10) -> tuple[np.ndarray, list[float]]:
    """The point that L-BFGS reaches from ``x``, and the value at every iteration.

    ``evaluate`` gives value and gradient at a point. The search ends early once ``memory`` iterations together
    lower the value by no more than its share ``tol``.
    """
    value, gradient = evaluate(x)
    values, moves = [value], []
    while len(values) <= max_iter and (len(values) <= memory or values[-1 - memory] - value > tol * value):
        direction, weights = -gradient, []
        for s, y in reversed(moves):
            weights.append(s @ direction / (s @ y))
            direction = direction - weights[-1] * y
        if moves:
            s, y = moves[-1]
            direction = direction * (s @ y / (y @ y))
        for s, y in moves:
            direction = direction + (weights.pop() - y @ direction / (s @ y)) * s
        slope = gradient @ direction
        step = 1.0 if moves else 1.0 / max(1.0, float(np.linalg.norm(gradient)))
        new, new_gradient = evaluate(x + step * direction)
        while not new <= value + 1e-4 * step * slope:
            step /= 2
            if step < 1e-9:
                return x, values
            new, new_gradient = evaluate(x + step * direction)
        s, y = step * direction, new_gradient - gradient
        if s @ y > 1e-10 * (y @ y):
            moves = [*moves, (s, y)][-memory:]
        x, value, gradient = x + s, new, new_gradient
        values.append(value)
    return x, values


def example_blocks(spark: SparkSession, intents: DataFrame, tags_df: DataFrame, untrained: IntentModel, parts: int) -> RDD:
    """All examples in blocks of (labels, rows, terms), as ``loss_and_gradient`` takes them, spread over ``parts``."""
    get, size = shared_model(spark, untrained), max(1, MOST_SCORES // len(untrained.tags))
    # In a fixed order, so that sums and thus models are the same each time.
    examples = training_examples(intents).repartition(parts, "intent_id", "position").sortWithinPartitions("intent_id", "position")
    labelled = examples.join(F.broadcast(tags_df), on="tag").select("label", stems(drop_ignored(tokenize("text"))).alias("stems"))

    def in_blocks(examples: Iterator) -> Iterator[tuple[np.ndarray, ...]]:
        model = get()
        while block := list(islice(examples, size)):
            rows, terms = model.known_stems([e.stems for e in block])
            yield np.array([e.label for e in block]), rows.astype(np.int32), terms.astype(np.int32)

    return labelled.rdd.mapPartitions(in_blocks)


def train_intent_model(spark: SparkSession, intents: DataFrame, **settings) -> TrainedModel:
    """Fit the classifier on the corpus patterns; ``settings`` are those of ``fit_network``.

    Returns the model (sigmoid hidden layers), the loss at every iteration, and one row per
    example with intent_id, position, tag and the predicted tag.
    """
    model, loss = fit_network(spark, intents, **settings)
    return TrainedModel(model=model, loss=loss, predictions=cut_lineage(predicted_tags(spark, training_examples(intents), model)))


def predicted_tags(spark: SparkSession, examples: DataFrame, model: IntentModel) -> DataFrame:
    """``intent_id, position, tag`` of each example, and the tag that the model takes its text for."""
    names = spark.createDataFrame(list(enumerate(model.tags)), "label int, predicted string")
    label = best_label(spark, model, stems(drop_ignored(tokenize("text"))))
    return examples.select("intent_id", "position", "tag", label.alias("label")).join(F.broadcast(names), "label", "left").drop("label")


def cross_validate_intents(spark: SparkSession, intents: DataFrame, folds: int = 5, **settings) -> DataFrame:
    """What models make of patterns they have not seen: every example with its ``fold`` and ``predicted`` tag.

    A hash of the text deals the examples out, so equal texts share a fold. For each fold, a model learns from
    the patterns of all others, and from them alone; every tag of the corpus stays a class.
    """
    fold_of = lambda text: F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(folds)).cast("int")
    judged = None
    for fold in range(folds):
        others = intents.withColumn("patterns", F.filter("patterns", lambda text: fold_of(text) != fold))
        model, _ = fit_network(spark, others, **settings)
        held_out = training_examples(intents).filter(fold_of(F.col("text")) == fold)
        part = cut_lineage(predicted_tags(spark, held_out, model).withColumn("fold", F.lit(fold)))
        judged = part if judged is None else judged.unionByName(part)
    return judged.select("intent_id", "position", "fold", "tag", "predicted")


def fit_network(
    spark: SparkSession, intents: DataFrame, hidden: int = 8, seed: int = 42, max_iter: int = 150, tol: float = 1e-7,
) -> tuple[IntentModel, list[float]]:
    """Fit a network with two hidden layers on the corpus patterns; also returns the loss at every iteration."""
    vocab_df = intent_vocabulary(spark, intents)
    tags_df = label_index(spark, intents)
    n_terms, n_tags = vocab_df.count(), tags_df.count()
    if (n_terms + n_tags) * hidden + hidden * hidden > MAX_MODEL_VALUES:
        raise ValueError("vocabulary too large for a broadcast model")
    vocab = [r.term for r in vocab_df.orderBy("idx").collect()]
    tags = [r.tag for r in tags_df.orderBy("label").collect()]
    if n_tags < 2 or not vocab:
        raise ValueError("training needs at least two tags and one stem")

    sizes = [len(vocab), hidden, hidden, len(tags)]
    random = np.random.default_rng(seed)
    start = np.concatenate([random.uniform(-2.4, 2.4, (i + 1) * o) / np.sqrt(i) for i, o in zip(sizes, sizes[1:])])
    parts = max(1, min(spark.sparkContext.defaultParallelism, MOST_SENT // len(start)))
    blocks = example_blocks(spark, intents, tags_df, IntentModel(vocab, tags, []), parts).persist(StorageLevel.MEMORY_AND_DISK)

    def evaluate(flat: np.ndarray) -> tuple[float, np.ndarray]:
        n, loss, *_ = total = blocks.map(lambda block: loss_and_gradient(flat, sizes, *block)).reduce(np.add)
        return float(loss / n), total[2:] / n

    flat, loss = minimize(evaluate, start, max_iter, tol)
    blocks.unpersist()
    model = IntentModel(vocab, tags, _layers_from_weights(flat, sizes))
    model.check()
    return model, loss


def loss_history(spark: SparkSession, trained: TrainedModel) -> DataFrame:
    """The training loss (mean cross-entropy) at every iteration, numbered from 0."""
    return spark.createDataFrame(list(enumerate(trained.loss)), "iteration int, loss double")
