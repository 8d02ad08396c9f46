"""The assistant's intent corpus, text features and a small feed-forward classifier.

Text work is JVM-side where Spark has the operator (tokenizing, exploding, distinct, joins) and an
Arrow-batched pandas UDF where it does not (Porter stemming, the dense layers). The classifier is
model-sized: its vocabulary, tags and weights are collected once, checked against a size bound,
and broadcast to the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.functions.formatting import month_start
from ledgerspark.functions.parsing import has_visible_text, strip_white_space
from ledgerspark.functions.text import IGNORED_TOKENS, drop_ignored, stem_word, stems, tokenize
from ledgerspark.operators.scan import global_rank

# Largest model accepted for broadcasting: total weights, terms and tags.
MAX_MODEL_VALUES = 50_000_000


# ---------------------------------------------------------------------------------------------
# Corpus


def read_intent_corpus(spark: SparkSession, intents: DataFrame) -> DataFrame:
    """One row per intent in document order, with its pattern and answer counts."""
    counted = intents.select(
        "intent_id", "tag",
        F.coalesce(F.size("patterns"), F.lit(0)).cast("int").alias("patterns"),
        F.coalesce(F.size("responses"), F.lit(0)).cast("int").alias("responses"),
    )
    ranked = global_rank(spark, counted, ["intent_id"], "position")
    return ranked.select("intent_id", F.col("position").cast("long").alias("position"), "tag", "patterns", "responses")


def training_examples(intents: DataFrame) -> DataFrame:
    """One labelled example per pattern element; repeats kept, empty pattern lists give nothing."""
    return intents.select("intent_id", "tag", F.posexplode("patterns").alias("position", "text")).select(
        "intent_id", F.col("position").cast("int").alias("position"), "text", "tag"
    )


def tokenize_texts(questions: DataFrame) -> DataFrame:
    """Word, number and punctuation tokens of every question, case kept."""
    return questions.select("question_id", tokenize("question").alias("tokens"))


def stem_tokens(questions: DataFrame) -> DataFrame:
    """Lower-cased Porter stems of every question's tokens, in token order."""
    return questions.select("question_id", stems(tokenize("question")).alias("stems"))


def _pattern_stems(intents: DataFrame) -> DataFrame:
    """Distinct (token -> stem) over all pattern tokens except '?', '.', '!'.

    Tokens are made distinct before stemming, so the Python stemmer runs once per distinct word
    rather than once per occurrence.
    """
    tokens = training_examples(intents).select(F.explode(tokenize("text")).alias("token"))
    tokens = tokens.filter(~F.col("token").isin(*IGNORED_TOKENS)).distinct()
    return tokens.select(stem_word("token").alias("term"))


def intent_vocabulary(spark: SparkSession, intents: DataFrame) -> DataFrame:
    """Sorted distinct stems of all corpus patterns, numbered from 0 in code-point order."""
    terms = _pattern_stems(intents).distinct()
    ranked = global_rank(spark, terms, ["term"], "idx")
    return ranked.select(F.col("idx").cast("int").alias("idx"), "term")


def label_index(spark: SparkSession, intents: DataFrame) -> DataFrame:
    """Sorted distinct tags (exact text), numbered from 0 in code-point order."""
    tags = intents.select("tag").distinct()
    ranked = global_rank(spark, tags, ["tag"], "label")
    return ranked.select(F.col("label").cast("int").alias("label"), "tag")


def corpus_stats(intents: DataFrame) -> DataFrame:
    """One row: intents, pattern elements, distinct tags and distinct stems."""
    counts = intents.agg(
        F.count(F.lit(1)).cast("long").alias("intents"),
        F.coalesce(F.sum(F.size("patterns")), F.lit(0)).cast("long").alias("patterns"),
        F.countDistinct("tag").cast("long").alias("tags"),
    ).withColumn("stems", F.lit(None).cast("long"))
    n_stems = _pattern_stems(intents).agg(F.countDistinct("term").cast("long").alias("stems"))
    for name in ("intents", "patterns", "tags"):
        n_stems = n_stems.withColumn(name, F.lit(None).cast("long"))
    both = counts.unionByName(n_stems)
    return both.agg(*[F.max(c).alias(c) for c in ("intents", "patterns", "tags", "stems")])


def conflicting_patterns(intents: DataFrame) -> DataFrame:
    """Patterns (trimmed, lower-cased) found under at least two distinct tags."""
    texts = intents.select("tag", F.explode("patterns").alias("p")).filter(F.col("p").isNotNull())
    texts = texts.select(F.lower(strip_white_space("p")).alias("text"), "tag")
    per_tag = texts.groupBy("text", "tag").agg(F.count(F.lit(1)).alias("n"))
    per_text = per_tag.groupBy("text").agg(
        F.sort_array(F.collect_list("tag")).alias("tags"), F.sum("n").cast("long").alias("occurrences"),
        F.count(F.lit(1)).alias("_tags"),
    )
    return per_text.filter(F.col("_tags") >= 2).select("text", "tags", "occurrences")


def nonblank(questions: DataFrame) -> DataFrame:
    return questions.filter(has_visible_text("question"))


# ---------------------------------------------------------------------------------------------
# Model


ACTIVATIONS = ("relu", "sigmoid", "none")


@dataclass
class IntentModel:
    """A feed-forward classifier over 0/1 stem features.

    ``terms[i]`` is input position i, ``tags[j]`` output position j, and each layer is
    (weights as inputs x outputs, bias, activation), applied in order.
    """

    terms: list[str]
    tags: list[str]
    layers: list[tuple[np.ndarray, np.ndarray, str]]

    def check(self) -> None:
        if not self.layers:
            raise ValueError("model has no layers")
        if self.layers[0][0].shape[0] != len(self.terms):
            raise ValueError("first layer inputs differ from the number of terms")
        if self.layers[-1][0].shape[1] != len(self.tags):
            raise ValueError("last layer outputs differ from the number of tags")
        for (w, b, act), (w2, _, _) in zip(self.layers, self.layers[1:]):
            if w.shape[1] != w2.shape[0]:
                raise ValueError("a layer's outputs differ from the next layer's inputs")
        for w, b, act in self.layers:
            if b.shape[0] != w.shape[1]:
                raise ValueError("bias length differs from layer outputs")
            if act not in ACTIVATIONS:
                raise ValueError(f"unknown activation {act!r}")

    def logits(self, stem_lists) -> np.ndarray:
        """The last layer's outputs for each list of stems.

        The first layer adds up its weight rows of the stems present, so memory follows the texts
        and not the vocabulary.
        """
        rows, terms = self.known_stems(stem_lists)
        first = self.layers[0][0]
        x = np.zeros((len(stem_lists), first.shape[1]))
        if len(rows):
            present, starts = np.unique(rows, return_index=True)
            x[present] = np.add.reduceat(first[terms], starts)
        for n, (w, b, act) in enumerate(self.layers):
            # Unlike a BLAS product, this gives a row the same sum in a batch of any size.
            x = (np.einsum("ij,jk->ik", x, w) if n else x) + b
            if act == "relu":
                x = np.maximum(x, 0.0)
            elif act == "sigmoid":
                x = 1.0 / (1.0 + np.exp(-x))
        return x

    def known_stems(self, stem_lists) -> tuple[np.ndarray, np.ndarray]:
        """Row and input position of each distinct stem that the model knows, ordered by row."""
        position: dict[str, list[int]] = {}
        for i, t in enumerate(self.terms):
            position.setdefault(t, []).append(i)
        rows, terms = [], []
        for row, stem_list in enumerate(stem_lists):
            # In input order, so that equal sets of stems add up to equal sums.
            found = sorted(i for s in set(() if stem_list is None else stem_list) for i in position.get(s, ()))
            rows += [row] * len(found)
            terms += found
        return np.array(rows, np.int64), np.array(terms, np.int64)

    def features(self, stem_lists) -> np.ndarray:
        """The 0/1 input vector of each list of stems."""
        out = np.zeros((len(stem_lists), len(self.terms)), dtype=np.float32)
        out[self.known_stems(stem_lists)] = 1.0
        return out


def load_model(net_layers: DataFrame, net_terms: DataFrame, net_tags: DataFrame) -> IntentModel:
    """Collect a model's tables (model-sized, checked) into an ``IntentModel``."""
    n_values = net_layers.select(
        F.sum(F.aggregate("weights", F.lit(0), lambda acc, r: acc + F.size(r)) + F.size("bias"))
    ).first()[0] or 0
    n_terms, n_tags = net_terms.count(), net_tags.count()
    if n_values + n_terms + n_tags > MAX_MODEL_VALUES:
        raise ValueError("model too large to broadcast")
    terms = [r.term for r in net_terms.orderBy("idx").collect()]
    tags = [r.tag for r in net_tags.orderBy("label").collect()]
    layers = []
    for r in net_layers.orderBy("layer").collect():
        w = np.array(r.weights, dtype=np.float64).reshape(len(r.weights), -1)
        layers.append((w, np.array(r.bias, dtype=np.float64), r.activation))
    model = IntentModel(terms, tags, layers)
    model.check()
    return model


def shared_model(spark: SparkSession, model: IntentModel):
    """A zero-argument accessor of the model on executors: a broadcast variable where available."""
    parts = (list(model.terms), list(model.tags), [(w, b, a) for w, b, a in model.layers])
    try:
        handle = spark.sparkContext.broadcast(parts)
    except Exception:
        return lambda: IntentModel(*parts)
    return lambda: IntentModel(*handle.value)


def features_column(spark: SparkSession, model: IntentModel, stem_col: Column) -> Column:
    """0/1 features (array<float>) over the model's terms, in their given order."""
    get = shared_model(spark, model)

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def featurize(s: pd.Series) -> pd.Series:
        m = get()
        return pd.Series(list(m.features(list(s))))

    return featurize(stem_col)


def logits_column(spark: SparkSession, model: IntentModel, stem_col: Column) -> Column:
    """The last layer's outputs (array<double>) for each row's stems."""
    get = shared_model(spark, model)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def score(s: pd.Series) -> pd.Series:
        m = get()
        return pd.Series(list(m.logits(list(s))))

    return score(stem_col)


def bag_of_words(spark: SparkSession, questions: DataFrame, model: IntentModel) -> DataFrame:
    """Every question as a 0/1 vector over the model's stem vocabulary."""
    return questions.select(
        "question_id", features_column(spark, model, stems(tokenize("question"))).alias("features")
    )


def score_logits(spark: SparkSession, questions: DataFrame, model: IntentModel) -> DataFrame:
    """The classifier's raw output scores for every question."""
    return questions.select(
        "question_id", logits_column(spark, model, stems(tokenize("question"))).alias("logits")
    )


def _argmax_softmax(logits: Column) -> tuple[Column, Column]:
    """(first position of the largest logit, its softmax probability).

    The maximum rides along in the fold's accumulator, so it is computed once per row.
    """
    top = F.array_max(logits)
    label = (F.array_position(logits, top) - 1).cast("int")
    start = F.struct(top.alias("m"), F.lit(0.0).alias("s"))
    folded = F.aggregate(
        logits, start,
        lambda acc, z: F.struct(acc["m"].alias("m"), (acc["s"] + F.exp(z - acc["m"])).alias("s")),
        lambda acc: F.lit(1.0) / acc["s"],
    )
    return label, folded


def best_label(spark: SparkSession, model: IntentModel, stem_col: Column) -> Column:
    """The output position with the first largest score for each row's stems."""
    get = shared_model(spark, model)

    @F.pandas_udf(T.IntegerType())
    def best(s: pd.Series) -> pd.Series:
        return pd.Series(get().logits(list(s)).argmax(axis=1))

    return best(stem_col)


def predict_tags(spark: SparkSession, questions: DataFrame, model: IntentModel, tags: DataFrame) -> DataFrame:
    """Most likely tag (first largest logit) and its softmax probability for every question."""
    scored = score_logits(spark, questions, model)
    label, prob = _argmax_softmax(F.col("logits"))
    pred = scored.select("question_id", label.alias("label"), prob.alias("probability"))
    joined = pred.join(F.broadcast(tags.select("label", "tag")), on="label", how="left")
    return joined.select("question_id", "label", "tag", "probability")


def tag_responses(tags: DataFrame, intents: DataFrame) -> DataFrame:
    """For every tag of the model, the answers of the lowest-id corpus intent with exactly that tag."""
    first = intents.groupBy("tag").agg(
        F.min_by(F.struct("intent_id", "responses"), F.col("intent_id")).alias("f")
    )
    joined = tags.select("label", "tag").join(first, on="tag", how="left")
    return joined.select(
        "label", "tag", F.col("f.intent_id").alias("intent_id"), F.col("f.responses").alias("responses")
    )


def pick_answer(responses: Column, key: Column, seed: int) -> Column:
    """One element of ``responses``, chosen by a seeded hash of ``key``; null for an empty list."""
    n = F.size(responses)
    index = (F.pmod(F.xxhash64(F.lit(seed), key), n.cast("long")) + 1).cast("int")
    return F.when(n > 0, F.element_at(responses, index))


def answered_questions(
    spark: SparkSession,
    questions: DataFrame,
    model: IntentModel,
    tags: DataFrame,
    intents: DataFrame,
    threshold: float = 0.75,
    seed: int = 42,
) -> DataFrame:
    """Predictions with the answer rule applied; keeps question_id, asked_at, question, label.

    ``answered`` is true when the probability is above the threshold and the tag's first intent
    has a non-empty answer list.
    """
    scored = questions.select(
        "question_id", "asked_at", "question",
        logits_column(spark, model, stems(tokenize("question"))).alias("logits"),
    )
    label, prob = _argmax_softmax(F.col("logits"))
    pred = scored.select("question_id", "asked_at", "question", label.alias("label"), prob.alias("probability"))
    answers = tag_responses(tags, intents)
    joined = pred.join(answers, on="label", how="left")
    answered = (F.col("probability") > F.lit(float(threshold))) & F.coalesce(F.size("responses") > 0, F.lit(False))
    answer = F.when(answered, pick_answer(F.col("responses"), F.col("question_id"), seed))
    return joined.select(
        "question_id", "asked_at", "question", "label", "tag", "probability", answer.alias("answer"),
        answered.alias("answered"),
    )


def answer_questions(
    spark: SparkSession,
    questions: DataFrame,
    model: IntentModel,
    tags: DataFrame,
    intents: DataFrame,
    threshold: float = 0.75,
    seed: int = 42,
) -> DataFrame:
    """Tag, probability and, when confident, one of the tag's answers, for every question."""
    return answered_questions(spark, questions, model, tags, intents, threshold, seed).select(
        "question_id", "tag", "probability", "answer"
    )


def fallback_questions(
    spark: SparkSession,
    questions: DataFrame,
    model: IntentModel,
    tags: DataFrame,
    intents: DataFrame,
    k: int = 20,
    threshold: float = 0.75,
) -> DataFrame:
    """The k most frequent unanswered question texts (trimmed, case kept), with how often asked."""
    answered = answered_questions(spark, nonblank(questions), model, tags, intents, threshold)
    grouped = answered.groupBy(strip_white_space("question").alias("text")).agg(
        F.count(F.when(~F.col("answered"), F.lit(1))).cast("long").alias("fallbacks"),
        F.count(F.lit(1)).cast("long").alias("asked"),
    )
    return grouped.filter(F.col("fallbacks") > 0).orderBy(F.col("fallbacks").desc(), F.col("text").asc()).limit(k)


def vocabulary_coverage(spark: SparkSession, questions: DataFrame, model: IntentModel) -> DataFrame:
    """Per month: questions asked, those with a stem the model knows, that share, and unknown tokens.

    Each question is checked on its own row against the broadcast vocabulary (no token shuffle);
    only the per-month counts are aggregated.
    """
    get = shared_model(spark, model)
    schema = T.StructType([T.StructField("known", T.BooleanType()), T.StructField("unknown", T.LongType())])

    @F.pandas_udf(schema)
    def coverage(s: pd.Series) -> pd.DataFrame:
        vocab = set(get().terms)
        known, unknown = [], []
        for stem_list in s:
            stem_list = [] if stem_list is None else list(stem_list)
            hits = sum(1 for t in stem_list if t in vocab)
            known.append(hits > 0)
            unknown.append(len(stem_list) - hits)
        return pd.DataFrame({"known": known, "unknown": unknown})

    cov = coverage(stems(drop_ignored(tokenize("question"))))
    per_q = questions.select(month_start("asked_at").alias("month"), cov.alias("c"))
    per_month = per_q.groupBy("month").agg(
        F.count(F.lit(1)).cast("long").alias("questions"),
        F.count(F.when(F.col("c.known"), F.lit(1))).cast("long").alias("known"),
        F.coalesce(F.sum("c.unknown"), F.lit(0)).cast("long").alias("unknown_tokens"),
    )
    return per_month.select(
        "month", "questions", "known",
        F.try_divide(F.col("known").cast("double"), F.col("questions").cast("double")).alias("share"),
        "unknown_tokens",
    )


def tag_demand_by_month(
    spark: SparkSession, questions: DataFrame, model: IntentModel, tags: DataFrame, intents: DataFrame,
    threshold: float = 0.75,
) -> DataFrame:
    """Per month and predicted tag: questions asked and questions answered."""
    answered = answered_questions(spark, questions, model, tags, intents, threshold)
    return answered.groupBy(month_start("asked_at").alias("month"), "tag").agg(
        F.count(F.lit(1)).cast("long").alias("asked"),
        F.count(F.when(F.col("answered"), F.lit(1))).cast("long").alias("answered"),
    )


def answer_rate_by_tag(
    spark: SparkSession, questions: DataFrame, model: IntentModel, tags: DataFrame, intents: DataFrame,
    threshold: float = 0.75,
) -> DataFrame:
    """Per tag of the model: questions taken for it, how many of them got an answer, and that share."""
    answered = answered_questions(spark, questions, model, tags, intents, threshold)
    counts = answered.groupBy("tag").agg(F.count("*").alias("asked"), F.count_if("answered").alias("answered"))
    joined = tags.select("tag").distinct().join(counts, on="tag", how="left")
    asked, gave = (F.coalesce(c, F.lit(0)).cast("long") for c in ("asked", "answered"))
    return joined.select("tag", asked.alias("asked"), gave.alias("answered"),
                         F.try_divide(gave.cast("double"), asked.cast("double")).alias("rate"))


# The same queries in SQL, over tables registered under their own names.
TRAINING_EXAMPLES_SQL = """
SELECT intent_id, CAST(pos - 1 AS INTEGER) AS position, patterns[pos] AS text, tag
FROM (SELECT intent_id, tag, patterns, generate_subscripts(patterns, 1) AS pos FROM intent_sets)
"""

READ_INTENT_CORPUS_SQL = """
SELECT intent_id, ROW_NUMBER() OVER (ORDER BY intent_id) - 1 AS position, tag,
  CAST(len(patterns) AS INTEGER) AS patterns, CAST(len(responses) AS INTEGER) AS responses
FROM intent_sets
"""

LABEL_INDEX_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY tag COLLATE "binary") - 1 AS INTEGER) AS label, tag
FROM (SELECT DISTINCT tag FROM intent_sets)
"""

TAG_RESPONSES_SQL = """
WITH f AS (SELECT tag, MIN(intent_id) AS intent_id FROM intent_sets GROUP BY tag)
SELECT t.label, t.tag, f.intent_id, i.responses
FROM net_tags t LEFT JOIN f ON f.tag = t.tag LEFT JOIN intent_sets i ON i.intent_id = f.intent_id
"""

CONFLICTING_PATTERNS_SQL = r"""
WITH p AS (
  SELECT lower(regexp_replace(x, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) AS text, tag
  FROM (SELECT tag, unnest(patterns) AS x FROM intent_sets) WHERE x IS NOT NULL
)
SELECT text, list_sort(list(DISTINCT tag)) AS tags, COUNT(*) AS occurrences
FROM p GROUP BY text HAVING COUNT(DISTINCT tag) >= 2
"""

TOKENIZE_TEXTS_SQL = r"""
SELECT question_id,
  regexp_extract_all(COALESCE(question, ''), '[\p{L}\p{M}\p{Nd}]+|[^\p{L}\p{M}\p{Nd}\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]') AS tokens
FROM questions
"""
