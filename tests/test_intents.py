"""Text features and the classifier, checked against a plain NumPy implementation."""

import math

import numpy as np
import pytest
import regex

from ledgerspark.functions.text import drop_ignored, porter_stem, stems, tokenize
from ledgerspark.operators import intents as nlp
from ledgerspark.operators.training import example_blocks, loss_and_gradient, model_tables, train_intent_model
from ledgerspark.sources import tables as src

TOKEN = regex.compile(r"[\p{L}\p{M}\p{Nd}]+|[^\p{L}\p{M}\p{Nd}\s\p{Z}\x1c-\x1f\x85]")


def numpy_logits(text, terms, layers):
    stems = {porter_stem(t.lower()) for t in TOKEN.findall(text or "")}
    x = np.array([1.0 if t in stems else 0.0 for t in terms])
    for w, b, act in layers:
        x = x @ np.array(w) + np.array(b)
        if act == "relu":
            x = np.maximum(x, 0)
    return x


@pytest.fixture(scope="module")
def model_parts(spark, mid_dir):
    layers = src.read_table(spark, mid_dir, "net_layers")
    terms = src.read_table(spark, mid_dir, "net_terms")
    tags = src.read_table(spark, mid_dir, "net_tags")
    return layers, terms, tags


def test_logits_and_predictions_match_numpy(spark, mid_dir, model_parts):
    layers, terms, tags = model_parts
    model = nlp.load_model(layers, terms, tags)
    term_list = [r.term for r in terms.orderBy("idx").collect()]
    layer_list = [(r.weights, r.bias, r.activation) for r in layers.orderBy("layer").collect()]
    tag_list = [r.tag for r in tags.orderBy("label").collect()]
    q = src.read_questions(spark, mid_dir)
    texts = {r.question_id: r.question for r in q.collect()}
    logits = {r.question_id: r.logits for r in nlp.score_logits(spark, q, model).collect()}
    preds = {r.question_id: r for r in nlp.predict_tags(spark, q, model, tags).collect()}
    assert set(logits) == set(texts)
    for qid, text in texts.items():
        ref = numpy_logits(text, term_list, layer_list)
        assert np.allclose(logits[qid], ref, rtol=1e-9, atol=1e-9)
        label = int(np.argmax(ref))
        p = 1.0 / np.exp(ref - ref.max()).sum()
        assert preds[qid].label == label and preds[qid].tag == tag_list[label]
        assert math.isclose(preds[qid].probability, p, rel_tol=1e-9)
        assert 1.0 / len(tag_list) - 1e-12 <= preds[qid].probability <= 1.0


def test_answers_follow_the_gate(spark, mid_dir, model_parts):
    layers, terms, tags = model_parts
    model = nlp.load_model(layers, terms, tags)
    q, it = src.read_questions(spark, mid_dir), src.read_intents(spark, mid_dir)
    first = {}
    for r in it.orderBy("intent_id").collect():
        first.setdefault(r.tag, r.responses)
    rows = nlp.answer_questions(spark, q, model, tags, it).collect()
    assert len(rows) == q.count()
    for r in rows:
        if r.probability <= 0.75 or not first.get(r.tag):
            assert r.answer is None
        else:
            assert r.answer in first[r.tag]


def test_bag_of_words_order_and_unknowns(spark):
    # made-up vocabulary in a deliberately unsorted order
    layers = spark.createDataFrame(
        [(0, [[1.0, 0.0], [0.0, 1.0]], [0.0, 0.0], "relu"), (1, [[1.0, 0.0], [0.0, 1.0]], [0.0, 0.0], "relu"),
         (2, [[2.0, 0.0], [0.0, 2.0]], [0.0, 0.0], "none")], src.SCHEMAS["net_layers"])
    terms = spark.createDataFrame([(0, "budget"), (1, "refund")], src.SCHEMAS["net_terms"])
    tags = spark.createDataFrame([(0, "plan"), (1, "return")], src.SCHEMAS["net_tags"])
    model = nlp.load_model(layers, terms, tags)
    q = spark.createDataFrame(
        [(1, None, "u", "Budget budget!"), (2, None, "u", "refunds?"), (3, None, "u", "budget refund"),
         (4, None, "u", "weather"), (5, None, "u", None)], src.SCHEMAS["questions"])
    feats = {r.question_id: r.features for r in nlp.bag_of_words(spark, q, model).collect()}
    assert feats == {1: [1.0, 0.0], 2: [0.0, 1.0], 3: [1.0, 1.0], 4: [0.0, 0.0], 5: [0.0, 0.0]}
    intents = spark.createDataFrame(
        [(1, "plan", ["p"], ["Plan it."]), (2, "return", ["r"], ["Refund it."])], src.SCHEMAS["intent_sets"])
    got = {r.question_id: r for r in nlp.answer_questions(spark, q, model, tags, intents, threshold=0.5).collect()}
    assert got[1].answer == "Plan it." and abs(got[1].probability - 0.8808) < 1e-4
    assert got[2].answer == "Refund it."
    assert got[3].answer is None and got[3].probability == 0.5
    assert got[4].answer is None


def test_training_fits_the_corpus(spark, small_dir):
    it = src.read_intents(spark, small_dir)
    trained = train_intent_model(spark, it, max_iter=200)
    rows = trained.predictions.collect()
    assert len(rows) == it.selectExpr("sum(size(patterns))").first()[0]
    assert sum(r.tag == r.predicted for r in rows) >= 0.5 * len(rows)
    loss = trained.loss
    assert all(math.isfinite(x) and x >= 0 for x in loss)
    assert loss[-1] < loss[0] and loss[-1] < math.log(len(trained.model.tags))
    # the exported layers score the examples as the trained model predicts them
    layers, terms, tags = model_tables(spark, trained.model)
    reloaded = nlp.load_model(layers, terms, tags)
    examples = nlp.training_examples(it).withColumnRenamed("text", "question")
    examples = examples.selectExpr("intent_id * 1000 + position AS question_id", "question", "tag AS corpus_tag",
                                   "intent_id", "position")
    pred = {r.question_id: r.tag for r in nlp.predict_tags(spark, examples, reloaded, tags).collect()}
    spark_pred = {r.intent_id * 1000 + r.position: r.predicted for r in rows}
    agree = sum(pred[k] == v for k, v in spark_pred.items())
    assert agree == len(spark_pred)


def test_vocabulary_and_labels_are_sorted_and_dense(spark, small_dir):
    it = src.read_intents(spark, small_dir)
    vocab = [(r.idx, r.term) for r in nlp.intent_vocabulary(spark, it).orderBy("idx").collect()]
    assert [i for i, _ in vocab] == list(range(len(vocab)))
    assert [t for _, t in vocab] == sorted(t for _, t in vocab)
    patterns = [p for r in it.collect() for p in r.patterns if p is not None]
    expected = {porter_stem(t.lower()) for p in patterns for t in TOKEN.findall(p) if t not in ("?", ".", "!")}
    assert {t for _, t in vocab} == expected
    labels = [(r.label, r.tag) for r in nlp.label_index(spark, it).orderBy("label").collect()]
    assert [t for _, t in labels] == sorted({r.tag for r in it.collect()})
    stats = nlp.corpus_stats(it).first()
    assert stats.stems == len(vocab) and stats.tags == len(labels)


def _python_answers(spark, mid_dir, model_parts):
    layers, terms, tags = model_parts
    term_list = [r.term for r in terms.orderBy("idx").collect()]
    layer_list = [(r.weights, r.bias, r.activation) for r in layers.orderBy("layer").collect()]
    tag_list = [r.tag for r in tags.orderBy("label").collect()]
    first = {}
    for r in src.read_intents(spark, mid_dir).orderBy("intent_id").collect():
        first.setdefault(r.tag, r.responses)
    out = {}
    for r in src.read_questions(spark, mid_dir).collect():
        z = numpy_logits(r.question, term_list, layer_list)
        p = 1.0 / np.exp(z - z.max()).sum()
        tag = tag_list[int(np.argmax(z))]
        out[r.question_id] = (r, tag, bool(p > 0.75 and first.get(tag)))
    return out, term_list


def test_question_analytics_match_python(spark, mid_dir, model_parts):
    import datetime as dt
    from collections import Counter

    layers, terms, tags = model_parts
    model = nlp.load_model(layers, terms, tags)
    q, it = src.read_questions(spark, mid_dir), src.read_intents(spark, mid_dir)
    ref, term_list = _python_answers(spark, mid_dir, model_parts)

    demand = Counter()
    for r, tag, ok in ref.values():
        key = (dt.date(r.asked_at.year, r.asked_at.month, 1), tag)
        demand[key + ("asked",)] += 1
        demand[key + ("answered",)] += int(ok)
    got = {(r.month, r.tag): (r.asked, r.answered) for r in nlp.tag_demand_by_month(spark, q, model, tags, it).collect()}
    assert got == {(m, t): (demand[(m, t, "asked")], demand[(m, t, "answered")]) for (m, t, kind) in demand if kind == "asked"}

    groups = {}
    for r, tag, ok in ref.values():
        if r.question is None or not r.question.strip():
            continue
        g = groups.setdefault(r.question.strip(), [0, 0])
        g[0] += int(not ok)
        g[1] += 1
    expected = sorted(((t, f, a) for t, (f, a) in groups.items() if f > 0), key=lambda x: (-x[1], x[0]))[:20]
    got = [(r.text, r.fallbacks, r.asked) for r in nlp.fallback_questions(spark, q, model, tags, it, k=20).collect()]
    assert got == expected

    vocab = set(term_list)
    months = {}
    for r, _, _ in ref.values():
        stems = [porter_stem(t.lower()) for t in TOKEN.findall(r.question or "") if t not in ("?", ".", "!")]
        m = months.setdefault(dt.date(r.asked_at.year, r.asked_at.month, 1), [0, 0, 0])
        m[0] += 1
        m[1] += int(any(s in vocab for s in stems))
        m[2] += sum(s not in vocab for s in stems)
    got = {r.month: (r.questions, r.known, r.unknown_tokens) for r in nlp.vocabulary_coverage(spark, q, model).collect()}
    assert got == {k: tuple(v) for k, v in months.items()}


def test_stem_tokens_match_python(spark, mid_dir):
    q = src.read_questions(spark, mid_dir)
    expected = {r.question_id: [porter_stem(t.lower()) for t in TOKEN.findall(r.question or "")] for r in q.collect()}
    got = {r.question_id: r.stems for r in nlp.stem_tokens(q).collect()}
    assert got == expected
    toks = {r.question_id: r.tokens for r in nlp.tokenize_texts(q).collect()}
    assert toks == {r.question_id: TOKEN.findall(r.question or "") for r in q.collect()}


def test_held_out_accuracy_well_above_chance(spark, mid_dir):
    from pyspark.sql import functions as F

    it = src.read_intents(spark, mid_dir)
    train, held_out = it.filter(F.col("intent_id") % 20 < 10), it.filter(F.col("intent_id") % 20 >= 10)
    trained = train_intent_model(spark, train)
    _, _, tags = model_tables(spark, trained.model)
    examples = nlp.training_examples(held_out).selectExpr(
        "intent_id * 1000 + position AS question_id", "text AS question", "tag AS truth")
    scored = nlp.predict_tags(spark, examples, trained.model, tags).join(examples, "question_id")
    known = scored.filter(F.col("truth").isin(trained.model.tags))
    n, hits = known.count(), known.filter("tag = truth").count()
    assert n > 100 and hits / n >= 0.3 > 5 / len(trained.model.tags)


def test_reported_loss_is_the_mean_over_all_examples(spark, mid_dir):
    intents = src.read_intents(spark, mid_dir)
    trained = train_intent_model(spark, intents, max_iter=4)
    rows = nlp.training_examples(intents).select(
        "tag", nlp.logits_column(spark, trained.model, stems(drop_ignored(tokenize("text")))).alias("logits")).collect()
    assert len(rows) > 1024
    losses = []
    for row in rows:
        logits = np.array(row["logits"])
        losses.append(np.log(np.exp(logits - logits.max()).sum()) + logits.max() - logits[trained.model.tags.index(row["tag"])])
    assert trained.loss[-1] == pytest.approx(np.mean(losses), rel=1e-6)


def test_an_example_costs_what_its_own_stems_do(spark):
    texts = [f"Word{i} word{i} other{i % 7}?" for i in range(997)]
    intents = spark.createDataFrame([(i, f"tag{i % 3}", [t], []) for i, t in enumerate(texts)],
                                    "intent_id long, tag string, patterns array<string>, responses array<string>")
    terms = sorted({porter_stem(t.lower()) for text in texts for t in TOKEN.findall(text)} - {"?"})
    model = nlp.IntentModel(terms, ["tag0", "tag1", "tag2"], [])
    blocks = example_blocks(spark, intents, nlp.label_index(spark, intents), model, 4).collect()
    assert sum(len(labels) for labels, _, _ in blocks) == 997
    assert sum(len(known) for _, _, known in blocks) == 2 * 997


def test_gradient_is_the_slope_of_the_loss():
    sizes, labels = [5, 3, 2, 4], np.array([0, 3, 1])
    rows, terms = np.array([0, 0, 2, 2, 2]), np.array([1, 4, 0, 1, 3])
    weights = np.random.default_rng(7).normal(size=sum((i + 1) * o for i, o in zip(sizes, sizes[1:])))
    n, _, *gradient = loss_and_gradient(weights, sizes, labels, rows, terms)
    steps = np.eye(len(weights)) * 1e-5
    loss = lambda at: loss_and_gradient(at, sizes, labels, rows, terms)[1]
    assert n == 3 and gradient == pytest.approx([(loss(weights + s) - loss(weights - s)) / 2e-5 for s in steps], abs=1e-7)
