"""Repeated strings, filter audits and spelling groups against brute force, on texts made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F
from test_corpus_operators import DOCS, ODD_TEXTS, documents, odd, sentence

from ledgerspark.llm import filter_audit, repeated_strings, spelling

# Repeated strings


def brute_removal(texts):
    """Size, removed bytes, runs of them and the rest of each text, by comparing all strings of 200 bytes."""
    raws = [(t or "").encode() for t in texts]
    seen = Counter(raw[i:i + 200] for raw in raws for i in range(len(raw) - 199))
    for raw in raws:
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - 199):
            if seen[raw[i:i + 200]] > 1:
                gone[i:i + 200] = True
        kept = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        starts = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        yield len(raw), int(gone.sum()), starts, hashlib.sha256(kept).hexdigest()


def texts_with_repeats(rng):
    passages = [sentence(rng, n) for n in (45, 80, 200)] + ["é ü " * 60, "x" * 450, "ab" * 130]
    texts = [t for t in ODD_TEXTS if len(t or "") < 1000]
    for i in range(60):
        parts = [sentence(rng, rng.randrange(1, 60))]
        for passage in rng.choices(passages, k=rng.randrange(3)):
            start = rng.randrange(60)
            parts += [passage[start:start + rng.randrange(150, 700)], sentence(rng, rng.randrange(1, 30))]
        texts.append(rng.choice([" ", ""]).join(parts))
    return [*texts, texts[20], passages[0][:199], passages[0][:200], "", "q" * 201, "z" * 200]


def test_removed_strings_equal_a_comparison_of_all(spark, monkeypatch):
    texts = texts_with_repeats(random.Random(21))
    for crowd in (repeated_strings.CROWD, 1):
        monkeypatch.setattr(repeated_strings, "CROWD", crowd)
        rows = {r["doc_id"]: tuple(r)[1:] for r in repeated_strings.find_repeated_strings(documents(spark, texts)).collect()}
        assert [rows[i] for i in range(len(texts))] == list(brute_removal(texts))


def test_names_of_strings_do_not_depend_on_what_is_handled_together(monkeypatch):
    texts = [(t or "").encode() for t in texts_with_repeats(random.Random(22))]
    whole = repeated_strings.stretches(texts)
    monkeypatch.setattr(repeated_strings, "TOGETHER", 1)
    for a, b in zip(whole, repeated_strings.stretches(texts), strict=True):
        assert all(np.array_equal(x, y) for x, y in zip(a, b, strict=True))


# Filter audit


def brute_audit(rows, labels):
    """Run the filters one after the other, in every order, over ``id, text, source``."""
    first, parts, expected = {}, defaultdict(list), set()
    for i, text, _ in sorted(rows, key=lambda r: r[0]):
        first.setdefault(text or "", i)
    for i, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 re.search(r"[#$%&*|]", text) is not None, first[text] < i)
        parts[source or ""].append(("".join(f for f, failed in zip("ABCDE", fails, strict=True) if failed), *labels.get(i, (0, 0))))
    for part, docs in parts.items():
        steps, total = [], Counter()
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[0]], [d for d in left if f not in d[0]]
                total[f] += len(gone)
                steps.append((f, (part, order, step, len(left), len(gone), sum(f in d[0] for d in docs) - len(gone),
                                  sum(d[0] == f for d in docs), sum(d[1] for d in gone), sum(d[2] for d in gone))))
        expected |= {(*row, total[f]) for f, row in steps}
    return expected


def test_audit_equals_running_all_orders(spark):
    rng = random.Random(23)
    texts = [None, "", "A | B", *(sentence(rng, rng.randrange(20, 90)) for _ in range(60)), *(f"{sentence(rng, 3)} " * 30 for _ in range(10))]
    texts += [t.upper() if rng.random() < 0.5 else t + "#" for t in texts[20:40]] + rng.choices(texts, k=30)
    rows = [(i, t, rng.choice(["a", "b", None])) for i, t in enumerate(texts)]
    labels = {i: (rng.randrange(2), rng.randrange(2)) for i in range(0, len(rows), 2)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    marked = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(docs, marked).collect()
    assert len(found) == 3 * 600 and {tuple(r) for r in found} == brute_audit(rows, labels)


def test_lists_merge_like_sets():
    rng = np.random.default_rng(24)
    for _ in range(50):
        lists = [np.flatnonzero(rng.random(40) < rng.random()) for _ in range(rng.integers(5))]
        merged = filter_audit.union(lists)
        assert merged.tolist() == sorted(set().union(*(x.tolist() for x in lists)))
        assert filter_audit.minus(np.arange(40), merged).tolist() == sorted(set(range(40)) - set(merged.tolist()))


# Spelling


def brute_spellings(texts):
    lower = str.maketrans(spelling.UPPER, spelling.LOWER)
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n > 1}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    around = {w: [v for v in words if near(w, v)] for w in words}
    form = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in around.items() if vs}
    form = {w: v for w, v in form.items() if words[v] >= 10 * words[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(around[w]), words.get(form.get(w))) for w, n in words.items()}


def texts_with_variants(rng):
    bases = ["".join(rng.choices("abcéß", k=rng.randrange(6, 12))) for _ in range(25)] + ["aaaaaaaa", "b" * 90, "c" * 64]
    words = []
    for base in bases:
        words += [base] * rng.choice([2, 30, 400])
        for _ in range(6):
            at, letter = rng.randrange(len(base)), rng.choice("abcÉÿz")
            variant = rng.choice([base[:at] + base[at + 1:], base[:at] + letter + base[at + 1:], base[:at] + letter + base[at:]])
            words += [rng.choice([variant, variant.upper()])] * rng.choice([1, 2, 3, 35])
    # A chain: each is a variant of the one before.
    words += ["lmnopqrs"] * 400 + ["lmnopqrt"] * 35 + ["lmnopqxt"] * 3
    rng.shuffle(words)
    return [None, "", "Straße 12", *(rng.choice([" ", "-", "1"]).join(words[i:i + 50]) for i in range(0, len(words), 50))]


def test_groups_equal_comparing_all_words(spark, monkeypatch):
    texts = texts_with_variants(random.Random(25))
    for blocks in (spelling.FILTER_BLOCKS, 64):
        monkeypatch.setattr(spelling, "FILTER_BLOCKS", blocks)
        rows = spelling.group_spellings(documents(spark, texts)).collect()
        assert Counter(map(tuple, rows)) == Counter(brute_spellings(texts))
    assert any(r["root"] not in (r["word"], r["form"]) for r in rows)


# Odd rows and empty tables


def test_odd_and_empty_tables(spark, odd):
    labels = spark.createDataFrame([(1, 1, None), (1, 0, 1)], "doc_id long, quality int, toxic int")
    found = repeated_strings.find_repeated_strings(odd)
    assert found.count() == odd.count()
    # A long text that repeats itself is left with nothing.
    assert found.where("n_removed > 0").agg(F.max("n_bytes"), F.min(F.col("n_removed") - F.col("n_bytes"))).first() == (150_000, 0)
    audit = filter_audit.audit_filters(odd, labels)
    assert audit.count() == 600 * odd.select(F.coalesce("source", F.lit(""))).distinct().count()
    assert spelling.group_spellings(odd).count() == 0
    none = spark.createDataFrame([], DOCS)
    assert (repeated_strings.find_repeated_strings(none).count(), filter_audit.audit_filters(none, labels).count(),
            spelling.group_spellings(none).count()) == (0, 0, 0)
