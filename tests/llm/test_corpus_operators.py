"""Corpus operators against brute force, exact round trips and held-out rows.

All texts, addresses, card numbers and secrets here are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerspark.llm import (
    components,
    decontamination,
    languages,
    line_chunks,
    mixing,
    personal_data,
    quality_model,
    quality_rules,
    simhash,
    token_counts,
    web_archive,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [None, "", " \n\t ", "x", "one two", "Straße   \U0001f600 ٣", "a\n\n\na", "word " * 30_000]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 8))) for _ in range(words))


def documents(spark, texts, **columns):
    rows = [(i, t, columns.get("lang", "en"), columns.get("source", "s"), len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, repeated rows, and extra columns named like those the operators add."""
    texts = ODD_TEXTS
    rows = [(None if i == 4 else i, t, None if i % 3 else "en", None if i % 2 else "s", None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[2:5], DOCS)
    clashing = ("doc", "size", "copies", "chunk", "chunks", "gone", "row_key", "hashes", "junk", "kept_id", "leaked", "target")
    return docs.withColumns({name: F.lit(7) for name in clashing})


# Token counts

@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_token_counts_equal_the_library(spark, tokenizer_file):
    from tokenizers import Tokenizer

    rng = random.Random(1)
    alphabet = [" ", "\n", "'s", "e", "th", "é", "Ω", "漢", "\u0085", "\x1c", "9", "!", "<|endoftext|>", "\U0001f600", "࢏"]
    texts = [*ODD_TEXTS, "a" * 3001, " " * 500 + "b", *("".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(500))]
    rows = token_counts.count_tokens(documents(spark, texts), tokenizer_file).collect()
    library = Tokenizer.from_file(tokenizer_file)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["n_tokens"] == len(library.encode(text, add_special_tokens=False).ids), repr(text[:80])
        assert (row["n_bytes"], row["over_limit"]) == (len(text.encode()), row["n_tokens"] > 1024)


# Web archives

PAGES = "page_id long, url string, html string"


def test_archives_return_what_was_written_and_rerun_to_equal_bytes(spark, tmp_path):
    long, short = "<p>é</p>" * 40, "<p></p>"
    pages = [(5, "u", long), (3, "u\nv", long), (9, None, long), (1, "u", short), (2, "u", short), (4, "u", None),
             (3, "u\nv", long), (None, "u", long), (7, "u", "\r\n\r\nWARC/1.1" * 20), (2**62, "far", "z" * 3000)]
    df = spark.createDataFrame(pages, PAGES)
    runs = []
    for name, order in (("a", df), ("b", df.orderBy(F.desc("page_id")).repartition(5))):
        web_archive.write_archive(order, f"file://{tmp_path}/{name}", shard_bytes=500, roll_bytes=600)
        runs.append({p.name: p.read_bytes() for p in (tmp_path / name).glob("*.warc.gz")})
    assert runs[0] == runs[1] and runs[0]
    rows = web_archive.read_archive(spark, f"file://{tmp_path}/a").collect()
    assert Counter((r["page_id"], r["payload_bytes"], r["payload_digest"]) for r in rows) == Counter(
        (i, len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest()) for i, _, h in pages)
    digest = hashlib.sha256(long.encode()).hexdigest()
    shared = Counter((r["page_id"], r["record_type"], r["refers_to"]) for r in rows if r["payload_digest"] == digest)
    assert shared == Counter([(3, "response", None), (3, "revisit", 3), (5, "revisit", 3), (9, "revisit", 3), (None, "revisit", 3)])
    assert {r["record_type"] for r in rows if r["payload_bytes"] < 100} == {"response"}
    stored = {r["page_id"]: bytes(r["payload"]).decode() for r in rows if r["payload"] is not None}
    assert stored[3] == long and stored[7] == pages[8][2] and stored[4] == ""


def test_an_unfinished_archive_is_not_read(spark, tmp_path):
    folder = f"file://{tmp_path}/archive"
    web_archive.write_archive(spark.createDataFrame([(1, "u", "x" * 200)], PAGES), folder)
    (tmp_path / "archive" / "pages-00099-00000.warc.gz").write_bytes(b"left by a lost executor")
    assert web_archive.read_archive(spark, folder).count() == 1


def test_no_pages_give_an_empty_archive(spark, tmp_path):
    assert web_archive.write_archive(spark.createDataFrame([], PAGES), f"file://{tmp_path}/none").count() == 0
    assert web_archive.read_archive(spark, f"file://{tmp_path}/none").count() == 0


# Quality

def test_quality_features_equal_plain_counts():
    texts = ["Aaa bb, bb 123 x" * 3, "", "é ß Zz\n" * 9, " ", "one"]
    _, buckets, shares = quality_model.examples(texts)
    for text, found, values in zip(texts, buckets, shares, strict=True):
        words = text.encode().split()
        shapes = [re.sub(rb"(.)\1+", rb"\1", re.sub(rb"[0-9]", b"9", re.sub(rb"[A-Z]", b"A", re.sub(rb"[a-z\x80-\xff]", b"a", w))))
                  for w in words]
        shapes += [b"\0again"] * sum(a == b for a, b in zip(words, words[1:])) + [b"\0"] * len(words)
        expected = dict.fromkeys([zlib.crc32(b"\0again") % quality_model.BUCKETS, zlib.crc32(b"\0") % quality_model.BUCKETS], 0.0)
        for shape in set(shapes):
            bucket = zlib.crc32(shape) % quality_model.BUCKETS
            expected[bucket] = expected.get(bucket, 0.0) + (shapes.count(shape) / len(words)) ** 0.5
        assert dict(zip(found.tolist(), values.tolist(), strict=True)) == pytest.approx(expected)


def test_quality_model_judges_unseen_junk(spark):
    rng = random.Random(2)
    good = [sentence(rng, rng.randrange(30, 90)) for _ in range(300)]
    junk = [" ".join(w + "%%%" for w in sentence(rng, 50).split()) if i % 2 else f"{sentence(rng, 1)} " * 60 for i in range(80)]
    rows = {r["doc_id"]: r for r in quality_model.judge_quality(documents(spark, good + junk)).collect()}
    right = [rows[i]["kept"] == (i < len(good)) for i in range(len(good + junk))]
    assert np.mean(right) > 0.97


def test_junk_probabilities_follow_agreeing_labellers():
    # Base-3 digits, first labeller last: all good; two call junk; all abstain.
    two_of_six, abstain = 1 * 3**5 + 1, 3**6 - 1
    junk = quality_model.junk_probabilities({0: 900, two_of_six: 100, abstain: 10})
    assert junk[0] < 0.1 and junk[two_of_six] > 0.9 and junk[0] < junk[abstain] < junk[two_of_six]


def brute_statistics(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_rule_statistics_equal_brute_force_and_thresholds_come_from_labels(spark):
    rng = random.Random(3)
    phrase = "one two three four five six seven eight nine"
    texts = [*ODD_TEXTS[:-1], f"{phrase} x {phrase}", "a b\na b\n \n \na b", "é " * 20,
             *(" ".join(rng.choices(["a", "b", "c#", "|", "\n"], k=rng.randrange(60))) for _ in range(50)),
             *(sentence(rng, 60) for _ in range(200)), *(" | ".join(sentence(rng, 40).split()) for _ in range(20))]
    labels = spark.createDataFrame([(i, int(i < len(texts) - 20)) for i in range(60, len(texts))], "doc_id long, quality int")
    rows = quality_rules.judge_statistics(documents(spark, texts), labels).collect()
    for r in rows:
        found = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
        assert found == brute_statistics(texts[r["doc_id"]] or "")
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])
    kept = {r["doc_id"]: r["kept"] for r in rows}
    assert np.mean([kept[i] for i in range(len(texts) - 220, len(texts) - 20)]) > 0.95
    assert np.mean([kept[i] for i in range(len(texts) - 20, len(texts))]) < 0.2


# Mixing

def brute_targets(sizes: dict, weights=(1, 2, 3)) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, free, target = float(sum(sizes.values())), set(order), {}
    while True:
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s for s in free if share[s] >= 3 * sizes[s]}
        if not over:
            return target | share
        target |= {s: 3.0 * sizes[s] for s in over}
        left, free = left - sum(3 * sizes[s] for s in over), free - over
        if not free:
            return target


def test_mixture_meets_targets_and_reruns_agree(spark):
    rng = random.Random(4)
    sources = ["b", "a", "é", None, "Z", "tiny", "empty"]
    rows = [(i, sentence(rng, rng.randrange(1, 40)) if s != "empty" else None, "en", s, 0)
            for i, s in enumerate(rng.choices(sources, [50, 5, 20, 10, 3, 1, 2], k=3000))]
    docs = spark.createDataFrame(rows, DOCS)
    plan = [r.asDict(recursive=True) for r in mixing.plan_mixture(docs).collect()]
    sizes = Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len((text or "").split())
    expected, taken = brute_targets(sizes), Counter()
    for r in plan:
        source = r["doc"]["source"]
        assert r["source_size"] == sizes[source] and r["target"] == pytest.approx(expected[source])
        assert 0 <= r["copies"] <= 3
        taken[source] += r["size"] * r["copies"]
    for source, target in expected.items():
        assert taken[source] == pytest.approx(target, rel=0.03, abs=20)
    again = mixing.mix_sources(docs.repartition(7))
    assert again.columns == docs.columns
    assert Counter(r["doc_id"] for r in again.collect()) == Counter({r["doc"]["doc_id"]: r["copies"] for r in plan if r["copies"]})


# Near-copies

def brute_fingerprint(text: str | None) -> int:
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").encode().split() if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(values: list[int], distance: int) -> list[int]:
    root = list(range(len(values)))
    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= distance:
                a_root, b_root = sorted((find(i), find(j)))
                root[b_root] = a_root
    return [find(i) for i in range(len(values))]


def test_groups_equal_all_pairs_comparison(spark):
    rng = random.Random(5)
    texts = [*ODD_TEXTS, ""]
    for _ in range(60):
        words = sentence(rng, 150).split()
        texts.append(" ".join(words))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "new"
            texts.append(" ".join(words).upper() if rng.random() < 0.3 else "  ".join(words))
    rows = {r["doc_id"]: r for r in simhash.similar_groups(documents(spark, texts)).collect()}
    prints = [brute_fingerprint(t) for t in texts]
    assert [rows[i]["fingerprint"] for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [rows[i]["component_id"] for i in range(len(texts))] == brute_components(prints, 4)


def test_one_row_of_each_group_stays_also_without_ids_or_with_shared_ones(spark):
    rng = random.Random(17)
    texts = [sentence(rng, 200) for _ in range(5)]
    close = lambda i: texts[i].upper()
    rows = [(1, texts[0]), (None, close(0)), (None, texts[1]), (None, close(1)), (7, texts[2]), (7, close(2)),
            (8, texts[3]), (8, texts[4]), (9, close(4)), (9, close(4))]
    docs = spark.createDataFrame([(i, t, None, s, None) for i, t in rows for s in ("a", "b")], DOCS)
    kept = [(r["doc_id"], texts.index(r["text"].lower())) for r in simhash.keep_one_of_each_group(docs).collect()]
    assert sorted(kept, key=lambda r: r[1]) == [(1, 0), (None, 1), (7, 2), (8, 3), (8, 4)]


def test_links_join_all_close_fingerprints_also_at_crowded_anchors(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SIDE", 16)
    rng = random.Random(6)
    values = {rng.getrandbits(64) for _ in range(300)}
    for centre in list(values)[:5]:
        values |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 6))) for _ in range(80)}
    values = sorted(values, key=lambda v: v - 2**64 if v >> 63 else v)
    signed = [v - 2**64 if v >> 63 else v for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    roots = {r["node"]: r["root"] for r in components.connected_components(links).collect()}
    assert [roots.get(v, v) for v in signed] == [signed[i] for i in brute_components(values, 4)]


def test_anchors_of_close_words_include_the_home():
    def syndrome(bits):
        return np.bitwise_xor.reduce([i + 1 for i in range(simhash.CODE_BITS) if bits >> i & 1] or [0])
    rng = random.Random(7)
    for _ in range(200):
        word = rng.getrandbits(simhash.VIEW_BITS)
        anchors = {word ^ flip for flip in simhash.anchor_flips(int(syndrome(word)))}
        for i in range(simhash.VIEW_BITS):
            close = word ^ 1 << i
            assert close ^ simhash.home_flips(int(syndrome(close))) in anchors


def test_components_of_a_long_path(spark):
    order = list(range(200))
    random.Random(8).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:], strict=False)) + [(500, 501), (7, 7)], "a long, b long")
    roots = {r["node"]: r["root"] for r in components.connected_components(links).collect()}
    assert roots == {i: 0 for i in range(1, 200)} | {501: 500}


# Languages

def test_languages_of_held_out_texts(spark):
    rng = random.Random(9)
    syllables = {"en": ["th", "er", "ing", "ou"], "fr": ["é", "eau", "oi", "que"], "de": ["sch", "ü", "ein", "tz"]}
    rows = [(i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(15)), lang, "s", 0)
            for i, lang in enumerate(rng.choices(list(syllables), k=300))]
    docs = spark.createDataFrame(rows, DOCS)
    tree = languages.learn_languages(docs.where("doc_id < 200"))
    guesses = {r["doc_id"]: r for r in languages.predict_languages(docs.drop("lang"), tree).collect()}
    assert all(guesses[i]["lang_pred"] == rows[i][2] for i in range(200, 300))
    assert all(0 <= g["score"] <= 1 for g in guesses.values())


def test_a_language_of_few_texts_in_many_copies_is_learned(spark):
    rng = random.Random(18)
    texts = {f"l{i}": sentence(rng, 20) for i in range(12)}
    docs = spark.createDataFrame([*texts.items()], "lang string, text string")
    tree = languages.learn_languages(docs.crossJoin(spark.range(50)), fit_documents=5)
    once = languages.learn_languages(docs, fit_documents=5)
    assert tree.languages == once.languages == sorted(texts)
    assert np.array_equal(tree.text_bits([*texts.values()]), once.text_bits([*texts.values()]))


def test_code_lengths_are_those_of_the_context_tree():
    texts = {"x": ["abracadabra", "abc"], "y": ["bbb", "cab"]}
    counts = [tuple(np.unique(languages.contexts(t)[1], return_counts=True)) for t in texts.values()]
    tree = languages.ContextTree(list(texts), [(g, n.astype(float)) for g, n in counts])

    def chance(lang, before, byte):
        """Probability of a byte: from the longest context that has it, times the escapes on the way."""
        seen = Counter()
        for text in texts[lang]:
            raw = languages.START + text.encode()
            seen.update(raw[i] for i in range(3, len(raw)) if raw[i - len(before):i] == before)
        total = sum(seen.values()) + len(seen)
        if seen[byte]:
            return seen[byte] / total
        shorter = chance(lang, before[1:], byte) if before else 1 / 256
        return shorter * (len(seen) / total if seen else 1)

    for text in ("abracab", "zzb", "é"):
        raw = languages.START + text.encode()
        expected = [-sum(np.log2(chance(lang, raw[i - 3:i], raw[i])) for i in range(3, len(raw))) for lang in texts]
        assert tree.text_bits([text])[0] == pytest.approx(expected, rel=1e-4)


# Personal data

def test_patterns_equal_plain_regular_expressions():

    mail = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    parts = ["a", "@", ".", "-", "1", "29", "+", " ", "(", ")", "4111111111111111", "x.y", "b@c.d", "é", "255", "1.2.3.4", "+1 555 "]
    rng, n_cards = random.Random(10), 0
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randrange(30)))
        found = personal_data.certain_spans(text)
        assert [s[1:] for s in found if s[0] == 0] == [m.span() for m in mail.finditer(text)]
        assert [s[1:] for s in found if s[0] == 1] == [
            m.span() for m in ip.finditer(text) if all(int(p) < 256 for p in m[0].split("."))]
        cards = [m for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(re.sub("[^0-9]", "", m[0])) <= 19]
        assert [s[1:] for s in found if s[0] == 2] == [m.span() for m in cards if personal_data.passes_luhn(re.sub("[^0-9]", "", m[0]))]
        phones = re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
        assert [s[1:] for s in found if s[0] == 3] == [m.span() for m in phones if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        n_cards += sum(s[0] == 2 for s in found)
    assert n_cards
    assert personal_data.passes_luhn("4111111111111111") and not personal_data.passes_luhn("4111111111111112")


def test_mentions_equal_one_regular_expression():

    one = re.compile(r"[^\s@]*@[^\s@]+|[+(]?[0-9](?:[().\x20-]{0,2}[0-9])*+(?![A-Za-z])|[A-Za-z_+/-]*[0-9][A-Za-z0-9_+/-]*")
    rng = random.Random(26)
    for _ in range(20_000):
        text = "".join(rng.choices(["a", "Z", "1", "23", "@", " ", "  ", "+", "(", ")", "-", ".", "_", "é", "漢", "\n", "/"], k=rng.randrange(25)))
        start = rng.randrange(len(text) + 1)
        end = rng.randrange(start, len(text) + 1)
        assert list(personal_data.mentions(text, start, end)) == [m.span() for m in one.finditer(text, start, end)], (text, start, end)


@pytest.mark.parametrize("piece", ["漢", "a", "a1漢", "1 ", "@", "a@", "+1(", "1."])
def test_long_texts_without_spaces_take_seconds(piece):
    import time

    text, began = piece * (500_000 // len(piece)) + "x", time.process_time()
    personal_data.certain_spans(text)
    assert sum(1 for _ in personal_data.mentions(text, 0, len(text))) <= len(text)
    assert time.process_time() - began < 20


def test_distant_mentions_get_the_same_label(spark):
    rng = random.Random(11)
    key = lambda: "".join(rng.choices("ABCDEFGHJKMNPQ23456789", k=18))
    texts = [f"{sentence(rng, 5)} password={key()} {sentence(rng, 5)} +1 (202) 555-{rng.randrange(1000, 9999)}" for _ in range(300)]
    texts.append("Call +1 (988) 555-2485. " + sentence(rng, 300) + " Or 988-555-2485.")
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(
        documents(spark, texts), personal_data.fit_labels(documents(spark, texts))).collect()}
    start = texts[-1].index("988-555")
    assert found[300]["base_spans"] == "phone:5:22"
    assert f"phone:{start}:{start + 12}" in found[300]["spans"].split(",")
    assert np.mean(["secret:" in found[i]["spans"] for i in range(300)]) > 0.95


# Repeated lines

def test_repeated_passages_stay_once(spark):
    rng = random.Random(12)
    passage = [sentence(rng, n) for n in (12, 9, 60, 14, 11, 8)]
    texts = []
    for i in range(12):
        own = [sentence(rng, 10) for _ in range(6)]
        at = rng.randrange(7)
        texts.append("\n".join(own[:at] + (passage if i % 2 else []) + own[at:]))
    docs = documents(spark, texts)
    rows = {r["doc_id"]: r for r in line_chunks.drop_repeated_chunks(docs).collect()}
    assert line_chunks.drop_repeated_chunks(docs).schema == docs.schema
    for i, text in enumerate(texts):
        left = rows[i]["text"]
        assert rows[i]["n_chars"] == len(left)
        if i <= 1 or i % 2 == 0:
            assert left == text
        else:
            assert sum(line in left for line in passage) <= 2
            assert [line for line in text.split("\n") if line not in passage] == [
                line for line in left.split("\n") if line not in passage]


def test_passages_of_short_lines_go_whatever_stands_around_them(spark):
    rng = random.Random(14)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    line = lambda words: " ".join(word() for _ in range(words))
    texts, own = [], []
    for lines, words in ((6, 10), (5, 12), (3, 20), (2, 26)) * 6:
        passage = [line(words) for _ in range(lines)]
        for blank in ([], [""]):
            before, after = [line(10), line(9)], [line(8), line(7)]
            texts.append("\n".join(before + [x for row in passage for x in (row, *blank)] + after))
            own.append("\n".join(before + after))
    # Lines that all occur before, but never next to each other, are no passage.
    singles = [text.split("\n")[0] for text in texts[:8]]
    rows = {r["doc_id"]: r["text"] for r in line_chunks.drop_repeated_chunks(
        documents(spark, [*texts, "\n\n".join(singles)])).collect()}
    for i, text in enumerate(texts):
        assert rows[i] == (own[i] if i % 2 else text)
    assert rows[len(texts)] == "\n\n".join(singles)


def without_repeats(texts):
    """Texts without long lines and passages of neighbouring lines that an earlier place holds, found by comparing all pairs."""
    split = [re.split(r"\n(?=[^\S\n]*\S)", text) for text in texts]
    seen, left = set(), []
    for full in split:
        lines = [line.split("\n")[0] for line in full]
        gone, run = set(), set()
        for i, line in enumerate(lines):
            if len(line) >= line_chunks.PASSAGE:
                gone |= {i} if line in seen else set()
                seen.add(line)
            pair = tuple(lines[i:i + 2])
            if len(pair) == 2 and pair in seen:
                run |= {i, i + 1}
            else:
                if sum(len(lines[j]) + 1 for j in run) - 1 >= line_chunks.PASSAGE:
                    gone |= {j for j in run if len(lines[j]) < line_chunks.PASSAGE}
                run = set()
            seen.add(pair)
        left.append("\n".join(line for i, line in enumerate(full) if i not in gone))
    return left


def test_repeated_passages_equal_a_comparison_of_all_lines(spark):
    rng = random.Random(15)
    passages = [[sentence(rng, rng.choice((4, 9, 15, 45))) for _ in range(rng.randrange(1, 9))] for _ in range(40)]
    texts = []
    for _ in range(300):
        parts = []
        for _ in range(rng.randrange(4)):
            parts += [sentence(rng, 9) for _ in range(rng.randrange(1, 4))] + rng.choice(passages)
        texts.append(rng.choice(("\n", "\n\n")).join(parts))
    texts += texts[:5] + [""]
    rows = {r["doc_id"]: r["text"] for r in line_chunks.drop_repeated_chunks(documents(spark, texts)).collect()}
    expected = without_repeats(texts)
    assert sum(map(len, expected)) < 0.6 * sum(map(len, texts))
    assert [rows[i] for i in range(len(texts))] == expected


def test_chunks_join_to_the_text(spark):
    texts = [t for t in ODD_TEXTS if t is not None] + ["\n", "a\n", "\na\n\nb" * 50]
    df = documents(spark, texts).select("text", F.array_join(line_chunks.split_lines(F.col("text")), "\n").alias("again"))
    assert all(r["text"] == r["again"] for r in df.collect())


# Benchmark leaks

def test_leaks_equal_a_search_of_all_windows(spark):
    rng = random.Random(13)
    items = [sentence(rng, n) for n in (20, 35, 50, 35)]
    near = items[1].split()
    near[0] = near[-1] = "changed"
    texts = [sentence(rng, 80) for _ in range(30)]
    texts[3] += "\n" + items[0].upper() + " " + sentence(rng, 10)
    texts[4] = f"{sentence(rng, 7)} {' '.join(near)} {sentence(rng, 50)}"
    texts[5] = items[2] + " " + items[3]
    texts[6] = " ".join(items[1].split()[:17]) + sentence(rng, 30)

    def similarity(a, b):
        a, b = (Counter(tuple(x[i:i + 5]) for i in range(len(x) - 4)) for x in (a, b))
        return sum((a & b).values()) / max(1, sum((a | b).values()))

    expected = {(i, j) for i, t in enumerate(texts) for j, item in enumerate(items)
                if max(similarity(t.lower().split()[at:at + len(item.split())], item.split()) for at in range(len(t.split()))) >= 0.8}
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (None, "")], "item_id long, text string")
    docs = documents(spark, texts)
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected == {(3, 0), (4, 1), (5, 2), (5, 3)}
    assert all(r["similarity"] == 1.0 for r in found if r["doc_id"] != 4)
    assert {r["doc_id"] for r in decontamination.drop_leaked(docs, benchmark).collect()} == set(range(30)) - {3, 4, 5}


def test_items_that_share_an_id_or_have_none_are_all_found(spark):
    rng = random.Random(15)
    items = [sentence(rng, 20) for _ in range(4)]
    docs = documents(spark, [f"{sentence(rng, 9)} {item} {sentence(rng, 9)}" for item in items] + [sentence(rng, 40)])
    benchmark = spark.createDataFrame([*zip((0, 0, None, None), items, strict=True), (0, items[0].upper())], "item_id long, text string")
    found = [(r["doc_id"], r["item_id"], r["first_word"]) for r in decontamination.find_leaks(docs, benchmark).collect()]
    assert sorted(found, key=lambda r: r[0]) == [(0, 0, 9), (1, 0, 9), (2, None, 9), (3, None, 9)]
    assert [r["doc_id"] for r in decontamination.drop_leaked(docs, benchmark).collect()] == [4]


def test_items_shorter_than_a_shingle_are_found_anywhere(spark):
    rng = random.Random(16)
    items = ["Quixotic", "zeta yarn", "yo Zulu xylem", "vex waltz quip zebra", "vow quartz jinx zinc sphinx"]
    texts = [f"{sentence(rng, 8 * (at > 0))} {item} {sentence(rng, 8 * (at < 2))}" for item in items for at in range(3)]
    texts += [sentence(rng, 30), "zeta", "yarn zeta", "vex waltz quip " + sentence(rng, 9)]
    docs, benchmark = documents(spark, texts), spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["first_word"], r["similarity"]) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(3 * i + at, i, 8 * (at > 0), 1.0) for i in range(len(items)) for at in range(3)}


def test_fingerprints_count_any_number_of_shingles(spark):
    # Of equal shingles, every bit has all votes or none, so the fingerprint is their hash.
    votes = spark.range(1).select("id", F.array_repeat(F.lit(-6148914691236517206), 70_000).alias("shingles"))
    assert decontamination.with_fingerprint(votes, "id").first()["print"] == -6148914691236517206


# Odd rows and empty tables

WHOLE_ROWS = {
    "quality": quality_model.keep_good,
    "lines": line_chunks.drop_repeated_chunks,
    "copies": simhash.keep_one_of_each_group,
    "leaks": lambda docs: decontamination.drop_leaked(
        docs, docs.sparkSession.createDataFrame([(1, "some words that no document has here")], "item_id long, text string")),
    "mixing": mixing.mix_sources,
}


@pytest.mark.parametrize("name", WHOLE_ROWS)
def test_filters_keep_the_columns_of_odd_and_empty_tables(odd, name):
    result = WHOLE_ROWS[name](odd)
    assert result.columns == odd.columns
    rows = result.collect()
    if name in ("quality", "lines", "leaks"):
        ids = [r["doc_id"] for r in rows]
        assert set(range(len(ODD_TEXTS) - 1)) - {4} <= set(ids)
    assert WHOLE_ROWS[name](odd.limit(0)).count() == 0


def test_scorers_return_every_odd_row(spark, odd, tokenizer_file):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    scorers = [
        lambda docs: token_counts.count_tokens(docs, tokenizer_file),
        quality_model.judge_quality,
        lambda docs: quality_rules.judge_statistics(docs, labels),
        mixing.plan_mixture,
        simhash.similar_groups,
        lambda docs: languages.predict_languages(docs, languages.learn_languages(docs)),
        lambda docs: personal_data.find_personal_data(docs, personal_data.fit_labels(docs)),
    ]
    for scorer in scorers:
        assert len(scorer(odd).collect()) == odd.count()
        assert scorer(odd.limit(0)).count() == 0
