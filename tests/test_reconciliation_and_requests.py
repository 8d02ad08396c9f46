"""Statement lines against the ledger, raw requests, and the cleaned corpus."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from sqlcheck import assert_matches_sql

from ledgerspark.operators import corpus_cleaning, responses
from ledgerspark.operators.reconciliation import match_lines
from ledgerspark.plans import runs
from ledgerspark.sources import tables as src
from ledgerspark.sources.schemas import ENTRIES
from ledgerspark.sources.snapshots import read_ledger_snapshot

START = dt.datetime(2024, 3, 1)


def greedy(lines, entries, days):
    """All fitting pairs in order, each taken if both are still free."""
    pairs = sorted(
        (abs(when - e_when), entry, file, line) for file, line, owner, amount, when in lines
        for entry, e_owner, e_amount, e_when in entries
        if (owner, amount) == (e_owner, e_amount) and e_when is not None and abs(when - e_when) <= dt.timedelta(days=days))
    by_line, used = {}, set()
    for _, entry, file, line in pairs:
        if (file, line) not in by_line and entry not in used:
            by_line[file, line] = entry
            used.add(entry)
    return by_line


@pytest.mark.parametrize("days", [0, 5])
def test_closest_pairs_are_taken_first(spark, days):
    rng = random.Random(days)
    when = lambda: START + dt.timedelta(hours=12 * rng.randrange(80))
    lines = [(rng.choice(["a.csv", "B.csv", "é.csv"]) , i, rng.choice(["ann", "Ann"]), Decimal(rng.choice([5, -5])), when()) for i in range(60)]
    entries = [(i, rng.choice(["ann", "Ann", "bob"]), Decimal(rng.choice([5, -5])), rng.choice([when(), when(), when(), None])) for i in range(70)]
    lines_df = spark.createDataFrame(lines, "file string, line_no int, username string, amount decimal(18,2), transaction_date timestamp_ntz")
    entries_df = spark.createDataFrame([(i, o, w, a, None, "income", 0, None) for i, o, a, w in entries], ENTRIES)
    found = {(r.file, r.line_no): r.id for r in match_lines(lines_df, entries_df, days).collect()}
    assert found == greedy(lines, entries, days) and found
    assert match_lines(lines_df.limit(0), entries_df, days).isEmpty()


def test_reconciled_lines_settle_once(spark, small_dir, out_dir):
    first = runs.reconcile_statements(spark, small_dir, out=f"{out_dir}/1")
    rows = first.collect()
    entries = src.read_entries(spark, small_dir)
    stored = [(e.id, e.username, e.amount, e.transaction_date) for e in entries.collect()]
    owners = {r.username for r in rows}
    expected = greedy([(r.file, r.line_no, r.username, r.amount, r.transaction_date) for r in rows],
                      [e for e in stored if e[1] in owners and e[2] in {r.amount for r in rows}], 5)
    assert {(r.file, r.line_no): r.entry_id for r in rows if r.entry_id is not None} == expected
    accounts, ledger = read_ledger_snapshot(spark, f"{out_dir}/1/ledger")
    assert ledger.count() == entries.count() + len(rows) - len(expected) and ledger.select("id").distinct().count() == ledger.count()
    again = runs.reconcile_statements(spark, small_dir, out=f"{out_dir}/2", previous=f"{out_dir}/1")
    assert again.filter("entry_id is null").isEmpty() and again.count() == len(rows)
    later_accounts, later = read_ledger_snapshot(spark, f"{out_dir}/2/ledger")
    assert later.count() == ledger.count() and later_accounts.exceptAll(accounts).isEmpty()


# Bodies made up for the test, each with what it should give.
BODIES = [
    ('{"username": "ann", "email": null}', (True, "ann", None, None)),
    (' \r\n\t{"question":"a","question":"b"} ', (True, None, None, "b")),
    ('{"question":"a","question":7}', (True, None, None, None)),
    ('{"Username":"ann","x":{"email":"e"}}', (True, None, None, None)),
    ('{"question":"\\u00e9\\ud83d\\ude00 \\ud800"}', (True, None, None, "é😀 �")),
    ('{"n":' + "9" * 5000 + "}", (True, None, None, None)),
    *[(bad, (False, None, None, None)) for bad in (
        None, "", "null", "[]", '"x"', "{'a': 1}", '{"a":1', '{"a":1} x', '{"a":1}{}', '{"a":NaN}', '{"a":01}', '{"a":1,}',
        " {}", '{"a":"\n"}', "{a:1}", "[" * 200_000)],
]


def test_only_whole_json_objects_count():
    assert [responses.request_fields(body) for body, _ in BODIES] == [expected for _, expected in BODIES]


def test_requests_get_the_answers_of_their_route(spark, small_dir):
    rows = {r.request_id: r for r in runs.respond_to_requests(spark, small_dir).collect()}
    requests = src.read_table(spark, small_dir, "request_bodies").collect()
    accounts = src.read_accounts(spark, small_dir).collect()
    taken = {"username": {a.username for a in accounts}, "email": {a.email for a in accounts}}
    assert len(rows) == len(requests)
    for request in requests:
        row, (valid, username, email, _) = rows[request.request_id], responses.request_fields(request.body)
        assert row.route == request.route and row.status == ("ok" if valid else "bad_request")
        check = valid and request.route == "/check_user"
        sent = {"username": username, "email": email}
        assert row.errors == ({k: "taken" for k, v in sent.items() if v and v in taken[k]} if check else None)
        assert (row.tag is not None) == (row.probability is not None) == (valid and request.route == "/chat")
    assert any(r.errors for r in rows.values()) and any(r.answer for r in rows.values())


def test_cleaned_corpus(spark, small_dir, out_dir):
    found = runs.clean_intent_corpus(spark, small_dir, out=out_dir)
    assert assert_matches_sql(found, small_dir, corpus_cleaning.CLEAN_INTENT_CORPUS_SQL) > 0
    intents = src.read_intents(spark, small_dir).collect()
    kept = Counter(p.strip() != "" for i in intents for p in i.patterns if p is not None)[True]
    assert sum(r.occurrences + r.dropped for r in found.collect()) == kept
    again = corpus_cleaning.settled_patterns(src.read_intents(spark, out_dir))
    assert again.select("text", "tag").exceptAll(found.select("text", "tag")).isEmpty() and again.count() == found.count()
    assert src.read_intents(spark, out_dir).count() == len({i.tag.strip().lower().replace(" ", "_") for i in intents})
