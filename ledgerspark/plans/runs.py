"""Runnable jobs over a folder of stored tables: one function per published query.

Each function takes a session and the folder holding the tables (one Parquet dataset per table)
plus the query's parameters, reads what it needs with the declared schemas and returns the
result DataFrame. Defaults need no knowledge of the data: reports cover the whole ledger
(``period="all"``), searches keep every row, and lookups take their ids from the request log.
Jobs that write take an ``out`` folder, by default a fresh folder under the session's shared
checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.config import cut_lineage, scratch_folder
from ledgerspark.operators import aggregates as agg
from ledgerspark.operators import balances as bal
from ledgerspark.operators import commands as cmd
from ledgerspark.operators import corpus_cleaning, filing, history, responses
from ledgerspark.operators import filters as flt
from ledgerspark.operators import forecast as fore
from ledgerspark.operators import imports as imp
from ledgerspark.operators import intents as nlp
from ledgerspark.operators import quality as qual
from ledgerspark.operators import signups as reg
from ledgerspark.operators import spending as spend
from ledgerspark.operators import suggestions
from ledgerspark.operators.training import cross_validate_intents as validate_folds
from ledgerspark.operators.training import loss_history as _loss_history
from ledgerspark.plans import jobs, nightly, reconciliation, upkeep
from ledgerspark.plans import reports as rep
from ledgerspark.sources import tables as src
from ledgerspark.sources.snapshots import EntryFolder, read_ledger_snapshot

ALL = "all"


def _as_of(as_of):
    return as_of if as_of is not None else dt.datetime.now().replace(microsecond=0)


def _ledger(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return src.read_accounts(spark, folder), src.read_entries(spark, folder)


def _model(spark: SparkSession, folder: str):
    layers = src.read_table(spark, folder, "net_layers")
    terms = src.read_table(spark, folder, "net_terms")
    tags = src.read_table(spark, folder, "net_tags")
    return layers, terms, tags


# --- filters and lookups -----------------------------------------------------------------------


def period_entries(spark, folder, period=ALL, as_of=None):
    return flt.period_entries(src.read_entries(spark, folder), period, _as_of(as_of))


def typed_entries(spark, folder, kind="expense", period=ALL, as_of=None):
    return flt.typed_entries(src.read_entries(spark, folder), kind, period, _as_of(as_of))


def busiest_owner(entries: DataFrame) -> str | None:
    """The owner with the most entries (ties to the first name in code-point order)."""
    row = (
        entries.groupBy("username").count()
        .orderBy(F.col("count").desc(), F.col("username").asc()).select("username").first()
    )
    return None if row is None else row[0]


def entries_for_user(spark, folder, user=None):
    entries = src.read_entries(spark, folder)
    return flt.entries_for_user(entries, user if user is not None else busiest_owner(entries))


def requested_entry_ids(commands: DataFrame) -> DataFrame:
    """Ids named by edit and delete requests, as those requests look them up."""
    return commands.filter(F.col("op").isin("edit", "delete") & F.col("tx_id").isNotNull()).select(
        F.col("tx_id").alias("id")
    )


def entries_by_id(spark, folder, ids=None):
    entries = src.read_entries(spark, folder)
    if ids is None:
        ids = requested_entry_ids(src.read_commands(spark, folder))
    return flt.entries_by_id(entries, ids)


def requesting_account_ids(accounts: DataFrame, commands: DataFrame) -> DataFrame:
    """Ids of the accounts that issued requests, as each request resolves its account."""
    return commands.select("username").join(accounts.select("username", "id"), on="username").select("id")


def accounts_by_id(spark, folder, ids=None):
    accounts = src.read_accounts(spark, folder)
    if ids is None:
        ids = requesting_account_ids(accounts, src.read_commands(spark, folder))
    return flt.accounts_by_id(accounts, ids)


def search_entries(spark, folder, q=""):
    return flt.search_entries(src.read_entries(spark, folder), q)


def statement_export(spark, folder, q=""):
    return flt.statement_export(src.read_entries(spark, folder), q)


def nonblank_questions(spark, folder):
    return flt.nonblank_questions(src.read_questions(spark, folder))


# --- balances and reports ----------------------------------------------------------------------


def running_total(spark, folder, period=ALL, as_of=None):
    return bal.running_total(src.read_entries(spark, folder), period, _as_of(as_of))


def balance_series(spark, folder, period=ALL, as_of=None):
    return bal.balance_series(*_ledger(spark, folder), period, _as_of(as_of))


def balance_change(spark, folder, period=ALL, as_of=None):
    return bal.balance_change(*_ledger(spark, folder), period, _as_of(as_of))


def balance_stats(spark, folder, period=ALL, as_of=None):
    return bal.balance_stats(*_ledger(spark, folder), period, _as_of(as_of))


def month_end_balances(spark, folder, period=ALL, as_of=None):
    return bal.month_end_balances(*_ledger(spark, folder), period, _as_of(as_of))


def income_expense_stats(spark, folder, period=ALL, as_of=None):
    return agg.income_expense_stats(*_ledger(spark, folder), period, _as_of(as_of))


def income_expense_series(spark, folder, period=ALL, as_of=None):
    return agg.income_expense_series(src.read_entries(spark, folder), period, _as_of(as_of))


def income_by_category(spark, folder, period=ALL, as_of=None):
    return agg.income_by_category(src.read_entries(spark, folder), period, _as_of(as_of))


def expense_by_category(spark, folder, period=ALL, as_of=None):
    return agg.expense_by_category(src.read_entries(spark, folder), period, _as_of(as_of))


def income_shares(spark, folder, period=ALL, as_of=None):
    return agg.income_shares(src.read_entries(spark, folder), period, _as_of(as_of))


def expense_shares(spark, folder, period=ALL, as_of=None):
    return agg.expense_shares(src.read_entries(spark, folder), period, _as_of(as_of))


def top_income_category(spark, folder, period=ALL, as_of=None):
    return agg.top_income_category(src.read_entries(spark, folder), period, _as_of(as_of))


def top_expense_category(spark, folder, period=ALL, as_of=None):
    return agg.top_expense_category(src.read_entries(spark, folder), period, _as_of(as_of))


def income_vs_expense(spark, folder, period=ALL, as_of=None):
    return agg.income_vs_expense(*_ledger(spark, folder), period, _as_of(as_of))


def account_summary(spark, folder, q=""):
    return agg.account_summary(*_ledger(spark, folder), q)


def report_narratives(spark, folder, period=ALL, as_of=None):
    return rep.report_narratives(*_ledger(spark, folder), period, _as_of(as_of))


def report_all_kinds(spark, folder, period=ALL, as_of=None):
    return rep.report_all_kinds(*_ledger(spark, folder), period, _as_of(as_of))


def balance_forecast(spark, folder, as_of=None, days=90):
    return fore.balance_forecast(*_ledger(spark, folder), _as_of(as_of), days)


def unusual_expenses(spark, folder, factor=10):
    return spend.unusual_expenses(src.read_entries(spark, folder), factor)


def spending_change_by_category(spark, folder, period="month", as_of=None):
    return spend.spending_change_by_category(*_ledger(spark, folder), period, _as_of(as_of))


def monthly_cashflow(spark, folder):
    return agg.monthly_cashflow(src.read_entries(spark, folder))


def category_month_totals(spark, folder):
    return agg.category_month_totals(src.read_entries(spark, folder))


def balance_drift(spark, folder):
    return agg.balance_drift(*_ledger(spark, folder))


def account_activity(spark, folder):
    return agg.account_activity(*_ledger(spark, folder))


def category_amount_quantiles(spark, folder):
    return agg.category_amount_quantiles(src.read_entries(spark, folder))


def distinct_spenders_by_category(spark, folder):
    return agg.distinct_spenders_by_category(src.read_entries(spark, folder))


def orphan_entries(spark, folder):
    return qual.orphan_entries(*_ledger(spark, folder))


def repeated_submissions(spark, folder):
    return qual.repeated_submissions(src.read_entries(spark, folder))


# --- request log -------------------------------------------------------------------------------


def parse_command_values(spark, folder):
    return cmd.parse_command_values(src.read_commands(spark, folder))


def signed_amounts(spark, folder):
    return cmd.signed_amounts(src.read_commands(spark, folder))


def command_ownership(spark, folder):
    return cmd.command_ownership(src.read_commands(spark, folder), src.read_entries(spark, folder))


def late_commands(spark, folder, limit_seconds=3600):
    return cmd.late_commands(src.read_commands(spark, folder), limit_seconds)


def _stored(folder):
    """Where the entries of ``folder`` are stored, for jobs that add to them."""
    return [EntryFolder(src.table_path(folder, "ledger_entries"))]


def set_balances(spark, folder, out=None):
    accounts, entries = _ledger(spark, folder)
    out = out or scratch_folder(spark, "set-balances")
    return jobs.set_balances_job(src.read_commands(spark, folder), accounts, entries, out, stored=_stored(folder))


def add_entries(spark, folder, out=None):
    accounts, entries = _ledger(spark, folder)
    out = out or scratch_folder(spark, "add-entries")
    return jobs.add_entries_job(src.read_commands(spark, folder), accounts, entries, out, stored=_stored(folder))


def edit_entries(spark, folder, out=None):
    accounts, entries = _ledger(spark, folder)
    out = out or scratch_folder(spark, "edit-entries")
    return jobs.edit_entries_job(src.read_commands(spark, folder), accounts, entries, out, stored=_stored(folder))


def delete_entries(spark, folder, out=None):
    accounts, entries = _ledger(spark, folder)
    out = out or scratch_folder(spark, "delete-entries")
    return jobs.delete_entries_job(src.read_commands(spark, folder), accounts, entries, out, stored=_stored(folder))


def apply_command_log(spark, folder, out=None):
    accounts, entries = _ledger(spark, folder)
    out = out or scratch_folder(spark, "command-log")
    return jobs.command_log_job(src.read_commands(spark, folder), accounts, entries, out, stored=_stored(folder))


def command_outcome_counts(spark, folder):
    accounts, entries = _ledger(spark, folder)
    changes = cmd.apply_command_log(src.read_commands(spark, folder), accounts, entries)
    return cmd.command_outcome_counts(changes.outcomes)


# --- imports and registrations -----------------------------------------------------------------


def validate_entry_rows(spark, folder, strict=False):
    return imp.validate_entry_rows(src.read_import_rows(spark, folder), strict)


def bulk_import_entries(spark, folder, out=None, previous=None):
    """Import into the stored ledger, or into the one that the import in folder ``previous`` wrote."""
    rows, out = src.read_import_rows(spark, folder), out or scratch_folder(spark, "bulk-import")
    if previous:
        return jobs.continue_import(rows, previous, out)
    accounts, entries = _ledger(spark, folder)
    return jobs.bulk_import_job(rows, accounts, entries, out, stored=_stored(folder))


def import_quality_by_file(spark, folder):
    return imp.import_quality_by_file(src.read_import_rows(spark, folder), src.read_accounts(spark, folder))


def ledger_snapshot_load(spark, folder, out=None):
    accounts, entries = _ledger(spark, folder)
    return jobs.ledger_snapshot_load(accounts, entries, out or scratch_folder(spark, "snapshot"))


def validate_signups(spark, folder):
    return reg.validate_signups(src.read_signups(spark, folder))


def flag_taken_keys(spark, folder):
    return reg.flag_taken_keys(src.read_signups(spark, folder), src.read_accounts(spark, folder))


def signup_error_maps(spark, folder):
    return reg.signup_error_maps(src.read_signups(spark, folder), src.read_accounts(spark, folder))


def register_signups(spark, folder, out=None):
    out = out or scratch_folder(spark, "register")
    return jobs.register_job(src.read_signups(spark, folder), src.read_accounts(spark, folder), out)


def nightly_ledger_update(spark, folder, out=None, previous=None):
    """Apply the signups, requests and statement lines to the stored ledger, or to what the update ``previous`` left."""
    out = out or scratch_folder(spark, "update")
    inputs = src.read_signups(spark, folder), src.read_commands(spark, folder), src.read_import_rows(spark, folder)
    if previous:
        nightly.continue_updates(*inputs, previous, out)
    else:
        nightly.update_ledger(*inputs, *_ledger(spark, folder), out, stored=_stored(folder))
    return nightly.account_overview(*read_ledger_snapshot(spark, f"{out}/ledger"))


def repair_ledger(spark, folder, out=None):
    return upkeep.repair_ledger(*_ledger(spark, folder), out or scratch_folder(spark, "repair"), stored=_stored(folder))


def reconcile_statements(spark, folder, out=None, previous=None, days=5):
    """Reconcile the statement lines with the stored ledger, or with the one that the run in folder ``previous`` left."""
    out, rows = out or scratch_folder(spark, "reconcile"), src.read_import_rows(spark, folder)
    if previous:
        return reconciliation.continue_reconciliation(rows, previous, out, days)
    return reconciliation.reconcile_statements(rows, *_ledger(spark, folder), out, days, stored=_stored(folder))


def post_recurring_entries(spark, folder, out=None, previous=None, as_of=None):
    """Post into the stored ledger, or into the one that the run in folder ``previous`` left."""
    out = out or scratch_folder(spark, "recurring")
    if previous:
        return upkeep.continue_recurring(spark, previous, _as_of(as_of), out)
    return upkeep.post_recurring(*_ledger(spark, folder), _as_of(as_of), out, stored=_stored(folder))


def entry_history(spark, folder, out=None):
    """Apply the request log and write the versions of every entry as a table."""
    (accounts, entries), commands = _ledger(spark, folder), src.read_commands(spark, folder)
    changes = cmd.apply_command_log(commands, accounts, entries)
    out = out or scratch_folder(spark, "history")
    history.entry_history(entries, changes.accepted).write.parquet(f"{out}/history")
    return spark.read.parquet(f"{out}/history")


def suggest_categories(spark, folder):
    return filing.suggest_categories(src.read_entries(spark, folder))


# --- corpus, text and the classifier -----------------------------------------------------------


def read_intent_corpus(spark, folder):
    return nlp.read_intent_corpus(spark, src.read_intents(spark, folder))


def training_examples(spark, folder):
    return nlp.training_examples(src.read_intents(spark, folder))


def tokenize_texts(spark, folder):
    return nlp.tokenize_texts(src.read_questions(spark, folder))


def stem_tokens(spark, folder):
    return nlp.stem_tokens(src.read_questions(spark, folder))


def intent_vocabulary(spark, folder):
    return nlp.intent_vocabulary(spark, src.read_intents(spark, folder))


def label_index(spark, folder):
    return nlp.label_index(spark, src.read_intents(spark, folder))


def corpus_stats(spark, folder):
    return nlp.corpus_stats(src.read_intents(spark, folder))


def conflicting_patterns(spark, folder):
    return nlp.conflicting_patterns(src.read_intents(spark, folder))


def clean_intent_corpus(spark, folder, out=None):
    """Write the cleaned corpus and return its pattern texts."""
    intents = src.read_intents(spark, folder)
    patterns = cut_lineage(corpus_cleaning.settled_patterns(intents))
    corpus_cleaning.cleaned_intents(intents, patterns).write.parquet(
        src.table_path(out or scratch_folder(spark, "corpus"), "intent_sets"))
    return patterns


def bag_of_words(spark, folder):
    model = nlp.load_model(*_model(spark, folder))
    return nlp.bag_of_words(spark, src.read_questions(spark, folder), model)


def score_logits(spark, folder):
    model = nlp.load_model(*_model(spark, folder))
    return nlp.score_logits(spark, src.read_questions(spark, folder), model)


def predict_tags(spark, folder):
    layers, terms, tags = _model(spark, folder)
    return nlp.predict_tags(spark, src.read_questions(spark, folder), nlp.load_model(layers, terms, tags), tags)


def tag_responses(spark, folder):
    return nlp.tag_responses(src.read_table(spark, folder, "net_tags"), src.read_intents(spark, folder))


def answer_questions(spark, folder, threshold=0.75):
    layers, terms, tags = _model(spark, folder)
    model = nlp.load_model(layers, terms, tags)
    return nlp.answer_questions(
        spark, src.read_questions(spark, folder), model, tags, src.read_intents(spark, folder), threshold
    )


def respond_to_requests(spark, folder, threshold=0.75):
    layers, terms, tags = _model(spark, folder)
    model = nlp.load_model(layers, terms, tags)
    requests = src.read_table(spark, folder, "request_bodies")
    return responses.respond_to_requests(
        spark, requests, src.read_accounts(spark, folder), model, tags, src.read_intents(spark, folder), threshold)


def fallback_questions(spark, folder, k=20):
    layers, terms, tags = _model(spark, folder)
    model = nlp.load_model(layers, terms, tags)
    return nlp.fallback_questions(
        spark, src.read_questions(spark, folder), model, tags, src.read_intents(spark, folder), k
    )


def vocabulary_coverage(spark, folder):
    model = nlp.load_model(*_model(spark, folder))
    return nlp.vocabulary_coverage(spark, src.read_questions(spark, folder), model)


def tag_demand_by_month(spark, folder):
    layers, terms, tags = _model(spark, folder)
    model = nlp.load_model(layers, terms, tags)
    return nlp.tag_demand_by_month(spark, src.read_questions(spark, folder), model, tags, src.read_intents(spark, folder))


def answer_rate_by_tag(spark, folder, threshold=0.75):
    layers, terms, tags = _model(spark, folder)
    model = nlp.load_model(layers, terms, tags)
    return nlp.answer_rate_by_tag(
        spark, src.read_questions(spark, folder), model, tags, src.read_intents(spark, folder), threshold)


def suggest_patterns(spark, folder, threshold=0.75):
    layers, terms, tags = _model(spark, folder)
    model = nlp.load_model(layers, terms, tags)
    return suggestions.suggest_patterns(
        spark, src.read_questions(spark, folder), model, tags, src.read_intents(spark, folder), threshold)


def cross_validate_intents(spark, folder, folds=5):
    return validate_folds(spark, src.read_intents(spark, folder), folds)


def train_intent_model(spark, folder, out=None):
    out = out or scratch_folder(spark, "train")
    trained = jobs.train_job(spark, src.read_intents(spark, folder), out)
    return trained.predictions


def loss_history(spark, folder, out=None):
    out = out or scratch_folder(spark, "train")
    trained = jobs.train_job(spark, src.read_intents(spark, folder), out)
    return _loss_history(spark, trained)


def retrain_and_answer(spark, folder, out=None):
    out = out or scratch_folder(spark, "retrain")
    return jobs.retrain_and_answer(spark, src.read_intents(spark, folder), src.read_questions(spark, folder), out)


def model_roundtrip(spark, folder, out=None):
    layers, terms, tags = _model(spark, folder)
    return jobs.model_roundtrip(layers, terms, tags, out or scratch_folder(spark, "model"))
