"""Typed readers and writers for ledger, request-log, corpus and model tables."""

from ledgerspark.sources.schemas import SCHEMAS
from ledgerspark.sources.tables import (
    read_accounts,
    read_commands,
    read_entries,
    read_import_rows,
    read_intents,
    read_questions,
    read_signups,
    read_table,
)

__all__ = [
    "SCHEMAS",
    "read_accounts",
    "read_commands",
    "read_entries",
    "read_import_rows",
    "read_intents",
    "read_questions",
    "read_signups",
    "read_table",
]
