"""Ledger, request-log, registration, import and intent operators over DataFrames."""
