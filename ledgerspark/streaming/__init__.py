"""Structured Streaming jobs: ledger totals, request logs, imports, signups and answers.

Every sink is idempotent per micro-batch: outputs go to folders named by the batch id and are
overwritten if Spark retries the batch, and progress lives in the query's checkpoint, so a
restart neither loses nor repeats input.
"""
