"""Composed jobs: dashboard reports and jobs that write ledger snapshots or model bundles."""
