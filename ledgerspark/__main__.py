"""Run one job over a folder of tables and write its result as Parquet.

    python -m ledgerspark balance_series --tables /data/ledger --out /data/reports/balances \\
        --period year --as-of "2025-01-01 00:00:00"

Any function of ``ledgerspark.plans.runs`` can be named; ``--period``, ``--as-of``, ``--q``,
``--user``, ``--k``, ``--limit-seconds`` and ``--strict`` are passed to jobs that take them.
Jobs that write tables of their own (snapshots, imports, the request log, training) write them
under ``<out>/tables`` and their published result under ``<out>/result``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgerspark.config import build_session
from ledgerspark.plans import runs


def jobs() -> dict:
    return {
        name: fn for name, fn in inspect.getmembers(runs, inspect.isfunction)
        if fn.__module__ == runs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
    }


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m ledgerspark", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("--tables", required=True, help="folder with one Parquet dataset per table")
    parser.add_argument("--out", required=True, help="folder to write the result to")
    parser.add_argument("--master", default=None)
    parser.add_argument("--previous", help="output tables of an earlier import, update or posting run to continue from")
    parser.add_argument("--period")
    parser.add_argument("--as-of", dest="as_of")
    parser.add_argument("--q")
    parser.add_argument("--user")
    parser.add_argument("--k", type=int)
    parser.add_argument("--limit-seconds", dest="limit_seconds", type=int)
    parser.add_argument("--strict", action="store_true", default=None)
    args = parser.parse_args(argv)
    fn = available[args.job]
    accepted = inspect.signature(fn).parameters
    params = {
        k: v for k, v in vars(args).items() if k in accepted and k not in ("spark", "folder", "out") and v is not None
    }
    result = args.out
    if "out" in accepted:
        # jobs that write tables of their own put them beside the published result
        params["out"] = f"{args.out}/tables"
        result = f"{args.out}/result"
    spark = build_session(args.master)
    fn(spark, args.tables, **params).write.mode("errorifexists").parquet(result)
    return 0


if __name__ == "__main__":
    sys.exit(main())
