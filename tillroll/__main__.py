"""Command line: run one job over a folder of tables.

    python -m tillroll list
    python -m tillroll run top_price_increases /data/grocery --show 10
    python -m tillroll run monthly_spend_per_user /data/grocery --out /data/reports/monthly

``run`` prints the first rows (``--show``) or writes the result as Parquet
(``--out``); ``--master`` and ``--partitions`` set up a session when none is
given by ``spark-submit``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tillroll.plans import erasure, insights, intake, layout, load, load_report, period_report, reports, store_load
from tillroll.streaming import monthly, stores
from tillroll.streaming import receipts as receipt_stream

MODULES = (reports, intake, load, load_report, store_load, layout, erasure, period_report, insights, monthly,
           receipt_stream, stores)


def jobs() -> dict[str, object]:
    """Every public function of the job modules that takes (spark, root) first."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__ or name in found:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("root", help="folder holding <table>.parquet files")
    run.add_argument("--out", help="write the result here as Parquet instead of printing it")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master", default="local[*]")
    run.add_argument("--partitions", type=int, default=200)
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see 'python -m tillroll list'", file=sys.stderr)
        return 2
    from tillroll.session import build_session

    spark = build_session(args.master, shuffle_partitions=args.partitions)
    result = registry[args.job](spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
