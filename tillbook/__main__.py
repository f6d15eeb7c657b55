"""Command line: run one job over a data folder.

    python -m tillbook list
    python -m tillbook run daily_summary --data /path/to/exports [--out /path/result]
              [--master local[8]] [--show 20]

With ``--out`` the result is written as Parquet; otherwise the first rows are
printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tillbook.config import build_session
from tillbook.plans import jobs


def available() -> dict:
    """Jobs that need nothing beyond a session and a data folder."""
    found = {}
    for name in sorted(dir(jobs)):
        if not name.endswith("_job"):
            continue
        fn = getattr(jobs, name)
        extra = [p for p in list(inspect.signature(fn).parameters.values())[2:]
                 if p.default is inspect.Parameter.empty]
        if not extra:
            found[name[:-4]] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="tillbook")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder of <table>.parquet exports")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--master", default=None)
    run.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    names = available()
    if args.command == "list":
        print("\n".join(names))
        return 0
    if args.job not in names:
        parser.error(f"unknown job {args.job}; see 'list'")
    spark = build_session(args.master)
    result = names[args.job](spark, args.data)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
