"""Run one job from the command line.

    python -m servstar list
    python -m servstar kpi_summary /data/tables --show 20
    python -m servstar kpi_by_customer_zone /data/tables --output /data/out/kpi_zone

With ``--output`` the result is written as Parquet by the executors;
otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from servstar import jobs
from servstar.session import build_session


def available_jobs() -> dict:
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and params[:2] == [
                "spark", "tables_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="servstar", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder with one <table>.parquet per input")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.job == "list":
        for name in sorted(found):
            print(name)
        return 0
    if args.job not in found or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; try 'list'")
    spark = build_session(args.master, f"servstar-{args.job}")
    result = found[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
