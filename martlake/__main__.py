"""Run one job from the command line.

    python -m martlake <job> <data-folder> [--show N] [--out PATH] [--master local[8]]

``<job>`` is any function of ``martlake.plans.jobs`` (for example
``gold_refresh`` or ``flag_return_customers``); ``--list`` prints them. The
result is shown, or written as Parquet to ``--out``. Under ``spark-submit``
the active session is used; otherwise a local one is built.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from martlake.plans import jobs
from martlake.session import build_session


def available_jobs() -> dict[str, object]:
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or name in ("model_of", "user_questions"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"] and len(params) == 2:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m martlake", description="Run a martlake job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="write the result as Parquet to this folder instead of printing it")
    parser.add_argument("--master", default="local[*]", help="master for a local session (default local[*])")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder; use --list")
    spark = SparkSession.getActiveSession() or build_session(args.master)
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
        print(f"wrote {args.out}")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
