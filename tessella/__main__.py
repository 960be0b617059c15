"""Command line: list the jobs, or run one over a folder of tables.

    python -m tessella list
    python -m tessella run review_drilldown_high /data/tables /data/out/drilldown [--master local[8]]
    python -m tessella run paper_count_updated_in_year /data/tables /data/out/y2015 --arg year=2015

A run writes the job's result as Parquet to the output path, which must not
exist yet; jobs that keep their own outputs (tables, models, stream sinks) put
them in a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from tessella.jobs import catalogue
from tessella.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tessella")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    run.add_argument("output", help="where to write the result (must not exist)")
    run.add_argument("--master", default=None)
    run.add_argument("--conf", action="append", default=[], help="key=value Spark setting")
    run.add_argument("--arg", action="append", default=[], help="name=value job parameter")
    args = parser.parse_args(argv)

    jobs = catalogue()
    if args.command == "list":
        for name, fn in jobs.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}\t{doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see 'python -m tessella list'", file=sys.stderr)
        return 2
    extra = dict(kv.split("=", 1) for kv in args.conf)
    params = {k: _value(v) for k, v in (kv.split("=", 1) for kv in args.arg)}
    spark = build_session(args.master, app_name=f"tessella {args.job}", extra=extra)
    jobs[args.job](spark, args.data_dir, **params).write.mode("errorifexists").parquet(args.output)
    return 0


def _value(text: str):
    """A parameter value: an integer, a number, or the text itself."""
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


if __name__ == "__main__":
    sys.exit(main())
