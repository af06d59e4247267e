"""Run a named job from the command line.

    python -m poolspeed.jobs <job> <tables folder> <output folder> [--list]

The job's result is written as Parquet to the output folder (replacing it).
Jobs that keep tables of their own (ingest, registry, stamped projections,
requests, streams) write those under the session's warehouse folder.
"""

from __future__ import annotations

import argparse
import sys

from poolspeed.plans import analytics, audit, behavior, cashflows, market, models, observed, projections
from poolspeed.plans import runs, scenarios, tapes
from poolspeed.streaming import tape_streams

_MODULES = [tapes, models, scenarios, projections, observed, market, cashflows, analytics, runs, audit,
            behavior, tape_streams]


def job_names() -> list[str]:
    """Names of the jobs taking (spark, folder)."""
    import inspect
    out = []
    for m in _MODULES:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if fn.__module__ != m.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                out.append(name)
    return sorted(set(out))


def find_job(name: str):
    for m in _MODULES:
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise KeyError(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="python -m poolspeed.jobs")
    ap.add_argument("job", nargs="?")
    ap.add_argument("tables", nargs="?")
    ap.add_argument("output", nargs="?")
    ap.add_argument("--list", action="store_true", help="list the job names")
    args = ap.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if not (args.tables and args.output):
        ap.error("job, tables and output are required")
    from poolspeed.session import builder
    spark = builder("poolspeed-" + args.job).getOrCreate()
    find_job(args.job)(spark, args.tables).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
