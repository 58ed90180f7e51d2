"""Run one job from the command line.

    python -m clinistar JOB TABLES_DIR [--master URL] [--out PATH] [--show N]

JOB is a function name from ``clinistar.jobs`` (``python -m clinistar --list``
lists them). The result is written as Parquet to ``--out`` when given, else
the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from clinistar.jobs import care, governance, landing, quality, raw, reports, star, streaming
from clinistar.session import build_session

MODULES = (raw, landing, star, reports, care, quality, governance, streaming)


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def main(argv=None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m clinistar", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(jobs))
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--out", default=None, help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(jobs):
            print(f"{name:32s} {(jobs[name].__doc__ or '').strip().splitlines()[0]}")
        return
    if not args.tables_dir:
        parser.error("TABLES_DIR is required")
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
