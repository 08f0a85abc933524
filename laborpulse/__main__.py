"""Run one analysis from the command line.

    python -m laborpulse <analysis> <data_dir> [--files FOLDER] [--out PATH | --show N] [--master URL]
    python -m laborpulse --list

With ``--out`` the result is written as Parquet to a path that must not
exist yet; otherwise the first ``--show`` rows are printed.  Under
``spark-submit`` the master comes from the submit command.  With ``--files``
the survey is first loaded from a folder of delivered tab-separated files, and
only the lookups come from ``data_dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from laborpulse import jobs
from laborpulse.session import build_session
from laborpulse.sources.files import data_folder_from_files


def analyses() -> dict:
    """Every job in ``laborpulse.jobs`` taking (spark, data_dir)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="laborpulse", description=__doc__.splitlines()[0])
    parser.add_argument("analysis", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--files", help="folder of delivered survey files to start from")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    parser.add_argument("--list", action="store_true", help="list the analyses and exit")
    args = parser.parse_args(argv)
    known = analyses()
    if args.list:
        for name in sorted(known):
            print(name)
        return 0
    if args.analysis not in known or not args.data_dir:
        parser.error("give an analysis (see --list) and a data folder")
    spark = build_session(args.master)
    data_dir = data_folder_from_files(spark, args.files, args.data_dir) if args.files else args.data_dir
    result = known[args.analysis](spark, data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
