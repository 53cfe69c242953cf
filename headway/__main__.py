"""Run one job over a folder of tables and print its result.

    python -m headway JOB TABLES_DIR [--rows N] [--master local[8]]

JOB is the name of a function in ``headway.plans`` (for example
``shortest_waits``, ``curate_gold`` or ``land_bronze``).  Use
``python -m headway --list`` to see them all.
"""

from __future__ import annotations

import argparse
import inspect

from headway.plans import cycle, dashboard, history, raw, stages, streams
from headway.session import build_session

MODULES = (dashboard, raw, stages, streams, cycle, history)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="headway", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--master", default=None, help="Spark master, such as local[8]; unset on a cluster")
    args = parser.parse_args()
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:26s} {doc[0] if doc else ''}")
        return
    spark = build_session(master=args.master)
    available[args.job](spark, args.tables_dir).show(args.rows, truncate=80)


if __name__ == "__main__":
    main()
