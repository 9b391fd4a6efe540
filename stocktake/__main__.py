"""Run one job over a folder of catalog tables and print or save its result.

    python -m stocktake route_counts /data/catalog
    python -m stocktake view_levels /data/catalog --output /data/reports/view_levels
"""

from __future__ import annotations

import argparse
import inspect

from stocktake import jobs
from stocktake.session import build_session


def available_jobs() -> list:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "base"])


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="stocktake", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("base", help="folder holding one Parquet table per name")
    parser.add_argument("--master", default=None, help="Spark master; default: the environment's")
    parser.add_argument("--output", default=None, help="write the result as Parquet here instead of printing")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.base)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
