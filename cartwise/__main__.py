"""Run one job from the command line and write its result as Parquet.

    python -m cartwise recommend_hybrid /data/shop /out/recommendations --master local[8]

The job reads the shop tables from the given folder; the output folder must
not exist yet.
"""

from __future__ import annotations

import argparse
import inspect

from cartwise.plans import jobs
from cartwise.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cartwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables", help="folder holding <table>.parquet for each shop table")
    parser.add_argument("output", help="folder to write the result to (must not exist)")
    parser.add_argument("--master", default=None, help="Spark master; omit to use the launcher's setting")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)
    spark = build_session(args.master, args.shuffle_partitions)
    getattr(jobs, args.job)(spark, args.tables).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
