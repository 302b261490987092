"""Run one job from the command line.

    python -m marquee top_movies /data/ratings-service
    python -m marquee full_refresh_quarantine /data/ratings-service --output /data/out/counts

Without ``--output`` the first rows are printed; with it the result is
written as Parquet to a folder that must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from marquee import jobs
from marquee.session import configure


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]
        and name not in ("lake", "warehouse")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m marquee", description="Run one job of the library.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder holding the lake and request tables")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--warehouse", nargs=2, metavar=("FOLDER", "DATABASE"), help="refresh this lasting warehouse")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output folder is given")
    args = parser.parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"marquee {args.job}").getOrCreate())
    for key, value in zip((jobs.WAREHOUSE_FOLDER, jobs.WAREHOUSE_DATABASE), args.warehouse or ()):
        spark.conf.set(key, value)
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
