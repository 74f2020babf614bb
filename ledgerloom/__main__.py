"""Run one job from the command line.

    python -m ledgerloom load_warehouse /data/sources --target hdfs:///warehouse
    python -m ledgerloom customers_per_country /data/sources --output /reports/customers
    python -m ledgerloom --list

The job's result is shown (first rows) or, with ``--output``, written as
Parquet.  Spark settings come from ``spark-submit`` / the environment; the
recommended ones from ``ledgerloom.session`` are applied on top.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgerloom import jobs


def available_jobs() -> dict[str, object]:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ledgerloom", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder with one Parquet table per raw table")
    parser.add_argument("--target", help="folder the job writes its tables to (writing jobs only)")
    parser.add_argument("--output", help="write the job's result here as Parquet instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    found = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(found.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:36s} {doc}")
        return 0
    if args.job not in found or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing source_dir; see --list")

    from ledgerloom.session import builder

    spark = builder().getOrCreate()
    fn = found[args.job]
    kwargs = {}
    if args.target:
        if "target" not in inspect.signature(fn).parameters:
            parser.error(f"{args.job} writes no tables; --target does not apply")
        kwargs["target"] = args.target
    result = fn(spark, args.source_dir, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
