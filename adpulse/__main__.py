"""Run one report job from the command line.

    python -m adpulse <job> <tables_dir> [name=value ...] [--out PATH] [--show N]

``job`` is a function of ``adpulse.jobs`` (for example ``network_overview``);
``name=value`` pairs override its keyword parameters (dates as yyyy-MM-dd).
With ``--out`` the result is written as Parquet to a new folder, otherwise
the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import inspect
import sys

from pyspark.sql import SparkSession

from adpulse import jobs
from adpulse.session import local_session


def _convert(value: str, default):
    if isinstance(default, _dt.date):
        return _dt.date.fromisoformat(value)
    if isinstance(default, bool):
        return value.lower() in ("1", "true", "yes")
    if isinstance(default, int):
        return int(value)
    if isinstance(default, float):
        return float(value)
    if isinstance(default, tuple):
        return tuple(v for v in value.split(",") if v)
    return value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m adpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("params", nargs="*", help="name=value overrides of the job's keyword parameters")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=50, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    job = getattr(jobs, args.job, None)
    if job is None or args.job.startswith("_") or not callable(job):
        parser.error(f"unknown job {args.job!r}")
    defaults = {p.name: p.default for p in inspect.signature(job).parameters.values()}
    overrides = {}
    for item in args.params:
        name, _, value = item.partition("=")
        if name not in defaults:
            parser.error(f"{args.job} has no parameter {name!r}")
        overrides[name] = _convert(value, defaults[name])

    spark = SparkSession.getActiveSession() or local_session()
    result = job(spark, args.tables_dir, **overrides)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
