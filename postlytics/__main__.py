"""Run one job from the command line.

    python -m postlytics <job> <tables_dir> [--out PATH] [--format parquet] [--show N]
    spark-submit --master <url> postlytics/__main__.py <job> <tables_dir> --out <path>

Without ``--out`` the first rows are printed; with it the result is written
in the chosen format to a new path, or over an existing one with ``--replace``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from postlytics import jobs
from postlytics.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="postlytics", description="Run one postlytics job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--replace", action="store_true", help="replace what is at --out")
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"postlytics-{args.job}", master=args.master)
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite" if args.replace else "errorifexists").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
