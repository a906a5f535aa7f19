"""Run one job from the command line.

    python -m storeledger JOB BASE_DIR [--out PATH] [--show N] [--master URL]

BASE_DIR holds the raw extracts as ``<source>.parquet``. With ``--out`` the result
is written there as Parquet (replacing what was there); otherwise the first N rows
are printed.
"""

from __future__ import annotations

import argparse
import sys

from . import jobs
from .session import build_session


def job_names() -> list[str]:
    import inspect
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m storeledger", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="one of: " + ", ".join(job_names()))
    parser.add_argument("base_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}")
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.base_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
