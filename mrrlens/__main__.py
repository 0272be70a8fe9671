"""Command line: run one job over a folder of source tables.

    python -m mrrlens mrr_bridge /data/subscriptions --show 20
    python -m mrrlens cohort_retention /data/subscriptions --output /data/reports/cohorts
    python -m mrrlens --list
"""

from __future__ import annotations

import argparse
import inspect

from mrrlens import jobs
from mrrlens.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="mrrlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder with the source Parquet tables")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in job_names():
            print(f"{name:32} {inspect.getdoc(getattr(jobs, name)) or ''}")
        return
    if args.job not in job_names() or not args.data_dir:
        parser.error("give a job from --list and the data folder")
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
