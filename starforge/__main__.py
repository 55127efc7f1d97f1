"""Run one job from the command line and print (or save) its result.

    python -m starforge lake_music_star /data/raw --show 20
    python -m starforge dim_users /data/raw --save /data/out/users --master local[8]
    python -m starforge --list
"""

from __future__ import annotations

import argparse
import sys

from starforge.plans.arrivals import jobs as arrivals
from starforge.plans.keyed import jobs as keyed
from starforge.plans.music import jobs as music
from starforge.plans.posts import jobs as posts
from starforge.session import build_session


def available_jobs() -> dict:
    """Every ``*_job(spark, tables_dir)`` function of the plan modules, by job name."""
    jobs = {}
    for module in (music, posts, arrivals, keyed):
        for name in dir(module):
            if name.endswith("_job"):
                jobs[name[: -len("_job")]] = getattr(module, name)
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starforge", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; omit under spark-submit")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--save", default=None, help="write the result as Parquet to this path instead")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir")
    spark = build_session(f"starforge-{args.job}", master=args.master)
    result = jobs[args.job](spark, args.tables_dir)
    if args.save:
        result.write.mode("overwrite").parquet(args.save)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
