"""Run a built-in corpus job on a directory of tables and write the result as Parquet."""

from __future__ import annotations

import argparse

from skerry.llm.jobs import JOBS
from skerry.plans.scratch import Scratch
from skerry.session import build_session


def main() -> None:
    jobs_help = "\n".join(
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m skerry.llm",
        description=__doc__,
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="the folder with the Parquet tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    with build_session(f"skerry {args.job}") as spark, Scratch(spark):
        JOBS[args.job](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
