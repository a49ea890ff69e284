"""Run a single corpus job: ``python -m orderloom.llm JOB DATA_DIR OUTPUT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from orderloom.llm import queries
from orderloom.session import build_session

JOBS = {name[4:]: job for name, job in vars(queries).items() if name.startswith("run_")}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its full result to a new Parquet directory."""
    parser = argparse.ArgumentParser(
        prog="python -m orderloom.llm", description=queries.__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in JOBS.items():
        sub = subparsers.add_parser(name, help=job.__doc__.replace("%", "%%"))
        sub.add_argument("data_dir", help="the folder with the Parquet tables")
        sub.add_argument("output", help="a new folder for the result")
        sub.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.job(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
