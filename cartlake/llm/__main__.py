"""Run one text job over a folder of corpus tables, and store its whole result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cartlake.llm.queries import JOBS
from cartlake.scratch import scratch_scope
from cartlake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m cartlake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        job_parser.add_argument(
            "--data",
            required=True,
            help="folder with documents.parquet and the other tables",
        )
        job_parser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        args.job(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
