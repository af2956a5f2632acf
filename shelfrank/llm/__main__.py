"""Command-line interface: ``python -m shelfrank.llm JOB --tables FOLDER [--output FOLDER]``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfrank.llm import jobs
from shelfrank.session import build_session
from shelfrank.sources.outputs import Output

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a corpus job, save its result if ``--output`` is set, and print the first rows."""
    parser = argparse.ArgumentParser(
        prog="shelfrank.llm",
        epilog="\n".join(
            f"{name:28}{inspect.getdoc(job)}" for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job", help="one of those below")
    parser.add_argument(
        "--tables", required=True, help="the folder of the Parquet tables"
    )
    parser.add_argument(
        "--output", help="folder for the result and for the files that the job writes"
    )
    options = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session()
    job = JOBS[options.job]
    accepts_work_dir = "work_dir" in inspect.signature(job).parameters
    result = (
        job(spark, options.tables, work_dir=options.output)
        if accepts_work_dir
        else job(spark, options.tables)
    )
    if options.output:
        result = Output(spark, f"{options.output}/{options.job}").replace_table(result)
    result.show(truncate=60)


if __name__ == "__main__":
    main()
