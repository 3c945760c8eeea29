"""Command-line interface: ``python -m gaugeline.llm JOB DATA OUTPUT``."""

import argparse
import inspect

from gaugeline.llm import jobs
from gaugeline.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__ and not name.startswith("_")
}


def main(argv: list[str] | None = None) -> None:
    """Run one job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="gaugeline.llm", description="Corpus preparation."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        command = subparsers.add_parser(
            name, help=inspect.getdoc(job).replace("%", "%%")
        )
        command.add_argument("data_dir", help="the folder with the input tables")
        command.add_argument("output", help="a new folder for the result")
    options = parser.parse_args(argv)
    JOBS[options.job](build_session(), options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
