"""Run one corpus job over a folder of tables, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from rentledger.llm import queries
from rentledger.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    parser = argparse.ArgumentParser(prog="rentledger.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        if job.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=inspect.getdoc(job), description=inspect.getdoc(job)
            )
            subparser.add_argument(
                "--input", required=True, help="the folder of source tables"
            )
            subparser.add_argument(
                "--output", required=True, help="a new folder for the result"
            )
            subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
