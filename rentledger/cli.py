"""Run a job or an analysis over a folder of source tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from rentledger.analytics import queries as analytics
from rentledger.cleaning import queries as cleaning
from rentledger.extraction import queries as extraction
from rentledger.models import queries as models
from rentledger.plans import queries as plans
from rentledger.session import build_session
from rentledger.sources.stored import store
from rentledger.streaming import queries as streaming

# Job parameter -> (argparse type converter, help text).
_OPTIONS = {
    "as_of": (date.fromisoformat, "the day to describe (default: today)"),
    "cutoff": (
        date.fromisoformat,
        "the day that divides learning from predicting (default: today)",
    ),
    "origin": (
        date.fromisoformat,
        "day zero of the fitted lines (default: %(default)s)",
    ),
    "table": (str, "name of the SQL view (default: %(default)s)"),
    "archive": (str, "the folder of CSV files (default: site_csv in the input folder)"),
}

# Key columns that identify a row, in order of sort precedence.
_KEY_COLUMNS = "metric level grain position month_start week_start period_start day apartment beds unit".split()


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (plans, streaming, extraction, cleaning, analytics, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rentledger", description=__doc__)
    commands = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in get_jobs().items():
        command = commands.add_parser(
            name, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        command.add_argument(
            "--input", required=True, help="the folder of source tables"
        )
        command.add_argument(
            "--output", help="the folder for results; give the same one again to resume"
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="result rows to print (default: 20)",
        )
        for param in inspect.signature(job).parameters.values():
            if param.name in _OPTIONS:
                parse, help_text = _OPTIONS[param.name]
                default = (
                    date.today() if param.name in ("as_of", "cutoff") else param.default
                )
                command.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    type=parse,
                    default=default,
                    help=help_text,
                )
    return parser


def sort_for_display(result: DataFrame) -> DataFrame:
    """Sort listing counts per building or bedroom count in descending order, and other results by their key columns."""
    if result.columns in (["apartment", "listings"], ["beds", "listings"]):
        return result.orderBy(result["listings"].desc(), result.columns[0])
    sort_keys = [name for name in _KEY_COLUMNS if name in result.columns]
    return result.orderBy(*dict.fromkeys([*sort_keys, *result.columns]))


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. With ``--output``, a job that writes nothing itself has its result saved to ``<output>/<job>``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("rentledger").setLevel(logging.INFO)

    job = get_jobs()[args.job]
    job_kwargs = {
        name: value
        for name, value in vars(args).items()
        if name in inspect.signature(job).parameters
    }
    result = job(build_session(), args.input, **job_kwargs)
    if args.output and "output" not in job_kwargs:
        result = store(result, f"{args.output}/{args.job}")
    if args.show:
        sort_for_display(result).show(args.show, truncate=60)
