"""Build a command-line interface from job functions.

Each job takes a session, an input path, an output path and its options. Its subcommand name, options, defaults
and help text come from its signature and docstring. Arguments are validated before Spark starts.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import math
from collections.abc import Callable, Mapping, Sequence

from ballspark.session import build_session
from ballspark.timing import log, timed


def at_least(minimum: int, number_type: type = int) -> Callable[[str], float]:
    """Return an argparse type that accepts finite numbers of at least ``minimum``."""

    def number(text: str) -> float:
        if not minimum <= number_type(text) < math.inf:
            raise argparse.ArgumentTypeError(
                f"must be a finite number of at least {minimum}"
            )
        return number_type(text)

    return number


def build_job_parser(
    program: str,
    description: str,
    jobs: Sequence[Callable],
    options: Mapping[str, dict],
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Options without a default are required."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "source", metavar="INPUT", help="file, folder or pattern to read"
        )
        subparser.add_argument(
            "output", metavar="OUTPUT", help="folder for the output tables"
        )
        for param in list(inspect.signature(job).parameters.values())[3:]:
            extra_kwargs = (
                {"required": True}
                if param.default is param.empty
                else {"default": param.default}
            )
            subparser.add_argument(
                "--" + param.name.replace("_", "-"),
                **options[param.name],
                **extra_kwargs,
            )
    return parser


def run_job(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    """Run the job named on the command line."""
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(f"ballspark {job.__name__}")
    with timed(job.__name__):
        job(spark, **options)
