"""Command-line interface for schedulers: ``python -m eventkeep <job> ...``.

Each function in ``eventkeep.jobs`` is a subcommand. Parameters without a default become
positional arguments, and the rest become options.
"""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date, datetime
from typing import get_args

from pyspark.sql import DataFrame

from eventkeep.jobs import JOBS
from eventkeep.session import build_session

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. If it returns a DataFrame, show the first rows or write it to ``--output``."""
    args = vars(build_parser().parse_args(argv))
    job = args.pop("job")
    output_path = args.pop("output", None)
    spark = build_session(args.pop("master"))
    result = job(spark, **args)
    if output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.show(truncate=40)
    elif result is not None:
        print(result)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="eventkeep",
        description="Event analytics and data lifecycle jobs. All times are UTC.",
    )
    parser.add_argument(
        "--master", help="such as local[*]; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        signature = inspect.signature(job)
        _, *parameters = signature.parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--output", help="a new folder for the whole result, as Parquet"
            )
    return parser


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    converter = _PARSERS.get(param_type, param_type)
    if parameter.default is parameter.empty:
        subparser.add_argument(parameter.name, type=converter)
    else:
        help_text = f"default: {parameter.default}" if parameter.default else None
        option = "--" + parameter.name.replace("_", "-")
        subparser.add_argument(
            option, type=converter, default=parameter.default, help=help_text
        )
