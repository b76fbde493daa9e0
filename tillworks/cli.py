"""Command-line interface for running a job. Its keyword arguments are exposed as CLI options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillworks.jobs import JOBS
from tillworks.session import build_session
from tillworks.sources.database import Database
from tillworks.sources.folders import discarding_steps
from tillworks.sources.snapshots import write_table
from tillworks.sources.tables import Source
from tillworks.streaming.runner import StreamOptions

_OPTION_TYPES = {
    **{option_type: option_type for option_type in (int, float, str, Decimal)},
    **{option_type | None: option_type for option_type in (int, str, Database)},
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run the requested job, and show the first rows of its result if no target is given."""
    args = vars(_build_parser(jobs).parse_args(argv))
    logging.basicConfig()
    logging.getLogger(__package__).setLevel(logging.INFO)
    name = args.pop("job")
    spark = build_session(f"tillworks {name}")
    with discarding_steps(spark):
        result_df = _run_job(spark, jobs[name], **args)
        if args["target"] is None:
            result_df.show()


def _run_job(
    spark: SparkSession,
    job: Callable,
    source: Source,
    target: Source | None,
    **options: Any,
) -> DataFrame:
    if _has_parameter(job, "options"):
        stream_kwargs = {
            key: options.pop(key) for key in inspect.signature(StreamOptions).parameters
        }
        options["options"] = StreamOptions(**stream_kwargs)
    if _has_parameter(job, "target"):
        return job(spark, source, target, **options)
    result_df = job(spark, source, **options)
    return result_df if target is None else write_table(result_df, target, job.__name__)


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillworks", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "source",
            type=_get_location_parser(job, "source"),
            help="where the tables are",
        )
        subparser.add_argument(
            "target",
            type=_get_location_parser(job, "target"),
            nargs="?",
            help="where to publish the result",
        )
        _add_options(subparser, job)
        if _has_parameter(job, "options"):
            _add_options(subparser, StreamOptions)
    return parser


def _add_options(parser: argparse.ArgumentParser, func: Callable) -> None:
    for name, parameter in inspect.signature(func).parameters.items():
        flag = "--" + name.replace("_", "-")
        if name in ("source", "target"):
            continue
        if parameter.annotation is bool:
            parser.add_argument(flag, action="store_true")
        elif option_type := _OPTION_TYPES.get(parameter.annotation):
            parser.add_argument(
                flag,
                type=option_type,
                default=parameter.default,
                help="default: %(default)s",
            )


def _get_location_parser(job: Callable, name: str) -> Callable[[str], Source]:
    """Return a parser that accepts a directory path, or also a JDBC URL if the job supports it."""
    parameter = inspect.signature(job).parameters.get(name)
    if parameter is None or parameter.annotation != Source:
        return str
    return lambda location: (
        Database(location) if location.startswith("jdbc:") else location
    )


def _has_parameter(job: Callable, name: str) -> bool:
    return name in inspect.signature(job).parameters
