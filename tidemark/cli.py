"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Mapping, Sequence
from dataclasses import fields, is_dataclass, replace

from tidemark.catalog import Job, jobs
from tidemark.session import build_session
from tidemark.sources.fetch import Service, live_service
from tidemark.sources.outputs import Outputs
from tidemark.sources.schemas import InputError

log = logging.getLogger(__name__)

# argparse settings by parameter type. Parameters of other types can only be set from Python.
_OPTION_TYPES = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    datetime.date: {"type": datetime.date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[float]: {"type": float, "nargs": "+"},
    Sequence[str] | None: {"nargs": "+"},
}


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, param_type: type, default: object
) -> None:
    if is_dataclass(default):
        for field in fields(default):
            _add_option(parser, field.name, field.type, getattr(default, field.name))
    elif param_type == Service | None:
        live_kwargs = {
            "action": "store_const",
            "const": live_service(),
            "help": "ask the real service",
        }
        parser.add_argument("--live", dest=name, **live_kwargs)
    elif param_type in _OPTION_TYPES and name != "output_dir":
        flag = "--" + name.replace("_", "-")
        parser.add_argument(
            flag,
            default=default,
            help=f"default: {default}",
            **_OPTION_TYPES[param_type],
        )


def build_parser(available: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job in ``available`` (default: all catalog jobs)."""
    parser = argparse.ArgumentParser(
        prog="tidemark", description="Run one job and save its result."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (available or jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.add_argument("data_dir", help="the folder that holds the raw tables")
        subparser.add_argument("output_dir", help="the folder to save results in")
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        for parameter in _get_job_parameters(job):
            _add_option(
                subparser, parameter.name, parameter.annotation, parameter.default
            )
    return parser


def get_job_kwargs(job: Job, options: argparse.Namespace) -> dict[str, object]:
    """Build the keyword arguments for ``job`` from the parsed ``options``."""
    option_values, kwargs = vars(options), {}
    for parameter in _get_job_parameters(job):
        if is_dataclass(parameter.default):
            values = {
                field.name: option_values[field.name]
                for field in fields(parameter.default)
            }
            kwargs[parameter.name] = replace(parameter.default, **values)
        elif parameter.name in option_values:
            kwargs[parameter.name] = option_values[parameter.name]
    return kwargs


def main(
    argv: Sequence[str] | None = None, available: Mapping[str, Job] | None = None
) -> int:
    """Run a job and show its first rows, saving the result if the job writes no output itself."""
    available = available or jobs()
    options = build_parser(available).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tidemark").setLevel(logging.INFO)
    spark = build_session(options.master)
    job = available[options.job]
    kwargs = get_job_kwargs(job, options)
    try:
        result_df = job(spark, options.data_dir, **kwargs)
    except InputError as error:
        log.error("%s", error)
        return 2
    if "output_dir" not in kwargs:
        result_df = Outputs(spark, options.output_dir).save_parquet(
            result_df, options.job
        )
    result_df.show(10)
    return 0
