"""Command-line interface."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from tillroll.errors import DataQualityError, SchemaMismatchError, MissingInputError
from tillroll.jobs import JOBS
from tillroll.plans.intake.folder_check import check_folders
from tillroll.plans.sales.monthly import run_orders, run_sales
from tillroll.session import build_session
from tillroll.settings import Settings
from tillroll.sinks.store import Store
from tillroll.sources.landing import open_landing

_PARSERS = {
    str: str,
    int: int,
    tuple: lambda text: tuple(text.split(",")),
    date: date.fromisoformat,
    bool: lambda text: {"true": True, "false": False}[text.lower()],
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status, which is 1 if the input is missing or fails validation."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    try:
        options.command(options)
    except (DataQualityError, SchemaMismatchError, MissingInputError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Sales reporting for web shops, on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    for name, command in (
        ("sales", _run_sales),
        ("orders", _orders),
        ("check", _check_inputs),
    ):
        add_command(name, command).add_argument(
            "settings", type=_load_settings, help="a YAML or JSON settings file"
        )
    add_command("jobs", _list_jobs)
    run_parser = add_command("run", _run_job)
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument("data_dir", help="the folder of input tables")
    run_parser.add_argument("output_dir", help="where to publish")
    run_parser.add_argument(
        "parameters",
        nargs="*",
        metavar="NAME=VALUE",
        help="a job's own parameters, as 'jobs' lists them",
    )
    outputs_parser = add_command("outputs", _list_outputs)
    outputs_parser.add_argument("output_dir")
    outputs_parser.add_argument(
        "--superseded",
        action="store_true",
        help="list the folders that are no longer current",
    )
    return parser


def _load_settings(path: str) -> Settings:
    try:
        return Settings.from_file(path)
    except (OSError, LookupError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _run_sales(options: argparse.Namespace) -> None:
    """Process a month of landing files into rejects, the order and summary tables, and the CSV summaries."""
    _print_outputs(run_sales(build_session(), options.settings))


def _orders(options: argparse.Namespace) -> None:
    """Process a month of landing files into rejects and the order table, using lenient parsing."""
    _print_outputs(run_orders(build_session(), options.settings))


def _check_inputs(options: argparse.Namespace) -> None:
    """Report missing sources and dates for each input folder."""
    settings = options.settings
    landing = open_landing(build_session(), settings.input_dir)
    file_patterns = (
        settings.customers_file,
        settings.refunds_file,
        settings.orders_pattern,
    )
    for row in (
        check_folders(landing, settings.month, *file_patterns)
        .orderBy("folder")
        .toLocalIterator()
    ):
        print(*(f"{name}={value!r}" for name, value in row.asDict().items()))


def _list_jobs(_: argparse.Namespace) -> None:
    """List the jobs that run on a folder of input tables, with their parameter defaults."""
    for name, job in JOBS.items():
        description = inspect.getdoc(job).splitlines()[0].replace("``", "")
        defaults = {
            key: ",".join(v) if isinstance(v, tuple) else v
            for key, v in _get_cli_defaults(job).items()
        }
        print(
            f"{name:35} {description}",
            *(f"[{key}={value}]" for key, value in defaults.items()),
        )


def _run_job(options: argparse.Namespace) -> None:
    """Run a job and publish its result as the table '<JOB>_result'."""
    job = JOBS[options.job]
    job_kwargs = _parse_job_arguments(job, options.parameters)
    if "output_dir" in inspect.signature(job).parameters:
        job_kwargs["output_dir"] = options.output_dir
    spark = build_session()
    result_df = job(spark, options.data_dir, **job_kwargs)
    store = Store(spark, options.output_dir)
    store.replace(f"{options.job}_result", result_df).show()
    _print_outputs(store)


def _get_cli_defaults(job: Callable) -> dict[str, Any]:
    """Return the defaults of the job parameters that can be set from the command line."""
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if type(parameter.default) in _PARSERS
    }


def _parse_job_arguments(job: Callable, assignments: Sequence[str]) -> dict[str, Any]:
    defaults, job_kwargs = _get_cli_defaults(job), {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        try:
            job_kwargs[name] = _PARSERS[type(defaults[name])](raw_value)
        except (KeyError, ValueError):
            sys.exit(
                f"error: cannot use {assignment}; the parameters of this job are: {', '.join(defaults) or 'none'}"
            )
    return job_kwargs


def _list_outputs(options: argparse.Namespace) -> None:
    """List the current paths of all outputs published in a folder."""
    store = Store(build_session(), options.output_dir)
    if options.superseded:
        for path in store.superseded():
            print(path)
    else:
        _print_outputs(store)


def _print_outputs(store: Store) -> None:
    for name in store:
        for path in store.paths(name):
            print(f"{name}\t{path}")
