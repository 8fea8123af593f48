"""Command-line interface generated from the function signatures in ``tierforge.commands``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import UnionType
from typing import get_args

from tierforge.commands import checks, layers, migration, streams, upkeep
from tierforge.commands.context import Run
from tierforge.functions.times import utc_now
from tierforge.plans.warehouse import Warehouse
from tierforge.quality.gates import QualityError
from tierforge.queries import discover_queries
from tierforge.session import build_session

log = logging.getLogger("tierforge")

# Distinct from 1 (crash) and 2 (usage error), because a retry will not fix a data quality failure.
EXIT_CHECK_FAILED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    options = vars(build_parser().parse_args(argv))
    try:
        options.pop("action")(**options)
    except QualityError as error:
        log.error("%s", error)
        return EXIT_CHECK_FAILED
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a ``query`` subcommand and one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tierforge", description="Warehouse jobs on Spark."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)

    query_parser = subparsers.add_parser(
        "query", help=_get_docstring_summary(_run_query)
    )
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    query_parser.add_argument(
        "--inputs", required=True, help="the folder of the input datasets"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    query_parser.set_defaults(action=_run_query)

    for module in (layers, streams, checks, migration, upkeep):
        for name, job in vars(module).items():
            if (
                inspect.isfunction(job)
                and job.__module__ == module.__name__
                and name[0] != "_"
            ):
                _add_job_arguments(
                    subparsers.add_parser(
                        _to_kebab_case(name), help=_get_docstring_summary(job)
                    ),
                    job,
                )
    return parser


def _run_query(name: str, inputs: str, output: str | None) -> None:
    """Run a query and show or write its result, without using a warehouse."""
    result_df = discover_queries()[name](build_session(f"tierforge {name}"), inputs)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=False)


def _run_job(
    job: Callable,
    warehouse: str,
    prefix: str,
    inputs: str | None,
    now: datetime | None,
    **options,
) -> None:
    spark = build_session(
        f"tierforge {job.__name__}", {"spark.sql.catalogImplementation": "hive"}
    )
    run = Run(Warehouse(spark, warehouse, prefix), inputs, now or utc_now())
    try:
        job(run, **options)
    finally:
        run.log_retired_folders()


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.description = inspect.getdoc(job)
    parser.set_defaults(action=_run_job, job=job)
    parser.add_argument(
        "--warehouse", required=True, help="the root folder of the stored tables"
    )
    parser.add_argument(
        "--prefix", default="", help="put before each layer's name, such as dev_"
    )
    parser.add_argument("--inputs", help="the folder of the input datasets")
    parser.add_argument(
        "--now", type=_utc_time, help="the run's time in UTC; default: the clock"
    )
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        parser.add_argument(
            f"--{_to_kebab_case(parameter.name)}", **_build_argument_options(parameter)
        )


def _build_argument_options(parameter: inspect.Parameter) -> dict:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    if param_type is bool:
        return {"action": "store_true"}
    converters = {date: date.fromisoformat, datetime: _utc_time}
    options = (
        {"nargs": "*"}
        if param_type == Sequence[str]
        else {"type": converters.get(param_type, param_type)}
    )
    if parameter.default is parameter.empty:
        return {**options, "required": True}
    return {**options, "default": parameter.default, "help": "default: %(default)s"}


def _utc_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return (
        (parsed - parsed.utcoffset()).replace(tzinfo=None) if parsed.tzinfo else parsed
    )


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
