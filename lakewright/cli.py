"""CLI entry point: ``lakewright <job> --lake ROOT ...`` and ``lakewright query <package.name> --data DIR``."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakewright import jobs
from lakewright.runtime.session import build_session
from lakewright.storage.lake import Lake


def _add_job_subcommand(subparsers: argparse._SubParsersAction, job: Callable) -> None:
    job_parser = subparsers.add_parser(
        job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
    )
    job_parser.set_defaults(job=job)
    for name, parameter in inspect.signature(job).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        is_required = parameter.default is parameter.empty
        if parameter.annotation is bool:
            job_parser.add_argument(flag, action="store_true")
        else:
            arg_type = {date: date.fromisoformat, int: int}.get(
                parameter.annotation, str
            )
            job_parser.add_argument(
                flag, type=arg_type, required=is_required, default=parameter.default
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lakewright", description="Run a lakehouse job or query."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    query = subparsers.add_parser(
        "query", help="Run a query over a folder of source tables."
    )
    query.add_argument(
        "name",
        help="a package and a function of its queries module, such as orders.daily_summary",
    )
    query.add_argument("--data", required=True)
    query.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet; otherwise some rows are shown",
    )
    for name, job in vars(jobs).items():
        if (
            inspect.isfunction(job)
            and job.__module__ == jobs.__name__
            and not name.startswith("_")
        ):
            _add_job_subcommand(subparsers, job)
    return parser


def _run_query(
    spark: SparkSession, name: str, data: str, output: str | None
) -> DataFrame | None:
    package, _, function = name.partition(".")
    result = pkgutil.resolve_name(f"lakewright.plans.{package}.queries:{function}")(
        spark, data
    )
    return result.write.parquet(output) if output else result


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lakewright").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    if job := options.pop("job", None):
        result = job(Lake(spark, options.pop("lake")), **options)
    else:
        result = _run_query(spark, **options)

    if isinstance(result, DataFrame):
        result.show(truncate=60)
    elif result is not None:
        print(json.dumps(result, default=str))
