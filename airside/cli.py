"""Command-line interface: one subcommand per job, plus ``sql`` for querying a stored mart."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import ModuleType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from airside import plans, streaming
from airside.operators.quality import DataQualityError
from airside.session import get_or_create_session
from airside.sources.mart import Mart
from airside.streaming.runner import Pace

Job = Callable[..., DataFrame]

_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def find_jobs(
    packages: Sequence[ModuleType] = (plans, streaming), folder: str = "source_dir"
) -> dict[str, Job]:
    """Discover public functions that take ``spark`` and then the parameter named by ``folder``."""
    jobs = {}
    for package in packages:
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                parameters = list(inspect.signature(function).parameters)
                if parameters[:2] == ["spark", folder] and not name.startswith("_"):
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def sql(spark: SparkSession, target_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement over the tables of a stored mart."""
    Mart(spark, target_dir).register_views()
    return spark.sql(statement)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.removesuffix('_dir').replace('_', '-')}"
    if parameter.annotation is Pace:
        parser.add_argument("--files-per-batch", type=int, default=Pace.files_per_batch)
        parser.add_argument(
            "--every-seconds", type=int, help="keep running, and look this often"
        )
    elif parameter.annotation is bool:
        parser.add_argument(flag, action="store_true")
    elif get_origin(parameter.annotation) is Sequence:
        (item_type,) = get_args(parameter.annotation)
        required = parameter.default is parameter.empty
        parser.add_argument(
            flag,
            nargs="+",
            type=item_type,
            required=required,
            default=parameter.default,
        )
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, dest=parameter.name, required=True)
    else:
        parser.add_argument(
            flag,
            dest=parameter.name,
            type=_PARSERS.get(parameter.annotation, str),
            default=parameter.default,
            help="default: %(default)s",
        )


def _parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    common.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )
    common.add_argument(
        "--explain", action="store_true", help="also print the result's plan"
    )
    common.add_argument("--rows", type=int, default=20, help="how many rows to show")
    common.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )

    parser = argparse.ArgumentParser(prog="airside")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            parents=[common],
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run one job and return the exit code, which is 1 if an enforced data quality check fails."""
    jobs = jobs or {**find_jobs(), **find_jobs(folder="target_dir"), "sql": sql}
    args = _parser(jobs).parse_args(argv)
    if "files_per_batch" in args:
        args.pace = Pace(args.files_per_batch, args.every_seconds)
    job_params = inspect.signature(args.job).parameters
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("airside").setLevel(logging.INFO)

    spark_conf = dict(setting.partition("=")[::2] for setting in args.conf)
    spark = get_or_create_session(f"airside {args.job.__name__}", spark_conf)
    try:
        result = args.job(
            spark, **{k: v for k, v in vars(args).items() if k in job_params}
        )
    except DataQualityError as error:
        print(error, file=sys.stderr)
        return 1
    if args.explain:
        result.explain("formatted")
    if args.output:
        result.write.format(args.format).option("header", True).save(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0
