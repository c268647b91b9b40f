"""Command-line interface. Each job becomes a subcommand of the same name, with its parameters as arguments."""

import argparse
import dataclasses
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import Any, get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from citeflow.learning import disambiguation, indexing, topics
from citeflow.plans import (
    authors,
    drugs,
    exports,
    headings,
    inspection,
    institutions,
    keywords,
    loading,
    networks,
    quality,
    records,
    search,
    text_search,
    trends,
    trials,
    updates,
)
from citeflow.session import build_session
from citeflow.sinks.csv import write_csv_with_schema
from citeflow.sinks.publish import store
from citeflow.streaming import base_table, trial_history, update_feed

JOB_MODULES = (
    *(inspection, loading, updates, exports, base_table, update_feed),
    *(records, keywords, quality, search, text_search),
    *(trials, trial_history, drugs),
    *(
        authors,
        networks,
        institutions,
        headings,
        trends,
        indexing,
        topics,
        disambiguation,
    ),
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., Any]]:
    """Map command names to jobs: public functions defined in ``modules`` that take a ``spark`` parameter."""
    return {
        name.replace("_", "-"): function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="where Spark runs; by default spark-submit decides"
    )
    common.add_argument(
        "--spark-log-level", default="ERROR", choices=["ERROR", "WARN", "INFO"]
    )
    output = common.add_mutually_exclusive_group()
    output.add_argument(
        "--save", metavar="PATH", help="write the result as a new Parquet table"
    )
    output.add_argument(
        "--save-csv",
        metavar="PATH",
        help="write the result as a new folder of CSV with its schema",
    )
    output.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="print this many rows (default 20)",
    )
    parser = argparse.ArgumentParser(
        prog="citeflow", description="Load, search and analyse citations and trials."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=description
        )
        subparser.set_defaults(job=job)
        _add_arguments(subparser, job)
    return parser


def _get_job_parameters(function: Callable[..., Any]) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(function).parameters.values()
        if parameter.name != "spark"
    ]


def _add_arguments(
    parser: argparse.ArgumentParser, function: Callable[..., Any]
) -> None:
    for parameter in _get_job_parameters(function):
        annotation = parameter.annotation
        arg_type = (get_args(annotation) or [annotation])[0]
        option = f"--{parameter.name.replace('_', '-')}"
        if dataclasses.is_dataclass(annotation):
            _add_arguments(parser, annotation)
        elif parameter.default is parameter.empty:
            is_list = get_origin(annotation) is Sequence
            parser.add_argument(
                parameter.name, type=arg_type, nargs="+" if is_list else None
            )
        elif annotation is bool:
            parser.add_argument(
                option, action=argparse.BooleanOptionalAction, default=parameter.default
            )
        else:
            help_text = None if parameter.default is None else "default: %(default)s"
            parser.add_argument(
                option, type=arg_type, default=parameter.default, help=help_text
            )


def _collect_arguments(
    function: Callable[..., Any], options: argparse.Namespace
) -> dict[str, Any]:
    return {
        parameter.name: (
            parameter.annotation(**_collect_arguments(parameter.annotation, options))
            if dataclasses.is_dataclass(parameter.annotation)
            else getattr(options, parameter.name)
        )
        for parameter in _get_job_parameters(function)
    }


def _output_result(result: DataFrame | str | None, options: argparse.Namespace) -> None:
    if not isinstance(result, DataFrame):
        print(result or "done")
    elif options.save:
        store(result, options.save)
    elif options.save_csv:
        write_csv_with_schema(result, options.save_csv)
    else:
        result.show(options.show)


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> int:
    """Run the job specified on the command line and return the exit code."""
    options = build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("citeflow").setLevel(logging.INFO)
    try:
        job_kwargs = _collect_arguments(options.job, options)
        spark = build_session(f"citeflow {options.job.__name__}", options.master)
        spark.sparkContext.setLogLevel(options.spark_log_level)
        _output_result(options.job(spark, **job_kwargs), options)
    except (AnalysisException, OSError, ValueError) as error:
        print(f"citeflow: {error}", file=sys.stderr)
        return 1
    except KeyboardInterrupt:
        return 130
    return 0
