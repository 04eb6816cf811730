"""The command line: ``python -m orderbook JOB --source FOLDER [options]``.

Each job is a command, and its keyword parameters are that command's options.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from decimal import InvalidOperation
from types import NoneType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from orderbook.config import Codes
from orderbook.jobs import Job, all_jobs
from orderbook.session import build_session
from orderbook.sources.sinks import CSV_OPTIONS
from orderbook.sources.tables import Source, Tables, open_tables
from orderbook.sources.views import register_views

PREVIEW_ROWS = 20
CODE_TYPES = {code.name: code.type for code in fields(Codes) if code.type in (int, str)}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then save its result or show the first rows."""
    args = build_parser().parse_args(argv)
    spark = build_session(args.master)
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(args.job)
    }
    try:
        result = args.job(spark, _load_source_tables(spark, args), **options)
    except ValueError as refusal:
        raise SystemExit(f"orderbook: {refusal}") from refusal
    if args.save is None:
        result.show(PREVIEW_ROWS)
    else:
        result.write.save(
            args.save, args.format, **(CSV_OPTIONS if args.format == "csv" else {})
        )


def build_parser() -> argparse.ArgumentParser:
    """A parser with one command per job, and ``sql``."""
    parser = argparse.ArgumentParser(
        prog="orderbook", description="Order-to-cash analytics on Apache Spark."
    )
    commands = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in {**all_jobs(), "sql": run_sql}.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        _add_common_options(command)
        for option in _get_job_options(job):
            _add_job_option(command, option)
    return parser


def run_sql(spark: SparkSession, source: Source, *, statement: str) -> DataFrame:
    """Run a statement over the billing tables, with constant_code, constant_label and structures_for_user."""
    register_views(spark, open_tables(spark, source))
    return spark.sql(statement)


def _load_source_tables(spark: SparkSession, args: argparse.Namespace) -> Tables:
    codes = Codes(**dict(args.code))
    if args.source is None:
        return Tables.from_catalog(spark, args.source_database, codes)
    return Tables.from_folder(spark, args.source, codes)


def _code(setting: str) -> tuple[str, int | str]:
    name, _, value = setting.partition("=")
    try:
        return name, CODE_TYPES[name](value)
    except (KeyError, ValueError):
        raise argparse.ArgumentTypeError(
            f"not NAME=VALUE for one of the codes: {setting!r}"
        ) from None


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return [
        option
        for option in inspect.signature(job).parameters.values()
        if option.kind is option.KEYWORD_ONLY
    ]


def _add_common_options(command: argparse.ArgumentParser) -> None:
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--source", help="folder of Parquet extracts")
    source.add_argument(
        "--source-database",
        help="database that source_load has filled, in a lasting catalog",
    )
    about_codes = f"this installation's value for one of: {', '.join(CODE_TYPES)}"
    command.add_argument(
        "--code",
        type=_code,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=about_codes,
    )
    command.add_argument(
        "--master", help="Spark master; by default spark-submit decides"
    )
    command.add_argument(
        "--save",
        help="new folder for the whole result; without it the first rows are shown",
    )
    command.add_argument(
        "--format", choices=("parquet", "orc", "csv", "json"), default="parquet"
    )


def _add_job_option(
    command: argparse.ArgumentParser, option: inspect.Parameter
) -> None:
    flag = f"--{option.name.replace('_', '-')}"
    convert = _get_converter(option.annotation)
    if option.annotation is bool:
        command.add_argument(flag, action="store_true")
    elif option.default is option.empty:
        command.add_argument(flag, type=convert, required=True)
    else:
        command.add_argument(
            flag, type=convert, default=option.default, help="default: %(default)s"
        )


def _get_converter(annotation: type) -> Callable[[str], object]:
    """Read an option as its parameter's type. An optional parameter also takes ``none``."""
    value_type, *alternatives = get_args(annotation) or (annotation,)

    def value(text: str) -> object:
        if text.lower() == "none" and NoneType in alternatives:
            return None
        try:
            return date.fromisoformat(text) if value_type is date else value_type(text)
        except (ValueError, InvalidOperation):
            raise argparse.ArgumentTypeError(
                f"not a valid {value_type.__name__}: {text!r}"
            ) from None

    return value
