"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import date
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import SparkSession

from macroloom.jobs import JOBS, JOBS_BY_CATEGORY, Job
from macroloom.session import build_session


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return _get_docstring(job).partition("\n")[0]


def build_parser() -> argparse.ArgumentParser:
    overview = "\n\n".join(
        "\n".join(
            [
                f"{category}:",
                *(f"  {job.__name__:27}{get_job_summary(job)}" for job in jobs),
            ]
        )
        for category, jobs in JOBS_BY_CATEGORY.items()
    )
    raw_formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "macroloom", epilog=overview, formatter_class=raw_formatter
    )
    subparsers = parser.add_subparsers(
        dest="job", metavar="JOB", required=True, help="see below"
    )
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, description=_get_docstring(job), formatter_class=raw_formatter
        )
        _add_options(subparser, job)
        common = subparser.add_argument_group("common options")
        common.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        common.add_argument(
            "--format", choices=["parquet", "json", "csv"], default="parquet"
        )
        common.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        common.add_argument(
            "--local-cores", type=int, metavar="N", help="run on this machine"
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, and save its result or print the first rows."""
    job = JOBS[args.job]
    result_df = job(spark, **_build_call_kwargs(job, args))
    if args.save:
        result_df.write.save(args.save, args.format, header=True)
    elif args.show:
        result_df.show(args.show, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("macroloom").setLevel(logging.INFO)
    with build_session(args.local_cores) as spark:
        try:
            run(spark, args)
        except FileNotFoundError as exc:
            raise SystemExit(str(exc)) from None


def _get_cli_parameters(func: Callable) -> list[inspect.Parameter]:
    params = inspect.signature(func, eval_str=True).parameters.values()
    return [param for param in params if param.annotation is not SparkSession]


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add one option per job parameter, expanding config dataclasses to one option per field."""
    for param in _get_cli_parameters(job):
        if is_dataclass(param.annotation):
            group = parser.add_argument_group(
                "settings", _get_docstring(param.annotation)
            )
            for field in _get_cli_parameters(param.annotation):
                group.add_argument(_format_flag(field), **_build_option_kwargs(field))
        else:
            parser.add_argument(_format_flag(param), **_build_option_kwargs(param))


def _format_flag(param: inspect.Parameter) -> str:
    return f"--{param.name.replace('_', '-')}"


def _build_option_kwargs(param: inspect.Parameter) -> dict[str, Any]:
    param_type, kwargs = param.annotation, {}
    if isinstance(param_type, UnionType):
        (param_type,) = set(get_args(param_type)) - {NoneType}
    if get_origin(param_type) is Sequence:
        (param_type,), kwargs["nargs"] = get_args(param_type), "+"
    if param_type is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    else:
        kwargs["type"] = date.fromisoformat if param_type is date else param_type
    if param.default is param.empty:
        return kwargs | {"required": True}
    return kwargs | {
        "default": param.default,
        "help": _format_default_help(param.default),
    }


def _get_docstring(obj: Callable) -> str:
    return inspect.getdoc(obj).replace("``", "")


def _format_default_help(default: object) -> str:
    text = " ".join(map(str, default)) if isinstance(default, tuple) else default
    return "optional" if text in (None, "") else f"default: {text}"


def _build_call_kwargs(func: Callable, args: argparse.Namespace) -> dict[str, Any]:
    def resolve_arg(name: str, param_type: type) -> Any:
        return (
            param_type(**_build_call_kwargs(param_type, args))
            if is_dataclass(param_type)
            else getattr(args, name)
        )

    return {
        param.name: resolve_arg(param.name, param.annotation)
        for param in _get_cli_parameters(func)
    }
