"""Command-line interface. Each job is a subcommand, with its scalar parameters exposed as options."""

import argparse
import datetime as dt
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from dataclasses import fields
from types import ModuleType

from pyspark.sql import DataFrame

from patronage.models.presets import Settings
from patronage.plans import (
    card_blocks,
    ensembles,
    evaluation,
    exploration,
    feature_sets,
    feature_tables,
    ingestion,
    profiling,
    refresh,
    regressors,
    scoring,
    splits,
    totals,
    transactions,
    tuning,
)
from patronage.session import build_session
from patronage.sources.workspace import Workspace
from patronage.streaming import scoring as streamed_scoring
from patronage.streaming import transactions as streamed_transactions

_JOB_MODULES = (
    ingestion,
    profiling,
    exploration,
    transactions,
    card_blocks,
    feature_tables,
    splits,
    evaluation,
    regressors,
    feature_sets,
    tuning,
    ensembles,
    scoring,
    totals,
    refresh,
    streamed_transactions,
    streamed_scoring,
)
_PARSERS = {int: int, float: float, str: str, dt.date: dt.date.fromisoformat}


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public function whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    is_optional = type(None) in typing.get_args(annotation)
    value_type = typing.get_args(annotation)[0] if is_optional else annotation
    flag = "--" + name.replace("_", "-")
    option_kwargs = {"default": argparse.SUPPRESS, "help": f"default: {default}"}
    if value_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, **option_kwargs
        )
    elif value_type in _PARSERS:
        parser.add_argument(flag, type=_PARSERS[value_type], **option_kwargs)


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="patronage", description="Run a Spark job over a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--output",
            help="where to store results; the returned table goes to results/JOB",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.annotation is Settings:
                for field in fields(Settings):
                    _add_option(subparser, field.name, field.type, field.default)
            elif parameter.name != "output":
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run the requested job, write its result if an output directory is given, and show a preview."""
    options = vars(build_parser(modules).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("patronage").setLevel(logging.INFO)

    job_name, data_dir, output_dir = (
        options.pop(key) for key in ("job", "input", "output")
    )
    job = discover_jobs(modules)[job_name]
    parameters = inspect.signature(job).parameters
    if "settings" in parameters:
        overrides = {
            field.name: options.pop(field.name)
            for field in fields(Settings)
            if field.name in options
        }
        options["settings"] = Settings(**overrides)
    if "output" in parameters:
        options["output"] = output_dir

    spark = build_session()
    result = job(spark, data_dir, **options)
    if output_dir:
        result = (
            Workspace.open(spark, output_dir).section("results").write(job_name, result)
        )
    result.show()
