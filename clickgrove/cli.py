"""Command-line interface. Each job in ``clickgrove.plans`` is a subcommand, with its parameters as options."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import ModuleType

from pyspark.sql import DataFrame

from clickgrove import plans
from clickgrove.session import build_session


def jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Discover public functions taking ``(spark, data_dir, ...)`` in ``modules`` (default: ``clickgrove.plans``)."""
    plan_modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    jobs_by_name = {}
    for module in modules or (
        importlib.import_module(module.name) for module in plan_modules
    ):
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public = function.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            if is_public and list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                jobs_by_name[name] = function
    return dict(sorted(jobs_by_name.items()))


def main(argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()) -> None:
    options = vars(_parser(jobs(*modules)).parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    master = options.pop("master")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("clickgrove").setLevel(logging.INFO)
    result = job(build_session(master), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


def _parser(
    jobs_by_name: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clickgrove", description="Run one job on a folder of Parquet tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs_by_name.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder that holds <table>.parquet")
        subparser.add_argument(
            "--output", help="a new folder for the result, which is otherwise previewed"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            converter = (
                datetime.fromisoformat
                if isinstance(parameter.default, date)
                else _json_or_text
            )
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                flag,
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )
    return parser


def _json_or_text(value: str) -> object:
    try:
        return json.loads(value)
    except ValueError:
        return value
