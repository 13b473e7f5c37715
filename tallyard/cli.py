"""Command-line interface for listing jobs and running one on a directory of tables."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tallyard import plans
from tallyard.session import build_session
from tallyard.sources.scratch import scratch_scope
from tallyard.sources.warehouse import Warehouse

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs in ``tallyard.plans``, keyed by name."""
    module_names = (info.name for info in pkgutil.iter_modules(plans.__path__))
    modules = (
        importlib.import_module(f"{plans.__name__}.{name}") for name in module_names
    )
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: job
        for name, job in functions
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def main(
    argv: Sequence[str] | None = None, available: dict[str, Job] | None = None
) -> None:
    available = available or discover_jobs()
    options = vars(_build_parser(available).parse_args(argv))
    name = options.pop("job")
    data_dir = options.pop("data_dir")
    out_dir = options.pop("out_dir")
    job = available[name]
    if "out_dir" in inspect.signature(job).parameters:
        options["out_dir"] = out_dir

    spark = build_session(settings=dict(options.pop("conf")))
    with scratch_scope(spark):
        result = job(spark, data_dir, **options)
        if out_dir:
            warehouse = Warehouse(spark, out_dir)
            warehouse.write(f"{name}_result", result)
            print(warehouse.path(f"{name}_result"))
        else:
            result.show(truncate=40)


def _build_parser(available: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyard", description="Run a job on a folder of Parquet tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(available.items()):
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="folder that holds each input table as NAME.parquet"
        )
        subparser.add_argument(
            "--out-dir",
            help="folder for the job's tables and result; without it, rows are shown",
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_setting,
            help="a Spark setting, as KEY=VALUE",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.name != "out_dir":
                _add_option(subparser, parameter)
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    default = parameter.default
    if isinstance(default, bool):
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, tuple):
        kwargs = {"nargs": "+"}
    else:
        kwargs = {"type": str if default is None else type(default)}
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        default=default,
        help="default: %(default)s",
        **kwargs,
    )
