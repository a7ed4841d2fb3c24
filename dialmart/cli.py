"""Command-line interface: `dialmart list`, `dialmart show JOB`, `dialmart run JOB` and `dialmart sql STATEMENT`."""

import argparse
import importlib
import inspect
import json
import pkgutil
import re
import shlex
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame

from dialmart import plans, streaming
from dialmart.rules import Rules
from dialmart.session import build_session
from dialmart.sources.schemas import SchemaMismatch
from dialmart.sources.warehouse import Warehouse
from dialmart.streaming.runner import LiveWarehouse


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: functions in `plans` or `streaming` whose first parameters are `(spark, source_dir)`."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "source_dir",
                ]:
                    jobs[name] = function
    return jobs


def get_job_options(job: Callable) -> dict[str, object]:
    """Return a job's keyword options and their defaults, excluding business rules."""
    is_streaming = job.__module__.startswith(streaming.__name__)
    return {
        **(job.__kwdefaults__ or {}),
        **(LiveWarehouse.__init__.__kwdefaults__ if is_streaming else {}),
        "inputs": {},
    }


def parse_option(text: str) -> tuple[str, object]:
    """Parse `name=value`. The value may be a date, `today`, JSON such as `7` or `[100, 104]`, or a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, _with_dates(json.loads(value))
    except json.JSONDecodeError:
        return name, _with_dates(value)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    request = parser.parse_args(argv)
    try:
        request.command(request)
    except (argparse.ArgumentTypeError, FileNotFoundError, SchemaMismatch) as error:
        parser.exit(2, f"dialmart: {error}\n")


def _list(request: argparse.Namespace) -> None:
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _show(request: argparse.Namespace) -> None:
    print(inspect.getdoc(request.job))
    for title, defaults in (
        ("Options", get_job_options(request.job)),
        ("Business rules", asdict(Rules())),
    ):
        if defaults:
            print(f"\n{title}, with their defaults:")
        for name, value in defaults.items():
            text = json.dumps(value, default=str).strip('"')
            print(f"  --set {name}={shlex.quote(text)}")


def _run(request: argparse.Namespace) -> None:
    job, options = request.job, dict(request.set)
    if unknown := sorted(options.keys() - {*get_job_options(job), *asdict(Rules())}):
        raise argparse.ArgumentTypeError(
            f"no option is called {unknown[0]!r}; see `dialmart show {job.__name__}`"
        )
    spark = build_session(request.master)
    result_df = job(spark, request.source, warehouse_dir=request.warehouse, **options)
    if request.save_as:
        result_df = (
            Warehouse(spark, request.source, request.warehouse)
            .table(request.save_as)
            .replace(result_df)
            .read()
        )
    result_df.show(request.rows, truncate=False)


def _sql(request: argparse.Namespace) -> None:
    spark = build_session(request.master)
    Warehouse(spark, request.source, request.warehouse).create_views()
    spark.sql(request.statement).show(request.rows, truncate=False)


def _job(name: str) -> Callable[..., DataFrame]:
    jobs = discover_jobs()
    if name not in jobs:
        raise argparse.ArgumentTypeError(
            f"no job is called {name!r}; see `dialmart list`"
        )
    return jobs[name]


def _with_dates(value: object) -> object:
    if isinstance(value, list):
        return tuple(map(_with_dates, value))
    if isinstance(value, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}", value):
        return date.fromisoformat(value)
    return date.today() if value == "today" else value


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--source", required=True, help="folder of the raw tables"
    )
    common_parser.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    common_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )
    common_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )

    parser = argparse.ArgumentParser(
        prog="dialmart", description="A call-centre sales warehouse on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="name every job").set_defaults(command=_list)

    show_parser = subparsers.add_parser("show", help="describe a job and its options")
    show_parser.add_argument("job", type=_job)
    show_parser.set_defaults(command=_show)

    run_parser = subparsers.add_parser(
        "run",
        parents=[common_parser],
        help="run a job and print the start of its result",
    )
    run_parser.add_argument("job", type=_job)
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=parse_option,
        metavar="NAME=VALUE",
        help="a job option or a rule",
    )
    run_parser.add_argument(
        "--save-as", metavar="TABLE", help="also store the whole result as this table"
    )
    run_parser.set_defaults(command=_run)

    sql_parser = subparsers.add_parser(
        "sql",
        parents=[common_parser],
        help="query the raw and the stored tables by name",
    )
    sql_parser.add_argument("statement")
    sql_parser.set_defaults(command=_sql)
    return parser
