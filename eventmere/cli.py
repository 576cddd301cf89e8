"""Command-line interface. Each job is a subcommand, with its parameters exposed as options."""

import argparse
import inspect
import json
import logging
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from eventmere import registry
from eventmere.registry import EVENT_JOBS, Modules, Query
from eventmere.results import JobResult, finish_job, log
from eventmere.session import build_session
from eventmere.sources.formats import WRITE_OPTIONS
from eventmere.sources.table import Table


def main(argv: Sequence[str] | None = None, modules: Modules = EVENT_JOBS) -> None:
    """Run one command, show the first rows of its result, and print its report as JSON."""
    parser = build_parser(modules)
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    master = options.pop("master")
    show_limit = options.pop("show")
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = job(
            SparkSession.getActiveSession() or build_session(master), **options
        )
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{error}\n")
    if show_limit:
        result.rows.show(show_limit, truncate=80)
        if result.rejected is not None and not result.rejected.isEmpty():
            print("Rejected:")
            result.rejected.show(show_limit, truncate=80)
    print(json.dumps(result.report))


def build_parser(modules: Modules = EVENT_JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job in ``modules``, plus the ``query`` subcommand."""
    parser = argparse.ArgumentParser(prog="eventmere", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if not given to spark-submit"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, job in sorted(registry.discover_jobs(modules).items()):
        job_parser = _add_command(subparsers, name, job)
        for param in list(inspect.signature(job).parameters.values())[1:]:
            job_parser.add_argument(
                f"--{param.name.replace('_', '-')}", **_argument_options(param)
            )

    query_parser = _add_command(subparsers, "query", _run_query)
    queries = dict(sorted(registry.queries(modules).items()))
    query_parser.set_defaults(queries=queries)
    query_parser.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {inspect.getdoc(query)}" for name, query in queries.items()
    )
    query_parser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    query_parser.add_argument(
        "data_dir", help="the folder that holds <dataset>.parquet"
    )
    query_parser.add_argument("--target", help="store the result as a table here")
    query_parser.add_argument(
        "--format", choices=sorted(WRITE_OPTIONS), default="parquet"
    )
    return parser


def _run_query(
    spark: SparkSession,
    queries: Mapping[str, Query],
    name: str,
    data_dir: str,
    target: str | None,
    format: str,
) -> JobResult:
    """Run a predefined query against a data directory."""
    result_df = queries[name](spark, data_dir)
    if target is None:
        return finish_job(name, result_df)
    table = Table(spark, target, format)
    rows_written = table.replace(result_df).accepted
    return finish_job(name, table.read(), rows=rows_written, folder=table.folders()[0])


def _add_command(
    subparsers: argparse.Action, name: str, job: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(job)
    job_parser = subparsers.add_parser(
        name.replace("_", "-"),
        help=description.splitlines()[0],
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    job_parser.set_defaults(job=job)
    return job_parser


def _argument_options(param: inspect.Parameter) -> dict[str, object]:
    annotation = param.annotation
    default = param.default
    if default is param.empty:
        return {"required": True}
    if annotation is bool:
        return {"action": "store_true"}
    if callable(default):
        return {
            "default": default,
            "type": pkgutil.resolve_name,
            "metavar": "MODULE:FUNCTION",
        }
    if Mapping in map(typing.get_origin, typing.get_args(annotation)):
        return {"type": json.loads, "metavar": "JSON"}
    arg_type = int if int in (annotation, *typing.get_args(annotation)) else str
    return {"default": default, "type": arg_type, "help": "default: %(default)s"}
