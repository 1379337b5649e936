"""Run a job on raw files, or a query on the tables in a data directory.

Each command maps to a library function. Required parameters become positional arguments,
parameters with defaults become options, and the docstring becomes the help text.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from crawlsight.plans.catalog import history, upkeep
from crawlsight.plans.indexing import fields, profiles
from crawlsight.plans.loading import data_folder, files, incremental, retention
from crawlsight.plans.questions import reports
from crawlsight.plans.traffic import releases
from crawlsight.queries import all_queries
from crawlsight.session import create_session
from crawlsight.sources.stored_table import StoredTable, read_table
from crawlsight.streaming import follow


def compact(spark: SparkSession, table_dir: str) -> None:
    """Compact a stored table's small files and print the subdirectories it no longer uses."""
    print(*StoredTable(spark, table_dir).compact().unused_paths(), sep="\n")


JOBS = {
    "answers": reports.write_answers,
    "log-profile": reports.write_log_profile,
    "client-report": reports.write_client_report,
    "catalog-report": reports.write_catalog_report,
    "release-report": releases.write_release_report,
    "import": data_folder.import_files,
    "load-logs": files.load_log_files,
    "load-sound-files": files.load_sound_files,
    "append-logs": incremental.append_log_files,
    "count-repos": incremental.count_log_files,
    "expire-records": retention.expire_records,
    "load-catalog": upkeep.load_catalog_files,
    "merge-catalog": upkeep.merge_catalog_export,
    "record-catalog": history.record_catalog_export,
    "index": fields.index_log_files,
    "add-to-index": fields.add_to_index,
    "look-up": fields.look_up,
    "count-indexed-repos": fields.count_indexed_repos,
    "index-for-profiles": profiles.index_for_profiles,
    "profiles": profiles.write_profiles,
    "follow-logs": follow.follow_logs,
    "follow-records": follow.follow_records,
    "compact": compact,
    "show": read_table,
}

_CONVERTERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command line and run the selected log job or query."""
    run_command(build_parser().parse_args(argv), spark)


def run_command(args: argparse.Namespace, spark: SparkSession | None) -> None:
    """Call the selected function and print any result, or export it as plain Parquet."""
    options = vars(args)
    function, export_dir, n_rows, master = map(
        options.pop, ("function", "export", "rows", "master")
    )
    result = function(spark or create_session(master), **options)
    if result is None:
        return
    if export_dir:
        result.write.parquet(export_dir)
    else:
        result.show(n_rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, with one subcommand per job and all queries nested under ``query``."""
    parser = argparse.ArgumentParser(
        prog="crawlsight", description=__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        add_command(subparsers, name, job)
    query_parser = subparsers.add_parser(
        "query", help="Run a query over the tables of a data folder."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="QUERY")
    for name, function in all_queries().items():
        add_command(query_subparsers, name, function)
    return parser


def add_command(subparsers: argparse.Action, name: str, function: Callable) -> None:
    """Register a function as a subcommand. Its first parameter must be the Spark session."""
    description = inspect.getdoc(function).replace("``", "")
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(function=function)
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        _add_argument(parser, parameter)
    common = parser.add_argument_group("options of every command")
    common.add_argument(
        "--export", metavar="DIR", help="write the result to a new Parquet folder"
    )
    common.add_argument(
        "--rows", type=int, default=20, help="how many rows to print otherwise"
    )
    common.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=_CONVERTERS.get(arg_type, arg_type))
        return
    flag = "--" + parameter.name.replace("_", "-")
    kwargs = {"type": _CONVERTERS.get(arg_type, arg_type)}
    if get_origin(parameter.annotation) is Sequence:
        kwargs["nargs"] = "+"
    if arg_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    parser.add_argument(
        flag, default=parameter.default, help="default: %(default)s", **kwargs
    )
