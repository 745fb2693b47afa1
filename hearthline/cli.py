"""Command-line interface to list, describe and run jobs, and to show the paths of published tables."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthline.catalog import JOBS
from hearthline.codebook import YEAR
from hearthline.functions.columns import identifier
from hearthline.session import build_session
from hearthline.sources.published import is_published, publish, list_published_tables

_LOG = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hearthline").setLevel(logging.INFO)
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.handler is _run_job:
        valid_options = _get_job_options(arguments.job)
        if unknown_options := sorted(set(dict(arguments.set)) - set(valid_options)):
            valid_names = ", ".join(valid_options) or "none"
            parser.error(
                f"{arguments.job} has no option {', '.join(unknown_options)}; it takes: {valid_names}"
            )
    arguments.handler(arguments)


def _list_jobs(arguments: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:<36}{inspect.getdoc(job).splitlines()[0]}")


def _describe_job(arguments: argparse.Namespace) -> None:
    print(inspect.getdoc(JOBS[arguments.job]))
    if options := _get_job_options(arguments.job):
        print("\nOptions and their defaults:")
        for name, default in options.items():
            print(f"  {name} = {default}")


def _run_job(arguments: argparse.Namespace) -> None:
    options = dict(arguments.set)
    if arguments.out and "out" in _get_job_options(arguments.job):
        options["out"] = arguments.out
    spark = build_session(arguments.master)
    spark.sparkContext.setJobDescription(arguments.job)
    start_time = time.monotonic()
    result_df = JOBS[arguments.job](spark, arguments.data_dir, **options)
    if arguments.out and not is_published(result_df):
        result_df = publish(result_df, arguments.out, f"results/{arguments.job}")
    _sort_for_report(result_df).show(arguments.show, truncate=False)
    _LOG.info("%s took %.1f seconds", arguments.job, time.monotonic() - start_time)


def _list_tables(arguments: argparse.Namespace) -> None:
    for name, table in list_published_tables(
        build_session(arguments.master), arguments.out
    ).items():
        for path in table.superseded() if arguments.superseded else table.paths():
            print(f"{name}\t{path}")


def _build_parser() -> argparse.ArgumentParser:
    job_parser = argparse.ArgumentParser(add_help=False)
    spark_parser = argparse.ArgumentParser(add_help=False)
    job_parser.add_argument("job", choices=JOBS, metavar="JOB")
    spark_parser.add_argument(
        "--master", help="the Spark master, if spark-submit doesn't set it"
    )

    parser = argparse.ArgumentParser(prog="hearthline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(handler=_list_jobs)
    subparsers.add_parser(
        "describe", parents=[job_parser], help="explain a job"
    ).set_defaults(handler=_describe_job)

    run_parser = subparsers.add_parser(
        "run", parents=[job_parser, spark_parser], help="run a job"
    )
    run_parser.add_argument(
        "data_dir",
        metavar="DATA_DIR",
        help="the folder with the input tables or raw files",
    )
    run_parser.add_argument(
        "--out",
        help="the folder for the job's tables; any other result goes to results/JOB in it",
    )
    run_parser.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the job",
    )
    run_parser.add_argument(
        "--show",
        type=int,
        default=25,
        metavar="ROWS",
        help="how many rows of the result to print",
    )
    run_parser.set_defaults(handler=_run_job)

    tables_parser = subparsers.add_parser(
        "tables",
        parents=[spark_parser],
        help="show the folders of the published tables",
    )
    tables_parser.add_argument(
        "out", metavar="OUT", help="a folder that jobs have written to"
    )
    tables_parser.add_argument(
        "--superseded",
        action="store_true",
        help="show the folders that are no longer read instead",
    )
    tables_parser.set_defaults(handler=_list_tables)
    return parser


def _sort_for_report(df: DataFrame) -> DataFrame:
    """Sort by year and ``row_no``, if present, then by the remaining columns, with nulls last."""
    sort_columns = dict.fromkeys(
        [*(name for name in (YEAR, "row_no") if name in df.columns), *df.columns]
    )
    return df.orderBy(*(df[identifier(name)].asc_nulls_last() for name in sort_columns))


def _get_job_options(job_name: str) -> dict[str, object]:
    """Return a job's parameters and their defaults, excluding the session and data directory."""
    parameters = list(inspect.signature(JOBS[job_name]).parameters.values())
    return {parameter.name: parameter.default for parameter in parameters[2:]}


def _parse_option(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to a plain string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
