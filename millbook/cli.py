"""Command-line interface: `millbook run JOB`, `millbook query NAME`, `millbook stream NAME` and `millbook unused`.

Each command's options are generated from its function's keyword-only parameters, so the two stay in sync.
"""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args, get_type_hints

from pyspark.sql import SparkSession

from millbook.catalog import JOBS, QUERIES, STREAM_INPUTS, STREAMS
from millbook.plans.session import build_session
from millbook.settings import RunContext
from millbook.sources.store import FAILURE, SUCCESS, Store
from millbook.sources.tables import Tables
from millbook.streaming.runner import catch_up, watch_table

log = logging.getLogger(__name__)

_ARG_PARSERS = {str: str, int: int, date: date.fromisoformat}


def _get_keyword_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(function).parameters.values()
        if param.kind == param.KEYWORD_ONLY
    ]


def _add_commands(
    parser: ArgumentParser,
    functions: dict[str, Callable],
    parent_parser: ArgumentParser,
) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, function in functions.items():
        docstring = inspect.getdoc(function)
        command = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0],
            description=docstring,
            parents=[parent_parser],
        )
        command.set_defaults(function=function)
        hints = get_type_hints(function)
        for param in _get_keyword_parameters(function):
            flag = f"--{param.name.replace('_', '-')}"
            hint = hints[param.name]
            arg_type = (get_args(hint) or [hint])[0]
            if arg_type is bool:
                command.add_argument(flag, action="store_true")
            elif param.default is param.empty:
                command.add_argument(flag, type=_ARG_PARSERS[arg_type], required=True)
            else:
                command.add_argument(
                    flag,
                    type=_ARG_PARSERS[arg_type],
                    default=param.default,
                    help="default: %(default)s",
                )


def build_parser() -> ArgumentParser:
    data_parser = ArgumentParser(add_help=False)
    data_parser.add_argument("--data", required=True, help="folder of the input tables")

    store_parser = ArgumentParser(add_help=False, parents=[data_parser])
    store_parser.add_argument(
        "--store",
        required=True,
        help="folder of the tables that jobs and streams write",
    )

    job_parser = ArgumentParser(add_help=False, parents=[store_parser])
    job_parser.add_argument(
        "--run-id", help="give the id of a stopped run to restart it"
    )
    job_parser.add_argument(
        "--run-date", type=date.fromisoformat, help="the business day; default: today"
    )
    job_parser.set_defaults(handler=_run_job)

    query_parser = ArgumentParser(add_help=False, parents=[data_parser])
    query_parser.add_argument(
        "--store",
        help="see the input tables as the jobs of this store have changed them",
    )
    query_parser.add_argument(
        "--save",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    query_parser.set_defaults(handler=_run_query)

    stream_parser = ArgumentParser(add_help=False, parents=[store_parser])
    stream_parser.add_argument(
        "--source", required=True, help="folder in which the stream's files arrive"
    )
    stream_parser.add_argument(
        "--every",
        help="keep running at this interval, as in '1 minute'; default: catch up once",
    )
    stream_parser.add_argument(
        "--max-bytes", type=int, help="most bytes of files in one batch; the rest wait"
    )
    stream_parser.set_defaults(handler=_run_stream)

    parser = ArgumentParser(
        prog="millbook", description="Inventory and cost accounting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="run|query|stream|unused")
    _add_commands(
        subparsers.add_parser("run", help="run a job that changes the store"),
        JOBS,
        job_parser,
    )
    _add_commands(
        subparsers.add_parser("query", help="run a ready-made query or report"),
        QUERIES,
        query_parser,
    )
    _add_commands(
        subparsers.add_parser("stream", help="process files as they arrive"),
        STREAMS,
        stream_parser,
    )
    unused_parser = subparsers.add_parser(
        "unused",
        help="list the replaced and expired folders that housekeeping may clear",
    )
    unused_parser.add_argument(
        "--store",
        required=True,
        help="folder of the tables that jobs and streams write",
    )
    unused_parser.set_defaults(handler=_list_unused, function=Store.unused_folders)
    return parser


def _run_job(
    spark: SparkSession, arguments: Namespace, options: dict[str, object]
) -> int:
    store = Store(spark, arguments.store)
    tables = Tables(spark, arguments.data)
    result = store.execute(
        arguments.function,
        tables,
        RunContext.of(arguments.run_id, arguments.run_date),
        **options,
    )
    print(
        json.dumps(
            {
                "run_id": result.run_id,
                "return_code": result.return_code,
                **result.counts,
            }
        )
    )
    return result.return_code


def _run_query(
    spark: SparkSession, arguments: Namespace, options: dict[str, object]
) -> int:
    tables = Tables(spark, arguments.data)
    if arguments.store:
        store = Store(spark, arguments.store)
        if not store.version:
            raise FileNotFoundError(f"No job has written to {arguments.store}")
        tables = store.current(tables)
    result_df = arguments.function(spark, tables, **options)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(truncate=40)
    return SUCCESS


def _run_stream(
    spark: SparkSession, arguments: Namespace, options: dict[str, object]
) -> int:
    store = Store(spark, arguments.store)
    tables = Tables(spark, arguments.data)
    if source_table := STREAM_INPUTS[arguments.function]:
        stream_df = watch_table(
            spark, source_table, arguments.source, arguments.max_bytes
        )
        writer = arguments.function(stream_df, store, tables, **options)
    else:
        writer = arguments.function(
            arguments.source, store, tables, arguments.max_bytes, **options
        )
    if arguments.every:
        writer.trigger(processingTime=arguments.every).start().awaitTermination()
    else:
        catch_up(writer)
    return SUCCESS


def _list_unused(
    spark: SparkSession, arguments: Namespace, options: dict[str, object]
) -> int:
    for folder in arguments.function(Store(spark, arguments.store), **options):
        print(folder)
    return SUCCESS


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return its exit code: 0 on success, 1 if a job rejected rows, and 2 on failure."""
    arguments = build_parser().parse_args(argv)
    options = {
        param.name: getattr(arguments, param.name)
        for param in _get_keyword_parameters(arguments.function)
    }
    try:
        return arguments.handler(
            SparkSession.getActiveSession() or build_session(), arguments, options
        )
    except Exception:
        log.exception("%s failed", arguments.function.__name__)
        return FAILURE
