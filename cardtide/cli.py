"""Command-line interface for scheduled loads, refreshes and streams, and for ad hoc queries.

The exit status is 0 if all jobs succeed, 1 if any job fails, and 2 for invalid arguments.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
import typing
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date
from functools import partial
from types import NoneType, UnionType

from pyspark.sql import SparkSession

from cardtide import plans
from cardtide.loads.archive import load_archive
from cardtide.loads.cards import GRADED_JOBS, load_catalog, load_graded, load_rates
from cardtide.loads.change_log import load_by_day
from cardtide.loads.history import load_history
from cardtide.loads.interest import load_market_interest, load_term_interest
from cardtide.loads.listings import load_listings, refresh_marketplace
from cardtide.loads.publishing import publish
from cardtide.loads.quarantine import quarantine_responses
from cardtide.loads.refresh import Refresh
from cardtide.loads.reports import JobReport
from cardtide.plans.dashboard import REPORTS
from cardtide.session import build_session
from cardtide.sources import Folder, Store, Tables, open_tables
from cardtide.sources.folder import FILE_FORMATS, write_files
from cardtide.sources.increments import RunScopedSource
from cardtide.streaming import alerts, board, ingest, monitors
from cardtide.tables import FEED_RESPONSES, GRADE_PRICES, INTEREST_FRAMES, STORED_TABLES

LOAD_JOBS = {
    "catalog": load_catalog,
    **{job: partial(load_graded, jobs=[job]) for job in GRADED_JOBS},
    "terms": load_term_interest,
    "market": load_market_interest,
    "listings": load_listings,
    "marketplace": refresh_marketplace,
    "rates": load_rates,
    "days": load_by_day,
    "archive": load_archive,
    "history": load_history,
}

# Stream name -> (source table, stream function). Ingest streams also need the watchlists.
INGEST_STREAMS = {
    "catalog": (FEED_RESPONSES, ingest.stream_catalog),
    "graded": (FEED_RESPONSES, ingest.stream_graded),
    "board": (FEED_RESPONSES, board.stream_board),
    "interest": (INTEREST_FRAMES, ingest.stream_interest),
}
MONITORING_STREAMS = {
    "health": (FEED_RESPONSES, monitors.stream_health),
    "progress": (FEED_RESPONSES, monitors.stream_progress),
    "alerts": (GRADE_PRICES, alerts.stream_alerts),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cardtide").setLevel(logging.INFO)

    try:
        reports = args.run(spark or build_session(args.master), args) or []
    except (FileNotFoundError, ValueError) as error:
        print(f"cardtide: {error}", file=sys.stderr)
        return 2
    for report in reports:
        print(json.dumps(asdict(report)))
    return 0 if all(report.succeeded for report in reports) else 1


def _run_load(spark: SparkSession, args: argparse.Namespace) -> list[JobReport]:
    if args.sets and args.job != "sets":
        raise ValueError("--sets goes with the job sets")
    options = {"sets": args.sets} if args.sets else {}
    return LOAD_JOBS[args.job](*_places(spark, args), **options)


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> list[JobReport]:
    refresh = Refresh(*_places(spark, args), args.full)
    reports = refresh.run()
    refresh.changes().show(truncate=False)
    if args.publish and not any(report.error for report in reports):
        reports += publish(refresh.store, args.publish, REPORTS)
    return reports


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    landing = Folder(spark, args.landing)
    store = _store(spark, args)
    table, stream_fn = {**INGEST_STREAMS, **MONITORING_STREAMS}[args.stream]
    if args.stream == "alerts" and not landing.has(table):
        alerts.alert_on_stored_prices(store)
        return
    stream_df = landing.read_stream(table, args.files_per_batch)
    if args.stream in INGEST_STREAMS:
        stream_fn(stream_df, landing, store)
    else:
        stream_fn(stream_df, store)


def _run_validate(spark: SparkSession, args: argparse.Namespace) -> None:
    responses = quarantine_responses(Folder(spark, args.landing), args.output)
    responses.groupBy("feed", "outcome").count().orderBy("feed", "outcome").show(100)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {name: getattr(args, name) for name in _get_query_defaults(args.query)}
    result_df = args.query(
        spark, open_tables(spark, args.tables, args.as_of), **options
    )
    if args.write:
        write_files(result_df, args.write, args.format)
    else:
        result_df.show(args.show, truncate=False)


def _list_unused_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    store = Store(spark, args.store)
    for table in STORED_TABLES.values():
        for folder in store.superseded(table):
            print(folder)


def _store(spark: SparkSession, args: argparse.Namespace) -> Store:
    if args.bucket_mb < 0:
        raise ValueError("--bucket-mb must not be negative")
    return Store.open(spark, args.store, args.seed, args.bucket_mb * 2**20)


def _places(spark: SparkSession, args: argparse.Namespace) -> tuple[Tables, Store]:
    landing = Folder(spark, args.landing)
    store = _store(spark, args)
    return (
        RunScopedSource.fetched_since(landing, args.since) if args.since else landing
    ), store


def _build_parser() -> argparse.ArgumentParser:
    read_options = argparse.ArgumentParser(add_help=False)
    read_options.add_argument(
        "--landing", required=True, help="folder of landed data and watchlists"
    )
    write_options = argparse.ArgumentParser(add_help=False, parents=[read_options])
    write_options.add_argument(
        "--store", required=True, help="store to write; started if it is new"
    )
    write_options.add_argument(
        "--seed", help="folder of existing tables for a new store to rest on"
    )
    write_options.add_argument(
        "--bucket-mb", type=int, default=0, help="the unit that a write rewrites"
    )
    load_options = argparse.ArgumentParser(add_help=False, parents=[write_options])
    load_options.add_argument(
        "--since", type=date.fromisoformat, help="skip runs that ended earlier"
    )

    parser = argparse.ArgumentParser(prog="cardtide", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default, what spark-submit says"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, help_text: str, *parents: argparse.ArgumentParser
    ):
        subparser = commands.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    load = add_command("load", _run_load, "run one load", load_options)
    load.add_argument("job", choices=LOAD_JOBS)
    load.add_argument(
        "--sets", nargs="+", help="the sets to load; by default, all that landed"
    )

    refresh = add_command(
        "refresh", _run_refresh, "run all card and interest loads", load_options
    )
    refresh.add_argument(
        "--full", action="store_true", help="also reload unchanged files"
    )
    refresh.add_argument(
        "--publish", help="folder in which to publish the dashboard's reports"
    )

    stream = add_command(
        "stream",
        _run_stream,
        "process the files that landed since last time",
        write_options,
    )
    stream.add_argument("stream", choices=[*INGEST_STREAMS, *MONITORING_STREAMS])
    stream.add_argument(
        "--files-per-batch", type=int, help="by default, all in one batch"
    )

    validate = add_command(
        "validate", _run_validate, "set unusable responses aside", read_options
    )
    validate.add_argument(
        "--output", required=True, help="new folder for the sorted responses"
    )

    unused = add_command(
        "unused", _list_unused_folders, "list the folders that a store no longer reads"
    )
    unused.add_argument(
        "--store", required=True, help="store to look at; nothing is removed"
    )

    query = add_command("query", _run_query, "run a query")
    queries = query.add_subparsers(required=True, metavar="name")
    for name, query_fn in plans.get_queries_by_name().items():
        _add_query_arguments(
            queries.add_parser(name, **_get_help_kwargs(query_fn)), query_fn
        )
    return parser


def _get_help_kwargs(query_fn: Callable) -> dict[str, str]:
    docstring = inspect.getdoc(query_fn)
    return {
        "help": docstring.splitlines()[0].replace("%", "%%"),
        "description": docstring,
    }


def _add_query_arguments(parser: argparse.ArgumentParser, query_fn: Callable) -> None:
    """Add the common query options, plus one option per query parameter that has a default."""
    parser.set_defaults(query=query_fn)
    parser.add_argument(
        "--tables", required=True, help="a store, or a folder of table files"
    )
    parser.add_argument(
        "--as-of", type=date.fromisoformat, help="ignore later captures"
    )
    parser.add_argument("--show", type=int, default=50, help="rows to print")
    parser.add_argument(
        "--write", help="new folder for all rows, instead of printing some"
    )
    parser.add_argument("--format", choices=FILE_FORMATS, default="parquet")

    type_hints = typing.get_type_hints(query_fn)
    for name, default in _get_query_defaults(query_fn).items():
        flag = "--" + name.replace("_", "-")
        argument_kwargs = _get_argument_kwargs(type_hints[name])
        parser.add_argument(
            flag, default=default, help=f"default: {default}", **argument_kwargs
        )


def _get_query_defaults(query_fn: Callable) -> dict[str, object]:
    parameters = inspect.signature(query_fn).parameters.values()
    return {p.name: p.default for p in parameters if p.default is not p.empty}


def _get_argument_kwargs(type_hint: object) -> dict[str, object]:
    """Return the ``add_argument`` keyword arguments for parsing a value of the given type."""
    if isinstance(type_hint, UnionType):
        (type_hint,) = set(typing.get_args(type_hint)) - {NoneType}
    if typing.get_origin(type_hint) is Sequence:
        return {"nargs": "+", "type": typing.get_args(type_hint)[0]}
    if type_hint is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": date.fromisoformat if type_hint is date else type_hint}
