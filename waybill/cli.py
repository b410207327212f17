"""Command-line interface. Each command runs one job, typically from a scheduler, and exits with status 1 on failure."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from waybill import tables
from waybill.catalog import INCREMENTAL_TABLES, QUERIES
from waybill.plans.detail.loads import FAILED, load_couriers, load_detail_store
from waybill.plans.detail.quarantine import load_deliveries_with_quarantine
from waybill.plans.end_to_end import run_warehouse
from waybill.plans.marts.ledger import legacy_ledger, monthly_ledger
from waybill.plans.marts.refresh import LedgerResult, refresh_marts
from waybill.plans.staging import fetching
from waybill.plans.staging.flat import reload_deliveries
from waybill.plans.staging.landing import stage_feeds
from waybill.session import build_session
from waybill.sources.feed_client import HttpService, PagingConfig
from waybill.sources.files import FileSystemClient
from waybill.sources.folders import table_path
from waybill.sources.warehouse import Warehouse
from waybill.streaming.batches import DEFAULT_INTERVAL
from waybill.streaming.end_to_end import start_pipeline_stream

_LEDGERS = {"monthly": monthly_ledger, "legacy": legacy_ledger}


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _get_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_session(), args.warehouse)


def _get_existing_warehouse(args: argparse.Namespace) -> Warehouse:
    warehouse = _get_warehouse(args)
    if warehouse.snapshot().version == 0:
        raise SystemExit(
            f"There is no warehouse at {warehouse.root}; start one with init or fetch"
        )
    return warehouse


def _report_marts(result: LedgerResult) -> bool:
    print(
        "Both marts were refreshed"
        if result.is_stored
        else f"The marts were refused: {result.violations}"
    )
    return result.is_stored


def _init(args: argparse.Namespace) -> bool:
    """Initialize a warehouse from the input tables found in a folder."""
    fs = FileSystemClient(_get_session(), args.tables)
    found_tables = [
        table
        for table in tables.INPUT_TABLES
        if fs.names(table_path(args.tables, table))
    ]
    Warehouse.over(_get_session(), args.tables, found_tables, args.warehouse)
    print("Found:", ", ".join(table.name for table in found_tables) or "no tables")
    return bool(found_tables)


def _build_http_service(args: argparse.Namespace) -> HttpService:
    return HttpService(
        args.url,
        json.loads(args.headers.read_text()) if args.headers else {},
        args.sort_by,
    )


def _report_fetches(responses_df: DataFrame) -> bool:
    unread_count = fetching.find_unread_spans(responses_df).count()
    print(
        f"{unread_count} ranges of pages could not be read"
        if unread_count
        else "All pages were read"
    )
    return not unread_count


def _fetch(args: argparse.Namespace) -> bool:
    """Resume recently interrupted fetches, then ingest the feeds into feed_pages."""
    warehouse = _get_warehouse(args)
    service = _build_http_service(args)
    paging = PagingConfig(lanes=args.lanes)
    since = args.as_of - timedelta(minutes=args.resume_minutes)
    if expired_count := fetching.resume_fetches(
        warehouse, service, since, args.as_of, paging
    ):
        print(
            f"{expired_count} unfinished fetches began before {since} and are not resumed; see --resume-minutes"
        )
    selections = fetching.build_scheduled_selections(args.as_of)
    return _report_fetches(
        fetching.fetch_feeds(warehouse, service, selections, args.as_of, paging)
    )


def _reload(args: argparse.Namespace) -> bool:
    """Fetch deliveries for a date range and, if no pages are missing, overwrite that range in flat staging."""
    warehouse = _get_warehouse(args)
    selection = fetching.build_range_selection(args.first_day, args.last_day)
    responses_df = fetching.fetch_feeds(
        warehouse,
        _build_http_service(args),
        [selection],
        args.as_of,
        PagingConfig(lanes=args.lanes),
    )
    return _report_fetches(responses_df) and reload_deliveries(
        warehouse, responses_df, args.first_day, args.last_day
    )


def _stage(args: argparse.Namespace) -> bool:
    """Stage records from completed fetches in the raw logs."""
    print("Records landed:", stage_feeds(_get_existing_warehouse(args)))
    return True


def _load(args: argparse.Namespace) -> bool:
    """Load the raw logs into the courier dimension and the delivery fact table."""
    warehouse = _get_existing_warehouse(args)
    results = (
        [load_couriers(warehouse)] if args.quarantine else load_detail_store(warehouse)
    )
    print(*results, sep="\n")
    if args.quarantine:
        changes = load_deliveries_with_quarantine(warehouse)
        print(f"Deliveries inserted: {changes.inserted}, updated: {changes.updated}")
    return all(result.outcome != FAILED for result in results)


def _marts(args: argparse.Namespace) -> bool:
    """Refresh the courier ledger and the settlement report together."""
    return _report_marts(
        refresh_marts(_get_existing_warehouse(args), args.as_of, _LEDGERS[args.ledger])
    )


def _run(args: argparse.Namespace) -> bool:
    """Run the stage, load and mart refresh steps."""
    result = run_warehouse(_get_existing_warehouse(args), args.as_of)
    print(f"Records landed: {result.records_landed}", *result.loads, sep="\n")
    return result.ledger is not None and _report_marts(result.ledger)


def _follow(args: argparse.Namespace) -> bool:
    """Run the stage, load and mart refresh steps as a stream over incoming fetches, until stopped."""
    start_pipeline_stream(
        _get_existing_warehouse(args), None if args.once else args.every
    ).awaitTermination()
    return True


def _compact(args: argparse.Namespace) -> bool:
    """Compact tables by merging their corrections and small folders, then list the unused folders."""
    warehouse = _get_existing_warehouse(args)
    for table in (
        INCREMENTAL_TABLES[name] for name in args.table or INCREMENTAL_TABLES
    ):
        if warehouse.snapshot().is_scattered(table):
            warehouse.compact(table)
            print(f"Compacted {table.name}")
        for path in (
            *warehouse.unused_folders(table),
            *warehouse.unused_folders(table.corrections),
        ):
            print(f"Unused: {path}")
    return True


def _parse_parameter(text: str, default: object) -> object:
    """Parse a value as the type of its default: an ISO date or timestamp, minutes, a number, or a list of these."""
    if isinstance(default, list | tuple):
        return [_parse_parameter(part, default[0]) for part in text.split(",")]
    if isinstance(default, date):
        return type(default).fromisoformat(text)
    if isinstance(default, timedelta):
        return timedelta(minutes=float(text))
    if callable(default):
        return _LEDGERS[text]
    return type(default)(text) if isinstance(default, int | float) else text


def _query(args: argparse.Namespace) -> bool:
    """Run a built-in query against a folder of input tables or a warehouse, without modifying the warehouse."""
    query = QUERIES[args.name]
    overrides = dict(setting.partition("=")[::2] for setting in args.set)
    defaults = query.__kwdefaults__ or {}
    if unknown_params := overrides.keys() - defaults.keys():
        raise SystemExit(
            f"{args.name} has no parameter {min(unknown_params)}; it has: {', '.join(defaults) or 'none'}"
        )
    source = args.tables or _get_existing_warehouse(args).snapshot()
    result_df = query(
        _get_session(),
        source,
        **{
            name: _parse_parameter(text, defaults[name])
            for name, text in overrides.items()
        },
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()
    return True


def _list(_: argparse.Namespace) -> bool:
    """List the built-in queries."""
    for name, query in QUERIES.items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    return True


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="waybill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    warehouse_opts, tables_opts, feed_opts, as_of_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    warehouse_opts.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    tables_opts.add_argument(
        "--tables", required=True, help="a folder of NAME.parquet input tables"
    )
    feed_opts.add_argument(
        "--url", required=True, help="the base URL of the feed service"
    )
    feed_opts.add_argument(
        "--headers",
        type=Path,
        help="a JSON file of request headers, such as credentials",
    )
    feed_opts.add_argument(
        "--lanes",
        type=int,
        default=PagingConfig.lanes,
        help="how many requests run at a time",
    )
    as_of_opts.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="the time of this run",
    )

    def add_command(
        name: str,
        handler: Callable[[argparse.Namespace], bool],
        *parents: argparse.ArgumentParser,
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("init", _init, warehouse_opts, tables_opts)
    fetch_parser = add_command("fetch", _fetch, warehouse_opts, feed_opts, as_of_opts)
    reload_parser = add_command(
        "reload", _reload, warehouse_opts, feed_opts, as_of_opts
    )
    fetch_parser.add_argument(
        "--resume-minutes",
        type=float,
        default=60,
        help="finish fetches up to this old; offsets shift as a feed grows",
    )
    for command_parser, sort_field in (
        (fetch_parser, "id"),
        (reload_parser, "order_ts"),
    ):
        command_parser.add_argument(
            "--sort-by",
            default=sort_field,
            help=f"the field that the service sorts by (default: {sort_field})",
        )
    for date_arg in ("first_day", "last_day"):
        reload_parser.add_argument(date_arg, type=date.fromisoformat)
    add_command("stage", _stage, warehouse_opts)
    load_parser = add_command("load", _load, warehouse_opts)
    load_parser.add_argument(
        "--quarantine",
        action="store_true",
        help="set aside deliveries that cannot be loaded, and go on",
    )
    add_command("marts", _marts, warehouse_opts, as_of_opts).add_argument(
        "--ledger", choices=_LEDGERS, default="monthly"
    )
    add_command("run", _run, warehouse_opts, as_of_opts)
    follow_parser = add_command("follow", _follow, warehouse_opts)
    follow_parser.add_argument(
        "--every", default=DEFAULT_INTERVAL, help="how often to look for new input"
    )
    follow_parser.add_argument(
        "--once", action="store_true", help="take in what has arrived, and stop"
    )
    compact_parser = add_command("compact", _compact, warehouse_opts)
    compact_parser.add_argument(
        "--table",
        action="append",
        choices=INCREMENTAL_TABLES,
        help="only this table; may be repeated",
    )
    query_parser = add_command("query", _query)
    source_group = query_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--tables", help="a folder of NAME.parquet input tables")
    source_group.add_argument("--warehouse", help="a warehouse's root folder")
    query_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=_parse_parameter.__doc__,
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, the first rows are shown",
    )
    add_command("list", _list)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    args = _build_parser().parse_args(argv)
    return 0 if args.run(args) else 1
