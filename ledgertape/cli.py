"""Command-line interface with one subcommand per job, for use with a scheduler or spark-submit."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertape.defaults import BACKFILL_END, EVENT_WINDOW, HISTORY_START
from ledgertape.functions.identifiers import filter_by_tickers
from ledgertape.jobs import onboarding, publish, refresh, repair
from ledgertape.jobs.inputs import Sources
from ledgertape.operators.events import requested_returns
from ledgertape.plans.catalog import get_named_queries
from ledgertape.session import build_session
from ledgertape.sources.schemas import MANAGED_TABLES
from ledgertape.sources.store import Store
from ledgertape.streaming import event_returns, loads, monitors
from ledgertape.streaming.landing import LandingZone

Arguments = argparse.Namespace
Command = Callable[[Store, Arguments], None]


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(f"ledgertape {args.command}", args.master)
    try:
        args.run(Store(spark, args.store), args)
    except FileNotFoundError as exc:
        raise SystemExit(f"ledgertape: {exc}") from exc


def _refresh(store: Store, args: Arguments) -> None:
    """Append new prices and financials; builds the store if it is empty."""
    refresh.run_refresh(_build_sources(store, args), store, args.as_of).show()


def _failures(store: Store, args: Arguments) -> None:
    """Show why tickers failed in the refresh for the as-of date."""
    _write_or_show(refresh.read_logged_failures(store, args.as_of), args)


def _onboard(store: Store, args: Arguments) -> None:
    """Load newly tracked companies and suggest tags for those without revenue."""
    _write_or_show(
        onboarding.onboard_companies(_build_sources(store, args), store, args.as_of),
        args,
    )


def _backfill_prices(store: Store, args: Arguments) -> None:
    """Backfill missing price bars for a historical date range."""
    print(
        f"{repair.backfill_prices(_build_sources(store, args), store, args.start, args.end).count()} rows appended"
    )


def _backfill_financials(store: Store, args: Arguments) -> None:
    """Backfill all missing annual periods."""
    print(
        f"{repair.backfill_financials(_build_sources(store, args), store).count()} rows appended"
    )


def _load_foreign(store: Store, args: Arguments) -> None:
    """Load the annual periods of foreign issuers into their own table."""
    print(
        f"{repair.load_foreign_financials(_build_sources(store, args), store).count()} rows loaded"
    )


def _correct_prices(store: Store, args: Arguments) -> None:
    """Upsert the provider's latest price bars, rewriting only the affected partitions."""
    print(
        f"{repair.upsert_price_corrections(_build_sources(store, args), store, args.as_of).count()} bars corrected"
    )


def _repair_financials(store: Store, args: Arguments) -> None:
    """Deduplicate repeated or overlapping periods and quarantine the removed rows."""
    print(
        f"{repair.repair_financials(store).agg(F.sum('n_removed')).first()[0] or 0} rows quarantined"
    )


def _compact(store: Store, args: Arguments) -> None:
    """Compact a table into one batch and print the unused batch directories."""
    store.compact(args.table)
    print(*store.unused_batches(args.table), sep="\n")


def _publish(store: Store, args: Arguments) -> None:
    """Write the dashboard views for every saved selection, or for the default filters."""
    if args.default:
        publish.publish_default_dashboard(store, args.out, args.as_of)
    else:
        publish.publish_dashboard(store, store.read("selections"), args.out, args.as_of)


def _view(store: Store, args: Arguments) -> None:
    """Show one dashboard view, optionally filtered by ticker and date range."""
    _write_or_show(
        publish.build_live_view(
            store, args.name, args.tickers, args.start, args.end, args.as_of
        ),
        args,
    )


def _event_return(store: Store, args: Arguments) -> None:
    """Show returns for the given tickers around an event date."""
    request_rows = [(ticker, args.date, args.window) for ticker in args.tickers]
    requests = store.spark.createDataFrame(
        request_rows, "ticker STRING, event_date DATE, window_rows INT"
    )
    _write_or_show(
        requested_returns(
            filter_by_tickers(store.read("stock_prices"), args.tickers), requests
        ),
        args,
    )


def _stream(store: Store, args: Arguments) -> None:
    """Run a streaming query over a landing directory."""
    landing = LandingZone(
        args.landing,
        args.checkpoint,
        args.interval,
        args.files_per_batch,
        args.provider_files,
    )
    sources = _build_sources(store, args)
    stream_factories = {
        "prices": lambda: loads.stream_prices(
            landing, store, sources, None if args.interval else args.as_of
        ),
        "financials": lambda: loads.stream_financials(landing, store, sources),
        "marks": lambda: monitors.stream_price_marks(landing, store),
        "deliveries": lambda: monitors.stream_delivery_log(landing, store),
        "event-returns": lambda: event_returns.stream_event_returns(
            landing, store, store.read("policy_events")
        ),
    }
    stream_factories[args.name]().awaitTermination()


def _query(store: Store, args: Arguments) -> None:
    """Run a named query without modifying the store."""
    query = get_named_queries()[args.name]
    query_kwargs = (
        {"as_of": args.as_of} if "as_of" in inspect.signature(query).parameters else {}
    )
    _write_or_show(query(store.spark, store.root, **query_kwargs), args)


def _build_sources(store: Store, args: Arguments) -> Sources:
    landing_store = Store(store.spark, args.sources) if args.sources else store
    return Sources(
        landing_store, args.price_files, args.fact_files, args.directory_files
    )


def _write_or_show(result: DataFrame, args: Arguments) -> None:
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--store", required=True, help="folder of the stored tables")
    common.add_argument(
        "--as-of", type=date.fromisoformat, default=date.today(), help="default: today"
    )
    common.add_argument("--master", help="Spark master, unless spark-submit names one")

    inputs = argparse.ArgumentParser(add_help=False)
    inputs.add_argument(
        "--sources",
        help="folder of the landed tables and the watchlist (default: the store)",
    )
    inputs.add_argument(
        "--price-files",
        help="folder of the provider's CSV files, in place of price_feed",
    )
    inputs.add_argument(
        "--fact-files", help="folder of CIK*.json files, in place of fact_documents"
    )
    inputs.add_argument(
        "--directory-files", help="the regulator's JSON, in place of ticker_directory"
    )

    output = argparse.ArgumentParser(add_help=False)
    output.add_argument("--out", help="new folder for the whole result as Parquet")
    output.add_argument(
        "--rows", type=int, default=20, help="rows to print if there is no --out"
    )

    parser = argparse.ArgumentParser(
        prog="ledgertape", description="Company filings and stock prices on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=[common, *parents],
        )
        command.set_defaults(run=handler)
        return command

    add_command("refresh", _refresh, inputs)
    add_command("failures", _failures, output)
    add_command("onboard", _onboard, inputs, output)
    backfill_parser = add_command("backfill-prices", _backfill_prices, inputs)
    backfill_parser.add_argument(
        "--start",
        type=date.fromisoformat,
        default=HISTORY_START,
        help="first day to load",
    )
    backfill_parser.add_argument(
        "--end",
        type=date.fromisoformat,
        default=BACKFILL_END,
        help="first day not to load",
    )
    add_command("backfill-financials", _backfill_financials, inputs)
    add_command("load-foreign", _load_foreign, inputs)
    add_command("correct-prices", _correct_prices, inputs)
    add_command("repair-financials", _repair_financials)
    add_command("compact", _compact).add_argument("table", choices=MANAGED_TABLES)
    publish_parser = add_command("publish", _publish)
    publish_parser.add_argument("--out", required=True, help="new folder for the views")
    publish_parser.add_argument(
        "--default",
        action="store_true",
        help="all companies and days, not the saved selections",
    )
    view_parser = add_command("view", _view, output)
    view_parser.add_argument("name", choices=publish.VIEW_SORT_KEYS)
    view_parser.add_argument("--tickers", nargs="+", help="default: all companies")
    view_parser.add_argument(
        "--start",
        type=date.fromisoformat,
        help="first day to show (default: the first stored)",
    )
    view_parser.add_argument(
        "--end",
        type=date.fromisoformat,
        help="last day to show (default: the last stored)",
    )
    event_return_parser = add_command("event-return", _event_return, output)
    event_return_parser.add_argument("--tickers", nargs="+", required=True)
    event_return_parser.add_argument("--date", type=date.fromisoformat, required=True)
    event_return_parser.add_argument(
        "--window", type=int, default=EVENT_WINDOW, help="trading days on each side"
    )
    stream_parser = add_command("stream", _stream, inputs)
    stream_parser.add_argument(
        "name", choices=["prices", "financials", "marks", "deliveries", "event-returns"]
    )
    stream_parser.add_argument(
        "--landing", required=True, help="folder in which the files land"
    )
    stream_parser.add_argument(
        "--checkpoint",
        required=True,
        help="folder in which this stream keeps its progress",
    )
    stream_parser.add_argument(
        "--interval",
        help='keep running and look for files this often, e.g. "5 minutes"',
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--provider-files",
        action="store_true",
        help="the files are CSV or JSON, not Parquet",
    )
    add_command("query", _query, output).add_argument(
        "name", choices=get_named_queries(), metavar="name"
    )
    subparsers.add_parser("list", help="List the named queries.")
    return parser
