"""Serve dashboard views, either precomputed for saved selections or default filters, or computed on demand."""

import posixpath
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    lit,
)

from ledgertape.functions.identifiers import filter_by_tickers
from ledgertape.operators import dashboard
from ledgertape.operators.dashboard import Filters, Financials
from ledgertape.operators.fundamentals import PreparedFinancials
from ledgertape.operators.prices import get_price_date_bounds
from ledgertape.scaling.threads import run_concurrently
from ledgertape.sources.store import Store

# Sort keys for each view. A leading minus sign means descending.
VIEW_SORT_KEYS = {
    "summary_cards": (),
    "price_history": ("trade_date", "ticker"),
    "event_markers": ("event_date",),
    "selection_comparison": ("-revenue_growth_pct", "ticker"),
    "revenue_growth_by_year": ("ticker", "period_end"),
    "revenue_vs_income": ("ticker", "period_end"),
}
# Maps each row count column in the manifest to its view.
MANIFEST_COUNTS = {
    "price_rows": "price_history",
    "event_rows": "event_markers",
    "amount_rows": "revenue_vs_income",
    "growth_rows": "revenue_growth_by_year",
    "comparison_rows": "selection_comparison",
}
# View names used in the default dashboard's manifest.
SHORT_NAMES = {
    "summary_cards": "cards",
    "price_history": "prices",
    "event_markers": "events",
    "selection_comparison": "comparison",
    "revenue_growth_by_year": "growth",
    "revenue_vs_income": "amounts",
}
_TICKER_TABLES = ("stock_prices", "financials", "companies")


def publish_dashboard(
    store: Store, selections: DataFrame, out_dir: str, as_of: date
) -> DataFrame:
    """Write each view as a Parquet table in the new ``out_dir``, and return a manifest of row counts.

    Files are sorted by selection to enable data skipping. The manifest is computed from the written views and is
    written last, so it also serves as a completion marker.
    """
    views = _write_views(store, Filters.of(selections), out_dir, as_of)
    combined_df = selections.select("selection_id", lit("selections").alias("view"))
    for view in MANIFEST_COUNTS.values():
        combined_df = combined_df.union(views[view].select("selection_id", lit(view)))
    count_exprs = (
        count_if(col("view") == view).alias(column)
        for column, view in MANIFEST_COUNTS.items()
    )
    return _write(
        out_dir, "manifest", combined_df.groupBy("selection_id").agg(*count_exprs)
    )


def publish_default_dashboard(store: Store, out_dir: str, as_of: date) -> DataFrame:
    """Write the default views (all companies, all stored dates) and return a manifest with one row per view."""
    start, end = get_price_date_bounds(store.read("stock_prices")).first()
    views = _write_views(
        store,
        Filters.all_companies(store.read("companies"), start, end),
        out_dir,
        as_of,
    )

    def summarize_view(name: str, df: DataFrame) -> DataFrame:
        ticker_count_overrides = {
            "summary_cards": F.sum("companies_tracked"),
            "event_markers": lit(0).cast("bigint"),
        }
        return df.agg(
            lit(SHORT_NAMES[name]).alias("view_name"),
            lit(start).cast("date").alias("range_start"),
            lit(end).cast("date").alias("range_end"),
            count("*").alias("n_rows"),
            ticker_count_overrides.get(name, count_distinct("ticker")).alias(
                "n_tickers"
            ),
        )

    return _write(
        out_dir,
        "manifest",
        reduce(DataFrame.union, map(summarize_view, views, views.values())),
    )


def build_live_view(
    store: Store,
    name: str,
    tickers: Sequence[str] | None,
    start: date | None,
    end: date | None,
    as_of: date,
) -> DataFrame:
    """Build one sorted view for the given filters, defaulting to all tickers and all stored dates.

    The ticker filter is pushed down to the Parquet scans.
    """
    if start is None or end is None:
        min_date, max_date = get_price_date_bounds(store.read("stock_prices")).first()
        start, end = start or min_date, end or max_date
    prices, financials, companies = (
        filter_by_tickers(table, tickers) for table in store.tables(*_TICKER_TABLES)
    )
    if tickers is None:
        filters = Filters.all_companies(companies, start, end)
    else:
        filters = Filters.of(
            dashboard.single_selection(store.spark, tickers, start, end)
        )
    if name == "price_history":
        view = dashboard.price_history(filters, prices)
    elif name == "event_markers":
        view = dashboard.event_markers(
            filters,
            dashboard.price_history(filters, prices),
            store.read("policy_events"),
        )
    else:
        view = _financial_view_builders(filters, financials, companies, as_of)[name]()
    return view.orderBy(*_get_sort_columns(name)).drop("selection_id")


def _write_views(
    store: Store, filters: Filters, out_dir: str, as_of: date
) -> dict[str, DataFrame]:
    """Write all views, running hot key detection once per table and computing growth only once."""
    prices, financials, companies = store.tables(*_TICKER_TABLES)
    prepared_financials = PreparedFinancials.of(financials, companies, filters.members)

    def write_price_views() -> dict[str, DataFrame]:
        history = _write(
            out_dir,
            "price_history",
            dashboard.price_history(filters, prices, prepared_financials.popular),
        )
        markers = dashboard.event_markers(filters, history, store.read("policy_events"))
        return {
            "price_history": history,
            "event_markers": _write(out_dir, "event_markers", markers),
        }

    def write_financial_views() -> dict[str, DataFrame]:
        builders = _financial_view_builders(
            filters, prepared_financials.written_down(), companies, as_of
        )
        write_tasks = (
            partial(lambda name: _write(out_dir, name, builders[name]()), name)
            for name in builders
        )
        return dict(zip(builders, run_concurrently(store.spark, *write_tasks)))

    price_views, financial_views = run_concurrently(
        store.spark, write_price_views, write_financial_views
    )
    return price_views | financial_views


def _financial_view_builders(
    filters: Filters, financials: Financials, companies: DataFrame, as_of: date
) -> dict[str, Callable[[], DataFrame]]:
    """Return a lazy builder for each financial view, since building one may trigger hot key detection."""
    return {
        "summary_cards": lambda: dashboard.summary_cards(filters, financials, as_of),
        "selection_comparison": lambda: dashboard.selection_comparison(
            filters, financials, companies
        ),
        "revenue_growth_by_year": lambda: dashboard.revenue_growth_by_year(
            filters, financials
        ),
        "revenue_vs_income": lambda: dashboard.revenue_vs_income(filters, financials),
    }


def _write(out_dir: str, name: str, df: DataFrame) -> DataFrame:
    path = posixpath.join(out_dir, name)
    (
        df.sortWithinPartitions(*_get_sort_columns(name))
        if "selection_id" in df.columns
        else df
    ).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_sort_columns(view: str) -> list[Column]:
    sort_keys = ("selection_id", *VIEW_SORT_KEYS.get(view, ()))
    return [
        desc_nulls_last(key[1:]) if key.startswith("-") else asc(key)
        for key in sort_keys
    ]
