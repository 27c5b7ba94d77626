"""Build the dashboard views for any number of filter states at once.

A *selection* is a list of tickers and an inclusive date range. Null and duplicate tickers are ignored. A range with
a missing bound or reversed bounds matches no rows, producing empty views rather than errors.

Each view accepts the ``selections`` table or ``Filters``. Financial views accept the financials table or
``PreparedFinancials``; a job that builds several views should prepare these inputs once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    date_format,
    explode,
    lead,
    lit,
    size,
    sort_array,
    struct,
    unix_date,
    when,
    year,
    zeroifnull,
)

from ledgertape.defaults import CORE_METRICS, NET_INCOME
from ledgertape.operators import fundamentals
from ledgertape.operators.fundamentals import ROWS_PER_MEMBER, PreparedFinancials
from ledgertape.operators.prices import price_date_bounds_column
from ledgertape.scaling.ranges import DECADE_BIN_DAYS, YEAR_BIN_DAYS, range_join
from ledgertape.scaling.skew import (
    HotKeys,
    detect_hot_keys,
    detect_hot_keys_per_frame,
    join_by_ticker,
    salted_join,
)
from ledgertape.sources.schemas import create_literal_table

NO_LEADER = "N/A"
NET_INCOME_LABEL = "Net income"
_FILTER_STATE_COLUMNS = ("selection_id", "range_start", "range_end")


@dataclass(frozen=True)
class Filters:
    """Normalized selections: ``states`` has each date range and ``n_tickers``; ``members`` has the exploded tickers."""

    states: DataFrame
    members: DataFrame

    @classmethod
    def of(cls, selections: DataFrame | Filters) -> Filters:
        if isinstance(selections, Filters):
            return selections
        tickers = array_distinct(array_compact("tickers"))
        states = selections.select(
            *_FILTER_STATE_COLUMNS,
            zeroifnull(array_size(tickers)).cast("bigint").alias("n_tickers"),
        )
        return cls(
            states,
            selections.select(*_FILTER_STATE_COLUMNS, explode(tickers).alias("ticker")),
        )

    @classmethod
    def all_companies(
        cls, companies: DataFrame, start: date | None, end: date | None
    ) -> Filters:
        """Build one selection of all listed companies. Tickers stay as rows to avoid an unbounded array."""
        state = {"selection_id": lit(1).cast("bigint")}
        state |= {
            "range_start": lit(start).cast("date"),
            "range_end": lit(end).cast("date"),
        }
        tickers = companies.select("ticker").dropna().distinct()
        return cls(
            tickers.agg(count("*").alias("n_tickers")).withColumns(state),
            tickers.withColumns(state),
        )


Selections = DataFrame | Filters
Financials = DataFrame | PreparedFinancials


def single_selection(
    spark: SparkSession, tickers: Sequence[str], start: date | None, end: date | None
) -> DataFrame:
    """Create a one-row ``selections`` table for querying a single filter state."""
    return create_literal_table(spark, "selections", [(1, list(tickers), start, end)])


def list_companies(companies: DataFrame, tickers: DataFrame | None = None) -> DataFrame:
    """Return the selectable companies, optionally restricted to ``tickers``."""
    listed = companies.select("ticker", "company_name", "sector")
    return (
        listed
        if tickers is None
        else join_by_ticker(listed, tickers.select("ticker").distinct(), "left_semi")
    )


def filter_options(companies: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the filter options: every company, with the default date range."""
    listed = list_companies(companies)
    return listed.withColumn("stored", price_date_bounds_column(prices)).select(
        *listed.columns, "stored.*"
    )


def summary_cards(
    selections: Selections, financials: Financials, as_of: date
) -> DataFrame:
    """Build the summary cards. Top tickers are ranked by their all-time best period, ignoring the date range."""
    filters, prepared = _prepare_inputs(selections, financials)
    metrics = _with_ranking_key(prepared.growth(), "growth_pct").unionByName(
        _with_ranking_key(
            fundamentals.top_margin_candidates(prepared.rows, 1), "margin_pct"
        )
    )
    best_per_ticker = metrics.groupBy("ticker").agg(
        *(
            F.min(when(col("card") == card, col("standing"))).alias(card)
            for card in ("growth_pct", "margin_pct")
        )
    )
    top_tickers = (
        salted_join(
            filters.members, best_per_ticker, ["ticker"], left_hot=prepared.popular
        )
        .groupBy("selection_id")
        .agg(
            F.min("growth_pct")["ticker"].alias("growth"),
            F.min("margin_pct")["ticker"].alias("margin"),
        )
    )
    return filters.states.join(top_tickers, "selection_id", "left").select(
        "selection_id",
        col("n_tickers").alias("companies_tracked"),
        coalesce("growth", lit(NO_LEADER)).alias("top_growth_ticker"),
        coalesce("margin", lit(NO_LEADER)).alias("top_margin_ticker"),
        date_format(lit(as_of), "MMM dd").alias("refreshed_label"),
    )


def price_history(
    selections: Selections, prices: DataFrame, member_hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return the closing prices for each selection's tickers and date range.

    ``member_hot_keys`` are the tickers that appear in many selections. They are detected if not provided.
    """
    members = Filters.of(selections).members
    closes = prices.select("ticker", "trade_date", "close_price")
    if member_hot_keys is None:
        member_hot_keys, price_hot_keys = detect_hot_keys_per_frame(
            [members, closes], "ticker", [ROWS_PER_MEMBER, 1]
        )
    else:
        price_hot_keys = detect_hot_keys(closes, "ticker")
    return _join_selections(
        members, closes, "trade_date", YEAR_BIN_DAYS, member_hot_keys, price_hot_keys
    )


def events_in_range(selections: Selections, events: DataFrame) -> DataFrame:
    """Return the events within the date range of each selection that has at least one ticker."""
    return _events_within(
        Filters.of(selections).states.filter(col("n_tickers") > 0), events
    )


def event_markers(
    selections: Selections, history: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the event markers for each selection's price chart, skipping selections with no rows in ``history``."""
    states_with_prices = Filters.of(selections).states.join(
        history.select("selection_id").distinct(), "selection_id"
    )
    return _events_within(states_with_prices, events)


def prices_with_events(
    prices: DataFrame, events: DataFrame, companies: DataFrame
) -> DataFrame:
    """Combine the closing prices of all listed companies with events on a single date axis.

    An event date without prices gets its own row, provided it falls within the stored price range and at least
    one listed company has prices.
    """
    chart_date = col("chart_date")
    listed_tickers = companies.select("ticker").distinct()
    labels = sort_array(collect_list("description"))
    markers = events.groupBy(col("event_date").alias("chart_date")).agg(
        count("*").alias("n_events"),
        when(size(labels) > 0, array_join(labels, "; ")).alias("description"),
    )
    closes = prices.withColumnRenamed("trade_date", "chart_date").join(
        markers, "chart_date", "left"
    )
    unmatched_markers = (
        markers.withColumn("chart", _chart_extent(closes, listed_tickers))
        .filter(chart_date.between(col("chart.first_day"), col("chart.last_day")))
        .filter(
            col("chart.has_prices") & ~array_contains("chart.marked_days", chart_date)
        )
    )
    columns = ("chart_date", "ticker", "close_price", "n_events", "description")
    return (
        join_by_ticker(closes.select(*columns), listed_tickers, "left_semi")
        .unionByName(unmatched_markers, allowMissingColumns=True)
        .select(*columns)
        .fillna({"n_events": 0})
    )


def selection_comparison(
    selections: Selections, financials: Financials, companies: DataFrame
) -> DataFrame:
    """Build each selection's comparison table from each company's latest revenue period within the date range."""
    filters, prepared = _prepare_inputs(selections, financials, companies)
    next_end = lead("period_end").over(
        Window.partitionBy("ticker").orderBy("period_end")
    )
    periods = (
        fundamentals.select_revenue_rows(prepared.rows)
        .select(*fundamentals.PERIOD_KEY)
        .distinct()
    )
    is_latest = col("next_end").isNull() | (col("next_end") > col("range_end"))
    latest_periods = (
        salted_join(
            filters.members,
            periods.withColumn("next_end", next_end),
            ["ticker"],
            left_hot=prepared.popular,
        )
        .filter(
            col("period_end").between(col("range_start"), col("range_end")) & is_latest
        )
        .select("selection_id", *fundamentals.PERIOD_KEY)
    )
    return prepared.compare(latest_periods, companies, carry=["selection_id"])


def revenue_growth_by_year(selections: Selections, financials: Financials) -> DataFrame:
    """Return revenue growth within each selection's date range.

    Growth is computed over the full history before filtering, so narrowing the range never changes a value.
    """
    filters, prepared = _prepare_inputs(selections, financials)
    growth = _join_selections(
        filters.members,
        prepared.growth(),
        "period_end",
        DECADE_BIN_DAYS,
        prepared.popular,
        prepared.large,
    )
    return growth.select(
        "selection_id", "ticker", "period_end", _period_year(), "growth_pct"
    )


def revenue_vs_income(selections: Selections, financials: Financials) -> DataFrame:
    """Return revenue and net income within each selection's date range, in long format with chart legend labels."""
    filters, prepared = _prepare_inputs(selections, financials)
    amounts = prepared.rows.filter(col("metric").isin(*CORE_METRICS)).select(
        *fundamentals.PERIOD_KEY, "metric", "amount"
    )
    label = when(col("metric") == NET_INCOME, NET_INCOME_LABEL).otherwise(col("metric"))
    return _join_selections(
        filters.members,
        amounts,
        "period_end",
        DECADE_BIN_DAYS,
        prepared.popular,
        prepared.large,
    ).select(
        "selection_id",
        "ticker",
        "period_end",
        _period_year(),
        label.alias("metric"),
        "amount",
    )


def _prepare_inputs(
    selections: Selections, financials: Financials, companies: DataFrame | None = None
) -> tuple[Filters, PreparedFinancials]:
    filters = Filters.of(selections)
    if isinstance(financials, PreparedFinancials):
        return filters, financials
    return filters, PreparedFinancials.of(financials, companies, filters.members)


def _events_within(states: DataFrame, events: DataFrame) -> DataFrame:
    joined = range_join(
        states,
        events,
        "event_date",
        col("range_start"),
        col("range_end"),
        DECADE_BIN_DAYS,
    )
    return joined.select("selection_id", "event_date", "description")


def _chart_extent(closes: DataFrame, listed_tickers: DataFrame) -> Column:
    """Compute the date bounds, whether listed tickers have prices, and on which event dates, in a single scan."""
    is_listed = col("is_listed").isNotNull()
    extent = struct(
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        bool_or(is_listed).alias("has_prices"),
        collect_set(when(is_listed, col("marked_day"))).alias("marked_days"),
    )
    return (
        closes.groupBy(
            "ticker", when(col("n_events") > 0, col("chart_date")).alias("marked_day")
        )
        .agg(
            F.min("chart_date").alias("first_day"),
            F.max("chart_date").alias("last_day"),
        )
        .join(listed_tickers.withColumn("is_listed", lit(True)), "ticker", "left")
        .agg(extent)
        .scalar()
    )


def _join_selections(
    members: DataFrame,
    df: DataFrame,
    date_col: str,
    bin_days: int,
    left_hot: HotKeys,
    right_hot: HotKeys,
) -> DataFrame:
    """Join selection members to ``df`` on ticker and date range, handling hot tickers on either side."""
    start = col("range_start")
    end = col("range_end")
    joined = range_join(
        members,
        df,
        date_col,
        start,
        end,
        bin_days,
        ["ticker"],
        hot_spans=left_hot,
        hot_points=right_hot,
    )
    return joined.select("selection_id", *df.columns)


def _with_ranking_key(df: DataFrame, value_col: str) -> DataFrame:
    """Build the ``standing`` sort key: value descending (nulls last), then period descending, then ticker ascending."""
    sort_key = struct(
        col(value_col).isNull(), -col(value_col), -unix_date("period_end"), "ticker"
    )
    return df.select("ticker", lit(value_col).alias("card"), sort_key.alias("standing"))


def _period_year() -> Column:
    return year("period_end").alias("period_year")
