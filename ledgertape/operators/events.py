"""Prices and fundamentals around dated events.

An event's *anchor* is a ticker's first stored row on or after the event date, with no limit on the gap. Windows are
measured in stored rows from the anchor, not calendar days. Each row is first enriched with its lag and lead closes
and the previous row's date; it is then the anchor for the events in ``(previous_date, trade_date]``. Prices are
shuffled once, regardless of the number of events.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    inline,
    lag,
    lead,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    struct,
    upper,
    when,
    year,
)

from ledgertape.defaults import EVENT_WINDOW
from ledgertape.functions.identifiers import filter_by_tickers
from ledgertape.functions.numbers import (
    amount_change_pct,
    amount_share_pct,
    percent_change,
    price_change_pct,
)
from ledgertape.operators.directory import join_to_symbols
from ledgertape.operators.documents import filing_dates
from ledgertape.operators.fiscal_years import company_years
from ledgertape.operators.prices import TRADING_ORDER, trading_day_index
from ledgertape.scaling.calendar import build_calendar
from ledgertape.scaling.ordering import NeighbourSpecs, with_lag_lead
from ledgertape.scaling.ranges import (
    QUARTER_BIN_DAYS,
    YEAR_BIN_DAYS,
    lower_bound_after,
    upper_bound_through,
    range_join,
)
from ledgertape.scaling.skew import (
    HotKeys,
    detect_hot_keys,
    join_by_ticker,
    salted_join,
)
from ledgertape.sources.folders import materialize

SWEEP_WINDOWS = (1, 5, 10, 20)
RETURN_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def event_dates(events: DataFrame) -> DataFrame:
    """Return the distinct event dates. With at most one row per calendar day, the result is safe to broadcast."""
    return events.select("event_date").dropna().distinct()


def join_events_in_interval(
    df: DataFrame,
    events: DataFrame,
    start: Column,
    end: Column,
    bin_days: int = QUARTER_BIN_DAYS,
) -> DataFrame:
    """Join each row to the event dates in ``(start, end]``. A null ``start`` means no lower bound."""
    return range_join(
        df,
        broadcast(event_dates(events)),
        "event_date",
        lower_bound_after(start),
        end,
        bin_days,
    )


def event_anchor(prices: DataFrame, events: DataFrame) -> DataFrame:
    """Return each ticker's anchor date for each event, with the anchor's row number within the ticker.

    The event dates split the timeline into intervals. Only a ticker's first row in an interval can be an anchor, so
    only its date and the interval's row count are shuffled.
    """
    interval_ends = array(date_sub("event_date", 1), upper_bound_through(lit(None)))
    intervals = broadcast(
        build_calendar(
            events.select(explode(interval_ends).alias("era_end")), "era_end"
        )
    )
    ticker_window = Window.partitionBy("ticker").orderBy("trade_date")
    n_rows = col("n_rows")
    anchor_candidates = (
        range_join(
            intervals,
            prices,
            "trade_date",
            lower_bound_after(col("previous_date")),
            col("era_end"),
            QUARTER_BIN_DAYS,
        )
        .groupBy("ticker", "era_end")
        .agg(F.min("trade_date").alias("trade_date"), count("*").alias("n_rows"))
        .withColumn("previous_date", lag("trade_date").over(ticker_window))
        .withColumn("day_num", F.sum(n_rows).over(ticker_window) - n_rows + 1)
    )
    return _join_events_to_anchors(anchor_candidates, events).select(
        "ticker", "event_date", col("trade_date").alias("anchor_date"), "day_num"
    )


def event_window_returns(
    prices: DataFrame,
    events: DataFrame,
    window: int = EVENT_WINDOW,
    hot_keys: HotKeys | None = None,
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Compute the return from ``window`` rows before each anchor to ``window`` rows after it.

    Anchors missing either close are dropped. Pass ``hot_keys`` to skip hot-key detection on the tickers.
    """
    closes = _window_closes(filter_by_tickers(prices, tickers), window, hot_keys)
    return _join_events_to_anchors(closes, events).select(
        "ticker", "event_date", *_return_columns()
    )


def requested_returns(prices: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the return for each request, given its ``ticker``, ``event_date`` and optional ``window_rows``.

    Other request columns are preserved. Requests with a missing close or a negative window are dropped. Prices for
    the requested tickers are indexed once, so each request needs only two lookups, regardless of window size.
    """
    window = col("window_rows") if "window_rows" in requests.columns else lit(None)
    requests = requests.withColumn("window_rows", coalesce(window, lit(EVENT_WINDOW)))
    hot_keys = detect_hot_keys(requests, "ticker")
    day_index = materialize(
        trading_day_index(
            join_by_ticker(prices, requests.select("ticker").distinct(), "left_semi")
        )
    )
    previous_date = (
        lag("trade_date")
        .over(Window.partitionBy("ticker").orderBy("trade_date"))
        .alias("previous_date")
    )
    trading_days = (
        day_index.groupBy("ticker", "trade_date")
        .agg(F.min("day_num").alias("anchor"))
        .select("*", previous_date)
    )

    valid_requests = requests.filter(col("window_rows") >= 0)
    start = lower_bound_after(col("previous_date"))
    end = col("trade_date")
    matched = range_join(
        trading_days,
        valid_requests,
        "event_date",
        start,
        end,
        QUARTER_BIN_DAYS,
        ["ticker"],
        hot_points=hot_keys,
    )
    for price_col, direction in (("price_before", -1), ("price_after", 1)):
        closes = day_index.select(
            "ticker", "day_num", col("close_price").alias(price_col)
        ).dropna()
        with_target_day = matched.withColumn(
            "day_num", col("anchor") + direction * col("window_rows")
        )
        matched = salted_join(
            with_target_day, closes, ["ticker", "day_num"], left_hot=hot_keys
        )
    return matched.select(*requests.columns, *_return_columns())


def filing_window_returns(
    prices: DataFrame,
    directory: DataFrame,
    documents: DataFrame,
    window: int = EVENT_WINDOW,
) -> DataFrame:
    """Compute event-window returns around each company's own annual report filing dates."""
    filings = join_to_symbols(filing_dates(documents), directory)
    closes = _window_closes(prices, window).withColumn("symbol", upper("ticker"))
    start = lower_bound_after(col("previous_date"))
    end = col("trade_date")
    anchors = range_join(
        closes, filings, "filed_date", start, end, YEAR_BIN_DAYS, ["symbol"]
    )
    return anchors.select("ticker", "filed_date", *_return_columns())


def event_price_paths(
    prices: DataFrame, events: DataFrame, window: int = EVENT_WINDOW
) -> DataFrame:
    """Return every row of each complete event window, with the percent change from the window's first close."""
    _check_window(window)
    offsets = range(-window, window + 1)
    step_cols = [f"step_{i}" for i in range(len(offsets))]
    bar = struct("trade_date", "close_price")
    offset_bars = _with_offsets(
        prices, {name: (bar, offset) for name, offset in zip(step_cols, offsets)}
    )
    return (
        _join_events_to_anchors(
            offset_bars.dropna(subset=[step_cols[0], step_cols[-1]]), events
        )
        .select(
            "ticker",
            "event_date",
            col(step_cols[0])["close_price"].alias("base"),
            posexplode(array(*step_cols)).alias("place", "bar"),
        )
        .select(
            "ticker",
            "event_date",
            (col("place") - window).alias("row_offset"),
            "bar.*",
            price_change_pct(col("bar.close_price"), col("base")).alias(
                "pct_from_start"
            ),
        )
    )


def event_window_sweep(
    prices: DataFrame, events: DataFrame, windows: Sequence[int] = SWEEP_WINDOWS
) -> DataFrame:
    """Aggregate returns across tickers for each event and window size, in a single pass over the prices."""
    offsets, return_structs = {}, []
    for window in sorted(set(windows)):
        _check_window(window)
        before_col = f"before_{window}"
        after_col = f"after_{window}"
        offsets |= {
            before_col: ("close_price", -window),
            after_col: ("close_price", window),
        }
        pct_return = percent_change(col(after_col), col(before_col))
        return_structs.append(
            struct(lit(window).alias("window_rows"), pct_return.alias("change"))
        )
    return (
        _join_events_to_anchors(_with_offsets(prices, offsets), events)
        .select("event_date", inline(array(*return_structs)))
        .filter(col("change").isNotNull())
        .groupBy("event_date", "window_rows")
        .agg(
            count("*").alias("n_tickers"),
            count_if(col("change") > 0).alias("n_up"),
            count_if(col("change") < 0).alias("n_down"),
            avg("change").alias("mean_return"),
        )
    )


def event_top_movers(
    prices: DataFrame, events: DataFrame, k: int = 10, window: int = EVENT_WINDOW
) -> DataFrame:
    """Return the top ``k`` gainers and losers for each event. Each task shuffles only its local top ``k``."""
    rank_window = Window.partitionBy("event_date", "direction").orderBy(
        F.abs("pct_return").desc(), "ticker"
    )
    return (
        event_window_returns(prices, events, window)
        .filter(col("pct_return") != 0)
        .withColumn("direction", when(col("pct_return") > 0, "up").otherwise("down"))
        .select(
            "event_date",
            "direction",
            row_number().over(rank_window).alias("place"),
            "ticker",
            "pct_return",
        )
        .filter(col("place") <= k)
    )


def window_return_quantiles(prices: DataFrame, window: int = EVENT_WINDOW) -> DataFrame:
    """Compute approximate quantiles of window returns per year, treating every row as an anchor.

    They are the baseline for judging whether a move around an event is unusual. The relative rank error is 1/10,000.
    """
    quantiles = percentile_approx("change", list(RETURN_QUANTILES.values()))
    return (
        _window_closes(prices, window)
        .select(
            year("trade_date").alias("trade_year"), unrounded_return().alias("change")
        )
        .filter(col("change").isNotNull())
        .groupBy("trade_year")
        .agg(
            count("*").alias("n_returns"),
            *(quantiles[i].alias(name) for i, name in enumerate(RETURN_QUANTILES)),
        )
    )


def event_fundamental_shift(financials: DataFrame, events: DataFrame) -> DataFrame:
    """Compare revenue and margin in the last fiscal year ending before each event and the first starting on or after it."""
    ticker_window = Window.partitionBy("ticker").orderBy("period_year")
    prior_years_window = ticker_window.rowsBetween(Window.unboundedPreceding, -1)

    def build_interval(is_before: bool, start: Column, end: Column) -> Column:
        return struct(
            lit(is_before).alias("is_before"),
            start.alias("after"),
            end.alias("through"),
        )

    intervals = array(
        build_interval(
            True,
            col("period_end"),
            upper_bound_through(lead("period_end").over(ticker_window)),
        ),
        build_interval(
            False, F.max("period_start").over(prior_years_window), col("period_start")
        ),
    )
    year_intervals = (
        company_years(financials)
        .withColumn("roles", intervals)
        .select("*", inline("roles"))
    )
    year_metrics = struct("period_end", "revenue", "income")
    is_before = col("is_before")
    return (
        join_events_in_interval(
            year_intervals, events, col("after"), col("through"), YEAR_BIN_DAYS
        )
        .groupBy("ticker", "event_date")
        .agg(
            F.max(when(is_before, year_metrics)).alias("old"),
            F.max(when(~is_before, year_metrics)).alias("new"),
        )
        .filter(col("old").isNotNull() & col("new").isNotNull())
        .select(
            "ticker",
            "event_date",
            col("old.period_end").alias("end_before"),
            col("new.period_end").alias("end_after"),
            amount_change_pct(col("new.revenue"), col("old.revenue")).alias(
                "revenue_change_pct"
            ),
            amount_share_pct(col("old.income"), col("old.revenue")).alias(
                "margin_before_pct"
            ),
            amount_share_pct(col("new.income"), col("new.revenue")).alias(
                "margin_after_pct"
            ),
        )
    )


def unrounded_return() -> Column:
    """Compute the unrounded percent return from ``price_before`` to ``price_after``, for averages and quantiles."""
    return percent_change(col("price_after"), col("price_before"))


def _return_columns() -> list[Column]:
    price_before = col("price_before")
    price_after = col("price_after")
    return [
        price_before,
        price_after,
        price_change_pct(price_after, price_before).alias("pct_return"),
    ]


def _window_closes(
    prices: DataFrame, window: int, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add the closes ``window`` rows before and after each row, dropping rows where either is missing."""
    _check_window(window)
    offsets = {
        "price_before": ("close_price", -window),
        "price_after": ("close_price", window),
    }
    return _with_offsets(prices, offsets, hot_keys).dropna(subset=list(offsets))


def _with_offsets(
    prices: DataFrame, offsets: NeighbourSpecs, hot_keys: HotKeys | None = None
) -> DataFrame:
    df = prices.select("ticker", *TRADING_ORDER)
    hot_keys = detect_hot_keys(df, "ticker") if hot_keys is None else hot_keys
    return with_lag_lead(
        df,
        ["ticker"],
        TRADING_ORDER,
        {"previous_date": ("trade_date", -1), **offsets},
        hot_keys,
    )


def _join_events_to_anchors(df: DataFrame, events: DataFrame) -> DataFrame:
    return join_events_in_interval(df, events, col("previous_date"), col("trade_date"))


def _check_window(window: int) -> None:
    if window < 0:
        raise ValueError(f"An event window cannot be negative, but is {window}.")
