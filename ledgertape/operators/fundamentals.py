"""Revenue growth, net margin and company comparison, computed directly on the stored financials.

Stored rows are not deduplicated here: growth is computed between duplicates, and duplicates fan out in the margin
join. This keeps data quality issues visible. For metrics based on one row per year, see ``fiscal_years``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    greatest,
    lit,
    nullifzero,
    when,
)

from ledgertape.defaults import NET_INCOME, REVENUE
from ledgertape.functions.identifiers import filter_by_tickers
from ledgertape.functions.numbers import amount_change_pct, amount_share_pct
from ledgertape.scaling.ordering import with_lag_lead
from ledgertape.scaling.skew import (
    HotKeys,
    LargeKeyCounts,
    detect_hot_keys,
    detect_hot_keys_per_frame,
)
from ledgertape.sources.folders import materialize

PERIOD_KEY = ("ticker", "period_end")
COMPARISON_COLUMNS = (
    "ticker",
    "sector",
    "revenue_amt",
    "net_margin_pct",
    "revenue_growth_pct",
)
# Approximate number of rows a ticker adds to a view for each selection it belongs to.
ROWS_PER_MEMBER = 25

Tickers = Sequence[str] | None


@dataclass(frozen=True)
class PreparedFinancials:
    """Financials plus the intermediates shared by their views: skewed key counts and each revenue row's ``prior``."""

    rows: DataFrame
    steps: DataFrame
    sizes: LargeKeyCounts
    # Hot tickers by row count (large) and by number of selections (popular).
    large: HotKeys
    popular: HotKeys

    @classmethod
    def of(
        cls,
        financials: DataFrame,
        companies: DataFrame | None = None,
        members: DataFrame | None = None,
    ) -> PreparedFinancials:
        """Prepare the financials for joins to ``companies`` and ``members`` on ticker. Triggers one count job.

        Only comparisons need ``companies``. They also need per-period counts, as only their joins fan out duplicates.
        """
        if companies is None and members is not None:
            key_counts = LargeKeyCounts()
            large_keys, popular_keys = detect_hot_keys_per_frame(
                [financials, members], "ticker", [1, ROWS_PER_MEMBER]
            )
        else:
            key_counts = find_skewed_periods(financials, companies, members)
            large_keys = key_counts.hot(["ticker"], col("n_of_ticker"))
            popular_keys = key_counts.hot(
                ["ticker"], col("n_members") * ROWS_PER_MEMBER
            )
        return cls(
            financials,
            _with_prior_revenue(select_revenue_rows(financials), large_keys),
            key_counts,
            large_keys,
            popular_keys,
        )

    def written_down(self) -> PreparedFinancials:
        """Return a copy with prior revenue materialized, so it is computed once for all views."""
        return replace(self, steps=materialize(self.steps))

    def growth(self) -> DataFrame:
        return _compute_growth(self.steps)

    def compare(
        self, periods: DataFrame, companies: DataFrame, carry: Sequence[str] = ()
    ) -> DataFrame:
        """Return the comparison columns for each ``(ticker, period_end)`` in ``periods``.

        Growth uses the full history, so the prior period may fall outside the requested range. Companies with no
        income for the period, or missing from the company list, are dropped, with no fallback to an earlier year.
        """
        join_specs = [
            (self.steps, PERIOD_KEY, "n_revenue"),
            (select_income_rows(self.rows), PERIOD_KEY, "n_income"),
            (companies.select("ticker", "sector"), ["ticker"], "n_listed"),
        ]
        joined, n_rows = periods, col("n_members")
        for right, join_keys, count_col in join_specs:
            joined = self.sizes.join(joined, right, join_keys, n_rows, col(count_col))
            n_rows = n_rows * col(count_col)
        metrics = col("revenue"), _margin_pct(), _growth_pct()
        return joined.select(*carry, "ticker", "sector", *metrics).toDF(
            *carry, *COMPARISON_COLUMNS
        )


def select_revenue_rows(financials: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    revenue = financials.filter(col("metric") == REVENUE)
    return revenue.select(
        *PERIOD_KEY, "period_start", col("amount").alias("revenue"), *carry
    )


def select_income_rows(financials: DataFrame) -> DataFrame:
    return financials.filter(col("metric") == NET_INCOME).select(
        *PERIOD_KEY, col("amount").alias("income")
    )


def find_skewed_periods(
    financials: DataFrame,
    companies: DataFrame | None = None,
    members: DataFrame | None = None,
) -> LargeKeyCounts:
    """Return row counts for skewed periods. Duplicates fan out, so a period's join size is the product of its counts.

    Counts are ``n_revenue`` and ``n_income`` per period, and ``n_listed``, ``n_members``, ``n_of_ticker`` per ticker.
    """
    period_inputs = {
        "n_revenue": select_revenue_rows(financials),
        "n_income": select_income_rows(financials),
    }
    key_dfs = [
        df.select(*PERIOD_KEY, lit(name).alias("side"))
        for name, df in period_inputs.items()
    ]
    ticker_inputs = {"n_listed": companies, "n_members": members}
    key_dfs += [
        df.select("ticker", lit(None), lit(name))
        for name, df in ticker_inputs.items()
        if df is not None
    ]
    count_exprs = (
        count_if(col("side") == name).cast("double").alias(name)
        for name in [*period_inputs, *ticker_inputs]
    )

    # There is one count row per ticker and period end, so window partitions are bounded by the number of dates.
    ticker_window = Window.partitionBy("ticker")
    factors = {name: greatest(name, lit(1)) for name in period_inputs}
    factors |= {
        name: greatest(F.sum(name).over(ticker_window), lit(1))
        for name in ticker_inputs
    }
    key_counts = reduce(DataFrame.union, key_dfs).groupBy(*PERIOD_KEY).agg(*count_exprs)
    key_counts = key_counts.withColumns(
        {
            **factors,
            "n_of_ticker": F.sum(col("n_revenue") + col("n_income")).over(
                ticker_window
            ),
        }
    )
    estimated_rows = greatest(
        reduce(mul, map(col, factors)),
        "n_of_ticker",
        col("n_members") * ROWS_PER_MEMBER,
    )
    return LargeKeyCounts.among(key_counts, estimated_rows)


def margin_pairs(financials: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Join revenue to income, many-to-many, on ticker and period end. Skewed keys are spread across tasks."""
    n_revenue = col("n_revenue")
    n_income = col("n_income")
    key_counts = financials.groupBy(*PERIOD_KEY).agg(
        count_if(col("metric") == REVENUE).cast("double").alias("n_revenue"),
        count_if(col("metric") == NET_INCOME).alias("n_income"),
    )
    large_key_counts = LargeKeyCounts.among(
        key_counts, n_revenue * n_income + n_revenue + n_income
    )
    return large_key_counts.join(
        select_revenue_rows(financials, carry),
        select_income_rows(financials),
        PERIOD_KEY,
        n_revenue,
        n_income,
    )


def revenue_growth(financials: DataFrame, tickers: Tickers = None) -> DataFrame:
    """Return each revenue row's percentage change from the previous row, even across missing years.

    A ticker's first row and any row following a null amount have no prior value and are dropped.
    """
    revenue = select_revenue_rows(filter_by_tickers(financials, tickers))
    return _compute_growth(
        _with_prior_revenue(revenue, detect_hot_keys(revenue, "ticker"))
    )


def net_margin(financials: DataFrame, tickers: Tickers = None) -> DataFrame:
    """Return net income as a percentage of revenue for each revenue/income pair sharing a ticker and period end."""
    return margin_pairs(filter_by_tickers(financials, tickers)).select(
        *PERIOD_KEY, _margin_pct().alias("margin_pct")
    )


def top_margin_candidates(financials: DataFrame, k: int) -> DataFrame:
    """Return a small subset of ``net_margin`` guaranteed to contain the top ``k`` margins of every period.

    For fixed signs of income and revenue, the margin is monotonic in both. Each of the four sign combinations
    therefore needs only ``k`` rows from each side of the join, however many duplicates a period has.
    """
    join_keys = (*PERIOD_KEY, "revenue_sign", "income_sign")

    def select_candidates(
        df: DataFrame, value_col: str, other_col: str, sort_order: Column
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*join_keys).orderBy(sort_order)
        )
        return (
            df.withColumn(
                f"{value_col}_sign", when(col(value_col) < 0, -1).otherwise(1)
            )
            .withColumn(f"{other_col}_sign", explode(lit([-1, 1])))
            .select(*join_keys, value_col, row_number.alias("place"))
            .filter(col("place") <= k)
            .drop("place")
        )

    def apply_sign(amount: Column, sign_col: str) -> Column:
        return when(col(sign_col) < 0, amount * -1).otherwise(amount)

    divisor = nullifzero("revenue")
    revenue = select_candidates(
        select_revenue_rows(financials),
        "revenue",
        "income",
        apply_sign(divisor, "income_sign").asc_nulls_last(),
    )
    income = select_candidates(
        select_income_rows(financials),
        "income",
        "revenue",
        apply_sign(col("income"), "revenue_sign").desc(),
    )
    return revenue.join(income, list(join_keys)).select(
        *PERIOD_KEY, _margin_pct().alias("margin_pct")
    )


def top_revenue_growth(
    financials: DataFrame, k: int = 10, tickers: Tickers = None
) -> DataFrame:
    """Return the top ``k`` revenue growth rates across all companies and periods."""
    return _rank_top_k(revenue_growth(financials, tickers), "growth_pct", k)


def top_net_margin(
    financials: DataFrame, k: int = 10, tickers: Tickers = None
) -> DataFrame:
    """Return the top ``k`` net margins across all companies and periods."""
    return _rank_top_k(
        top_margin_candidates(filter_by_tickers(financials, tickers), k),
        "margin_pct",
        k,
    )


def latest_revenue_period(financials: DataFrame, start=None, end=None) -> DataFrame:
    """Return each ticker's latest revenue period ending within ``[start, end]``. Bounds may be dates or columns."""
    revenue = select_revenue_rows(financials)
    if start is not None:
        revenue = revenue.filter(col("period_end") >= start)
    if end is not None:
        revenue = revenue.filter(col("period_end") <= end)
    return revenue.groupBy("ticker").agg(F.max("period_end").alias("period_end"))


def company_comparison(
    financials: DataFrame,
    companies: DataFrame,
    start=None,
    end=None,
    tickers: Tickers = None,
) -> DataFrame:
    """Return revenue, margin and growth for each company's latest period in the range, highest growth first."""
    financials = filter_by_tickers(financials, tickers)
    companies = filter_by_tickers(companies, tickers)
    comparison = PreparedFinancials.of(financials, companies).compare(
        latest_revenue_period(financials, start, end), companies
    )
    return comparison.orderBy(desc_nulls_last("revenue_growth_pct"), "ticker")


def leaderboard_order(value_col: str) -> list[Column]:
    """Return the sort order: value descending with nulls last, then period end descending, then ticker ascending."""
    return [desc_nulls_last(value_col), desc("period_end"), asc("ticker")]


def _rank_top_k(df: DataFrame, value_col: str, k: int) -> DataFrame:
    """Rank the top ``k`` rows. Each task keeps a local top ``k``, and the unpartitioned window sees only ``k`` rows."""
    top_k = df.orderBy(*leaderboard_order(value_col)).limit(k)
    return top_k.select(
        F.row_number()
        .over(Window.orderBy(*leaderboard_order(value_col)))
        .alias("place"),
        "*",
    )


def _with_prior_revenue(revenue: DataFrame, hot_keys: HotKeys) -> DataFrame:
    order_cols = ["period_end", "period_start", "revenue"]
    return with_lag_lead(
        revenue, ["ticker"], order_cols, {"prior": ("revenue", -1)}, hot_keys
    )


def _compute_growth(revenue_with_prior: DataFrame) -> DataFrame:
    return revenue_with_prior.filter(col("prior").isNotNull()).select(
        *PERIOD_KEY, _growth_pct().alias("growth_pct")
    )


def _growth_pct() -> Column:
    return amount_change_pct(col("revenue"), col("prior"))


def _margin_pct() -> Column:
    return amount_share_pct(col("income"), col("revenue"))
