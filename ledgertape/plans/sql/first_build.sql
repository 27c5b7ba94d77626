WITH bars AS (
    SELECT ticker, count(DISTINCT trade_date) AS n, min(trade_date) AS first_date, max(trade_date) AS last_date
    FROM price_feed
    WHERE trade_date BETWEEN DATE '1990-01-01' AND DATE '2024-06-30'
    GROUP BY ticker
), periods AS (
    SELECT ticker, count(*) AS n, max(period_end) AS last_period_end FROM (${build_financials}) GROUP BY ticker
)
SELECT ticker, coalesce(bars.n, 0) AS price_rows, first_date, last_date, coalesce(periods.n, 0) AS financial_rows,
    last_period_end
FROM (${tracked})
LEFT JOIN bars USING (ticker)
LEFT JOIN periods USING (ticker)
