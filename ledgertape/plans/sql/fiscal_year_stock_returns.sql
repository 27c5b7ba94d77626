WITH closes AS (
    SELECT ticker, trade_date, max(close_price) AS price FROM stock_prices WHERE close_price IS NOT NULL GROUP BY ALL
), years AS (
    SELECT ticker, period_end, revenue, previous_revenue, margin_pct, list(price ORDER BY trade_date) AS prices
    FROM (${revenue_years})
    JOIN closes USING (ticker)
    WHERE trade_date BETWEEN period_start AND period_end
    GROUP BY ALL
)
SELECT ticker, period_end, len(prices) AS n_days,
    round((prices[-1] - prices[1]) * 100 / nullif(prices[1], 0), 2) + 0 AS stock_return_pct,
    round(((revenue - previous_revenue)::DOUBLE * 100 / nullif(previous_revenue, 0))::DECIMAL(38, 10), 2)::DOUBLE
        AS growth_pct,
    margin_pct
FROM years
WHERE len(prices) >= 2
