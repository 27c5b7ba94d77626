WITH latest AS (
    SELECT ticker, max(period_end) AS period_end
    FROM financials
    WHERE metric = 'Revenue'
        AND period_end BETWEEN (SELECT min(trade_date) FROM stock_prices) AND (SELECT max(trade_date) FROM stock_prices)
    GROUP BY ticker
)
SELECT ticker, sector, revenue_amt, margin_pct AS net_margin_pct, growth_pct AS revenue_growth_pct
FROM latest
JOIN (${margin_pairs}) USING (ticker, period_end)
JOIN companies USING (ticker)
ORDER BY revenue_growth_pct DESC NULLS LAST, ticker
