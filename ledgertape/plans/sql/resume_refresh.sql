SELECT 'prices' AS dataset, ticker, count(*) AS n_rows, max(trade_date) AS last_date
FROM (FROM stock_prices UNION ALL FROM (${refresh_prices}))
GROUP BY ticker
UNION ALL
SELECT 'financials', ticker, count(*), max(period_end)
FROM (FROM financials UNION ALL FROM (${refresh_financials}))
GROUP BY ticker
