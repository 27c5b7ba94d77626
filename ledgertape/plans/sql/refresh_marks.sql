SELECT ticker,
    (SELECT max(trade_date) FROM stock_prices WHERE ticker = w.ticker) AS last_price_date,
    (SELECT max(period_end) FROM financials WHERE ticker = w.ticker) AS last_period_end,
    NOT EXISTS (FROM stock_prices WHERE ticker = w.ticker) AS first_load,
    (SELECT coalesce(max(trade_date) + 1, DATE '1990-01-01') FROM stock_prices WHERE ticker = w.ticker) AS start_date,
    DATE '2024-07-01' AS end_date
FROM (${tracked}) AS w
