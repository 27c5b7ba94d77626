WITH days AS (
    SELECT DISTINCT ticker, trade_date, dense_rank() OVER (ORDER BY trade_date) AS day_no FROM stock_prices
)
SELECT ticker, trade_date AS date_before, lead(trade_date) OVER history AS date_after,
    lead(day_no) OVER history - day_no - 1 AS missing_days
FROM days
WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)
QUALIFY missing_days > 0
