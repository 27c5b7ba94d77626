WITH newest AS (
    SELECT ticker, trade_date, arg_max(close_price, bar_id) AS price
    FROM (${clean_feed})
    WHERE close_price IS NOT NULL
    GROUP BY ALL
)
SELECT ticker, count(*) AS n_compared, count(*) FILTER (close_price <> price) AS n_differing,
    min(trade_date) FILTER (close_price <> price) AS first_differing,
    max(trade_date) FILTER (close_price <> price) AS last_differing, max(abs(close_price - price)) AS max_abs_diff
FROM stock_prices
JOIN newest USING (ticker, trade_date)
WHERE close_price IS NOT NULL
GROUP BY ticker
