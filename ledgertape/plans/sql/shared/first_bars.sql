-- The first delivery of each dated bar.
SELECT ticker, trade_date, open_price, high_price, low_price, close_price, volume
FROM (${clean_feed})
WHERE trade_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY bar_id) = 1
