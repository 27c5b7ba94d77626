SELECT ticker, trade_date, open_price, high_price, low_price, close_price, volume
FROM (${clean_feed})
WHERE ticker IN (FROM watchlist) AND trade_date BETWEEN DATE '1990-01-01' AND DATE '2024-06-30'
