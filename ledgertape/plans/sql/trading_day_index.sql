SELECT ticker, trade_date, close_price,
    row_number() OVER (PARTITION BY ticker ORDER BY trade_date, close_price NULLS LAST) AS day_num
FROM stock_prices
