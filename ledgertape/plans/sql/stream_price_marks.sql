SELECT ticker, min(trade_date) AS first_date, max(trade_date) AS last_date,
    last(close_price ORDER BY trade_date) AS last_close
FROM (${first_bars})
GROUP BY ticker
