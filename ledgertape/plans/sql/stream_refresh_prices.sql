SELECT * FROM (${first_bars}) AS bars
ANTI JOIN stock_prices USING (ticker, trade_date)
WHERE ticker IN (FROM watchlist) AND trade_date BETWEEN DATE '1990-01-01' AND DATE '2024-06-30'
