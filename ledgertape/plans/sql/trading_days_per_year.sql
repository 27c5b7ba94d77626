SELECT ticker, year(trade_date)::INT AS trade_year, count(*) AS n_days FROM stock_prices GROUP BY ALL
