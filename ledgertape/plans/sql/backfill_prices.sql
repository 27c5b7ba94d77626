SELECT * FROM (${stream_refresh_prices}) WHERE trade_date < DATE '2020-01-01'
