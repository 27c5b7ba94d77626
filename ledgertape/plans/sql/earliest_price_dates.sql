SELECT ticker, min(trade_date) AS first_date
FROM price_feed
WHERE trade_date BETWEEN DATE '1990-01-01' AND DATE '2019-12-31'
GROUP BY ticker
