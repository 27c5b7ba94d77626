-- The distinct tickers of the watchlist.
SELECT DISTINCT ticker FROM watchlist
