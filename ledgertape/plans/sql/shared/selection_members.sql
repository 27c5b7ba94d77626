-- One row per selection and chosen ticker.
SELECT DISTINCT selection_id, range_start, range_end, ticker
FROM (SELECT *, unnest(tickers) AS ticker FROM selections)
WHERE ticker IS NOT NULL
