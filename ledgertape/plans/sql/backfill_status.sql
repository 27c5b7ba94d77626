WITH added AS (SELECT ticker, count(*) AS n FROM (${backfill_prices}) GROUP BY ticker)
SELECT ticker,
    CASE WHEN n > 0 THEN 'loaded' WHEN first_date IS NULL THEN 'no_history' ELSE 'up_to_date' END AS status,
    coalesce(n, 0) AS n_rows
FROM (${tracked})
LEFT JOIN (${earliest_price_dates}) USING (ticker)
LEFT JOIN added USING (ticker)
