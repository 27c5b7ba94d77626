WITH fresh AS (
    SELECT ticker, count(*) AS n
    FROM (${financials_for_tickers}) AS e
    WHERE NOT EXISTS (FROM financials WHERE ticker = e.ticker AND period_end >= e.period_end)
    GROUP BY ticker
)
SELECT ticker, CASE WHEN facts IS NULL THEN 'failed' WHEN n > 0 THEN 'loaded' ELSE 'up_to_date' END AS status,
    coalesce(n, 0) AS n_rows
FROM (${tracked_filers})
LEFT JOIN (${readable_documents}) USING (cik)
LEFT JOIN fresh USING (ticker)
