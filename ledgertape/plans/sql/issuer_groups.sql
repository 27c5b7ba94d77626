WITH RECURSIVE links AS (SELECT DISTINCT ticker, cik_str FROM ticker_directory), reached AS (
    SELECT ticker, cik_str FROM links
    UNION
    SELECT reached.ticker, onward.cik_str
    FROM reached
    JOIN links AS shared USING (cik_str)
    JOIN links AS onward ON onward.ticker = shared.ticker
)
SELECT reached.ticker, min(cik_str) AS group_cik, count(DISTINCT links.ticker) AS n_tickers,
    count(DISTINCT cik_str) AS n_filers
FROM reached
JOIN links USING (cik_str)
GROUP BY reached.ticker
