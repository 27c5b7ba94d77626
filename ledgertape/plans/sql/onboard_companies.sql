WITH periods AS (${build_financials}), counted AS (
    SELECT ticker, price_rows,
        (SELECT count(*) FROM periods WHERE ticker = b.ticker AND metric = 'Revenue') AS revenue_rows,
        (SELECT count(*) FROM periods WHERE ticker = b.ticker AND metric = 'NetIncomeLoss') AS income_rows
    FROM (${first_build}) AS b
    WHERE ticker NOT IN (SELECT ticker FROM stock_prices UNION SELECT ticker FROM financials)
), candidates AS (
    SELECT ticker, string_agg(tag, ',' ORDER BY tag) AS tags
    FROM (${tracked_filers})
    JOIN (${unmapped_revenue_tags}) USING (cik)
    GROUP BY ticker
)
SELECT counted.*, CASE WHEN revenue_rows = 0 THEN tags END AS candidate_tags
FROM counted
LEFT JOIN candidates USING (ticker)
