-- The winners of the listed companies' documents take the place of the stored financials.
WITH financials AS (
    SELECT ticker, metric, period_start, period_end, val AS amount
    FROM (SELECT DISTINCT ticker FROM companies)
    JOIN (${first_entries}) ON symbol = upper(ticker)
    JOIN (${ranked_entries}) USING (cik)
    WHERE place = 1
)
SELECT ticker, sector, revenue_amt, margin_pct AS net_margin_pct, growth_pct AS revenue_growth_pct
FROM (${latest_revenue_period})
JOIN (${margin_pairs}) USING (ticker)
JOIN companies USING (ticker)
WHERE period_end = latest_end
