SELECT ticker,
    CASE WHEN NOT EXISTS (FROM companies WHERE ticker = known.ticker) THEN 'no_company'
        WHEN latest_end IS NULL THEN 'no_revenue'
        WHEN NOT EXISTS (
            FROM financials WHERE ticker = known.ticker AND metric = 'NetIncomeLoss' AND period_end = latest_end
        ) THEN 'no_income' END AS reason,
    latest_end
FROM (SELECT ticker FROM watchlist UNION SELECT ticker FROM companies WHERE ticker IS NOT NULL) AS known
LEFT JOIN (${latest_revenue_period}) USING (ticker)
WHERE reason IS NOT NULL
