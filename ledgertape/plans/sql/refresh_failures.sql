SELECT 'prices' AS dataset, ticker, if(status = 'failed', 'download_failed', status) AS cause, NULL::BIGINT AS cik
FROM (${price_refresh_status})
WHERE status IN ('failed', 'empty_first_load')
UNION ALL
SELECT 'financials', ticker,
    CASE WHEN cik IS NULL THEN 'no_cik' WHEN cik IN (SELECT cik FROM fact_documents) THEN 'unreadable_document'
        ELSE 'missing_document' END,
    cik
FROM (${tracked_filers})
ANTI JOIN (${readable_documents}) USING (cik)
