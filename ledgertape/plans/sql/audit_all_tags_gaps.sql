WITH reported AS (
    SELECT DISTINCT ticker, year(period_end)::INT AS reported_year
    FROM (${reconcile_all_revenue_tags})
    WHERE metric = 'Revenue'
), spanned AS (
    SELECT ticker, unnest(range(min(reported_year), max(reported_year)))::INT AS missing_year
    FROM reported
    GROUP BY ticker
)
SELECT ticker, missing_year, max(reported_year) FILTER (reported_year < missing_year) AS year_before,
    min(reported_year) FILTER (reported_year > missing_year) AS year_after
FROM spanned
JOIN reported USING (ticker)
GROUP BY ALL
HAVING NOT bool_or(reported_year = missing_year)
