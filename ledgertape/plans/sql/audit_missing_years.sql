WITH reported AS (${reported_years})
SELECT ticker, metric, unnest(range(min(period_year), max(period_year)))::INT AS missing_year
FROM reported
GROUP BY ticker, metric
EXCEPT
SELECT * FROM reported
