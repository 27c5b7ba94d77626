WITH periods AS (SELECT DISTINCT ticker, metric, period_start, period_end FROM financials)
SELECT ticker, metric, a.period_start AS start_a, a.period_end AS end_a, b.period_start AS start_b,
    b.period_end AS end_b
FROM periods AS a
JOIN periods AS b USING (ticker, metric)
WHERE (start_a, end_a) < (start_b, end_b) AND abs(start_a - start_b) <= 7 AND abs(end_a - end_b) <= 7
