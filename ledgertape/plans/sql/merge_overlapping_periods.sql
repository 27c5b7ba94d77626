WITH RECURSIVE periods AS (SELECT DISTINCT ticker, metric, period_start, period_end FROM financials), reached AS (
    SELECT *, period_start AS other_start, period_end AS other_end FROM periods
    UNION
    SELECT ticker, metric, r.period_start, r.period_end, p.period_start, p.period_end
    FROM reached AS r
    JOIN periods AS p USING (ticker, metric)
    WHERE abs(p.period_start - other_start) <= 7 AND abs(p.period_end - other_end) <= 7
)
SELECT ticker, metric, period_start, period_end, last(other_start ORDER BY other_end, other_start) AS group_start,
    max(other_end) AS group_end, count(*) AS group_size
FROM reached
GROUP BY ALL
