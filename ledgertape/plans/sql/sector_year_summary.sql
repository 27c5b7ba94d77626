SELECT period_year, grouping(s.sector) = 1 AS is_total, coalesce(s.sector, 'All') AS sector, count(*) AS n_companies,
    count(*) FILTER (y.income < 0) AS n_losses, sum(y.revenue) AS revenue, sum(y.income) AS income,
    round((sum(y.income)::DOUBLE * 100 / nullif(sum(y.revenue), 0))::DECIMAL(38, 10), 2)::DOUBLE AS margin_pct
FROM (${revenue_years}) AS y
JOIN (${ticker_sectors}) AS s USING (ticker)
WHERE y.income IS NOT NULL
GROUP BY period_year, ROLLUP (s.sector)
