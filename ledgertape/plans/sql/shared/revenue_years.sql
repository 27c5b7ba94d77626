-- Each kept revenue row with the income of its period and the revenue of the year before.
WITH kept AS (${kept_years})
SELECT r.ticker, r.period_year, r.period_start, r.period_end, r.amount AS revenue, i.amount AS income,
    p.amount AS previous_revenue,
    round((i.amount::DOUBLE * 100 / nullif(r.amount, 0))::DECIMAL(38, 10), 2)::DOUBLE AS margin_pct
FROM kept AS r
LEFT JOIN kept AS i ON i.ticker = r.ticker AND i.metric = 'NetIncomeLoss' AND i.period_end = r.period_end
LEFT JOIN kept AS p ON p.ticker = r.ticker AND p.metric = 'Revenue' AND p.period_year = r.period_year - 1
WHERE r.metric = 'Revenue'
