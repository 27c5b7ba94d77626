WITH qualifying AS (
    SELECT ticker, period_year, revenue, i.amount AS loss
    FROM (${revenue_years})
    JOIN (${kept_years}) AS i USING (ticker, period_year)
    WHERE i.metric = 'NetIncomeLoss' AND i.amount < 0 AND revenue > previous_revenue
), starts AS (
    SELECT ticker, period_year AS first_year
    FROM qualifying AS q
    WHERE NOT EXISTS (FROM qualifying WHERE ticker = q.ticker AND period_year = q.period_year - 1)
)
SELECT q.ticker, first_year, max(period_year) AS last_year, count(*) AS n_years, sum(loss) AS total_income,
    arg_max(revenue, period_year) AS last_revenue
FROM qualifying AS q
ASOF JOIN starts ON starts.ticker = q.ticker AND period_year >= first_year
GROUP BY ALL
