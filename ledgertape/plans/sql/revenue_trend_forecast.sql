SELECT ticker, count(*) AS n_years, exp(regr_slope(y, x)) AS growth_factor, max(x) + 1 AS forecast_year,
    exp(regr_intercept(y, x) + regr_slope(y, x) * (max(x) + 1)) AS forecast_revenue
FROM (SELECT ticker, period_year AS x, ln(revenue) AS y FROM (${revenue_years}) WHERE revenue > 0)
GROUP BY ticker
HAVING count(*) >= 3
