SELECT * FROM (${build_financials}) AS built
WHERE NOT EXISTS (FROM financials WHERE ticker = built.ticker AND period_end >= built.period_end)
