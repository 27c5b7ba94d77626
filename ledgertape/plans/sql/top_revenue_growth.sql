SELECT row_number() OVER (ORDER BY growth_pct DESC NULLS LAST, period_end DESC, ticker)::INT AS place, *
FROM (${revenue_growth})
QUALIFY place <= 10
