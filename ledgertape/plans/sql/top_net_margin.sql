SELECT row_number() OVER (ORDER BY margin_pct DESC NULLS LAST, period_end DESC, ticker)::INT AS place, *
FROM (${net_margin})
QUALIFY place <= 10
