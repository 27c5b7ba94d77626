WITH years AS (${revenue_years})
SELECT b.ticker, event_date, b.period_end AS end_before, a.period_end AS end_after,
    round(((a.revenue - b.revenue)::DOUBLE * 100 / nullif(b.revenue, 0))::DECIMAL(38, 10), 2)::DOUBLE
        AS revenue_change_pct,
    b.margin_pct AS margin_before_pct, a.margin_pct AS margin_after_pct
FROM (${event_dates})
JOIN years AS b ON b.period_end < event_date
JOIN years AS a ON a.ticker = b.ticker AND a.period_start >= event_date
QUALIFY row_number() OVER (PARTITION BY b.ticker, event_date ORDER BY b.period_end DESC, a.period_end) = 1
