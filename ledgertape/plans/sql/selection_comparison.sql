WITH latest AS (
    SELECT selection_id, ticker, max(period_end) AS period_end
    FROM (${revenue_vs_income})
    WHERE metric = 'Revenue'
    GROUP BY ALL
)
SELECT selection_id, ticker, sector, revenue_amt, margin_pct AS net_margin_pct, growth_pct AS revenue_growth_pct
FROM latest
JOIN (${margin_pairs}) USING (ticker, period_end)
JOIN companies USING (ticker)
