SELECT selection_id, ticker, period_end, year(period_end)::INT AS period_year, growth_pct
FROM (${selection_members})
JOIN (${revenue_growth}) USING (ticker)
WHERE period_end BETWEEN range_start AND range_end
