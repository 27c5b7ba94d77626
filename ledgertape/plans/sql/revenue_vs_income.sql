SELECT selection_id, ticker, period_end, year(period_end)::INT AS period_year,
    if(f.metric = 'Revenue', 'Revenue', 'Net income') AS metric, amount
FROM (${selection_members})
JOIN financials AS f USING (ticker)
WHERE f.metric IN ('Revenue', 'NetIncomeLoss') AND period_end BETWEEN range_start AND range_end
