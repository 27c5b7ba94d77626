-- Every pair of a revenue row and an income row of one ticker and period end.
SELECT ticker, period_end, r.amount AS revenue_amt, growth_pct, i.amount::DOUBLE * 100 / nullif(r.amount, 0) AS margin,
    round(margin::DECIMAL(38, 10), 2)::DOUBLE AS margin_pct
FROM (${revenue_steps}) AS r
JOIN financials AS i USING (ticker, period_end)
WHERE i.metric = 'NetIncomeLoss'
