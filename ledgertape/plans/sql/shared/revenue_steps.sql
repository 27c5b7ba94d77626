-- Each stored revenue row with the amount of the one before it.
SELECT ticker, period_end, amount,
    lag(amount) OVER (PARTITION BY ticker ORDER BY period_end, period_start, amount NULLS LAST) AS prior_amount,
    round(((amount - prior_amount)::DOUBLE * 100 / nullif(prior_amount, 0))::DECIMAL(38, 10), 2)::DOUBLE AS growth_pct
FROM financials
WHERE metric = 'Revenue'
