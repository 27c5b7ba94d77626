SELECT ticker, period_end, growth_pct FROM (${revenue_steps}) WHERE prior_amount IS NOT NULL
