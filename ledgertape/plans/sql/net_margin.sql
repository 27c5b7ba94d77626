SELECT ticker, period_end, margin_pct FROM (${margin_pairs})
