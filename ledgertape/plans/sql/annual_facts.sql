SELECT cik, tag, pos, period_start, period_end, duration_days, val, fy_filed_in FROM (${annual_entries})
