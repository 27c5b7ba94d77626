SELECT ticker, tag, metric, priority, pos, period_start, period_end, val, fy_filed_in, form
FROM (${tracked_filers})
JOIN (${ranked_entries}) USING (cik)
