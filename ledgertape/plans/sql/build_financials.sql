SELECT ticker, metric, period_start, period_end, val AS amount, fy_filed_in AS fiscal_year_filed, form
FROM (${tracked_filers})
JOIN (${ranked_entries}) USING (cik)
WHERE place = 1
