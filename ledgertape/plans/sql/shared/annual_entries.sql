-- The dollar entries that give a full year in that year's own 10-K.
SELECT * FROM (${dollar_entries})
WHERE form = '10-K' AND duration_days > 300 AND year(period_end) = fy_filed_in
