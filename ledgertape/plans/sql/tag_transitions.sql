SELECT cik, period_start, period_end, lag(tag) OVER history AS from_tag, tag AS to_tag,
    lag(val) OVER history AS prior_amount, val AS amount
FROM (${ranked_entries})
WHERE metric = 'Revenue' AND place = 1
WINDOW history AS (PARTITION BY cik ORDER BY period_end, period_start)
QUALIFY from_tag <> to_tag
