SELECT cik, metric, period_start, period_end, count(*) AS n_entries, first(tag ORDER BY place) AS kept_tag,
    first(val ORDER BY place) AS kept_amount, min(val) AS min_amount, max(val) AS max_amount
FROM (${ranked_entries})
GROUP BY ALL
HAVING count(DISTINCT coalesce(val::VARCHAR, 'null')) > 1
