SELECT tag,
    CASE WHEN period_start IS NULL OR period_end IS NULL THEN 'bad_date'
        WHEN form IS DISTINCT FROM '10-K' THEN 'other_form'
        WHEN duration_days <= 300 THEN 'too_short'
        WHEN fy_filed_in IS DISTINCT FROM year(period_end) THEN 'other_year'
        ELSE 'annual' END AS outcome,
    count(*) AS n_entries, count(DISTINCT cik) AS n_filers
FROM (${dollar_entries})
JOIN tag_map USING (tag)
GROUP BY ALL
