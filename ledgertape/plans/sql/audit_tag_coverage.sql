WITH reported AS (
    SELECT cik, tag,
        bool_or(period_start IS NULL OR period_end IS NULL OR val IS NULL OR fy_filed_in IS NULL OR form IS NULL)
            AS is_malformed
    FROM (${dollar_entries})
    GROUP BY ALL
)
SELECT ticker, tag,
    CASE WHEN cik IS NULL THEN 'no_cik' WHEN is_malformed IS NULL THEN 'no_data' ELSE 'malformed_entry' END AS reason
FROM (SELECT *, unnest((SELECT list(tag) FROM tag_map)) AS tag FROM (${tracked_filers}))
LEFT JOIN reported USING (cik, tag)
WHERE is_malformed IS NOT FALSE
