SELECT ticker, coalesce(m.metric, 'Revenue') AS metric, period_start, period_end, val AS amount,
    fy_filed_in AS fiscal_year_filed, form, tag AS source_tag
FROM (${tracked_filers})
JOIN (${annual_entries}) USING (cik)
LEFT JOIN tag_map AS m USING (tag)
WHERE m.metric IS NOT NULL OR (contains(tag, 'Revenue') AND NOT contains(tag, 'Cost'))
QUALIFY row_number() OVER (
    PARTITION BY ticker, coalesce(m.metric, 'Revenue'), period_start, period_end ORDER BY priority NULLS LAST, tag, pos
) = 1
