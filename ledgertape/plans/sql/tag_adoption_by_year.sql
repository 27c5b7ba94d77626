WITH used AS (
    SELECT DISTINCT cik, tag, fy_filed_in AS fiscal_year,
        tag IN (SELECT tag FROM tag_map WHERE metric = 'Revenue') AS is_mapped
    FROM (${annual_entries})
)
SELECT tag, fiscal_year, is_mapped, count(*) AS n_filers, count(*) FILTER (covered.cik IS NULL) AS n_uncovered
FROM used
LEFT JOIN (SELECT DISTINCT cik, fiscal_year FROM used WHERE is_mapped) AS covered USING (cik, fiscal_year)
WHERE is_mapped OR contains(tag, 'Revenue')
GROUP BY ALL
