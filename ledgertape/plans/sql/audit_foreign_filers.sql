WITH entries AS (${document_entries})
SELECT cik, taxonomy, form, count(*) AS n_entries, min(fy_filed_in) AS first_fy, max(fy_filed_in) AS last_fy
FROM entries
WHERE form IS NOT NULL AND cik NOT IN (SELECT cik FROM entries WHERE form = '10-K')
GROUP BY ALL
