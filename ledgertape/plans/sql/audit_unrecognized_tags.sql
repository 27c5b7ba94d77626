SELECT cik, tag, count(pos) AS annual_entries
FROM (${unmapped_revenue_tags})
LEFT JOIN (${annual_entries}) USING (cik, tag)
GROUP BY ALL
