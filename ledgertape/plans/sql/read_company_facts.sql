SELECT cik, facts IS NOT NULL AS readable, coalesce(len(json_keys(facts)), 0) AS n_taxonomies,
    coalesce(tags.n, 0) AS n_tags, coalesce(entries.n, 0) AS n_entries
FROM fact_documents
LEFT JOIN (${readable_documents}) USING (cik)
LEFT JOIN (SELECT cik, count(*) AS n FROM (${document_tags}) GROUP BY cik) AS tags USING (cik)
LEFT JOIN (SELECT cik, count(*) AS n FROM (${document_entries}) GROUP BY cik) AS entries USING (cik)
