-- The annual entries of mapped tags. Place 1 is the one that stands for its period.
SELECT *, row_number() OVER (PARTITION BY cik, metric, period_start, period_end ORDER BY priority, tag, pos) AS place
FROM (${annual_entries})
JOIN tag_map USING (tag)
