-- The revenue-like tags that the tag map lacks.
SELECT * FROM (${discover_revenue_tags}) WHERE tag NOT IN (SELECT tag FROM tag_map)
