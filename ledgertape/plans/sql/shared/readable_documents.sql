-- The facts object of each document that is valid JSON and has one.
SELECT cik, facts
FROM (SELECT cik, json_extract(CASE WHEN json_valid(body) THEN body END, '/facts') AS facts FROM fact_documents)
WHERE json_type(facts) = 'OBJECT'
