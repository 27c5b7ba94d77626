-- One row per document, taxonomy and tag.
SELECT cik, taxonomy, item.key AS tag, json_extract(item.value, '/units') AS units
FROM (
    SELECT cik, member.key AS taxonomy, unnest(map_entries(member.value::MAP(VARCHAR, JSON))) AS item
    FROM (SELECT cik, unnest(map_entries(facts::MAP(VARCHAR, JSON))) AS member FROM (${readable_documents}))
)
