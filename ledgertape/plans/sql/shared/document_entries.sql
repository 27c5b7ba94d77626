-- One typed row per entry of every taxonomy, tag and unit.
WITH lists AS (
    SELECT cik, taxonomy, tag, item.key AS unit, item.value::JSON[] AS entries
    FROM (SELECT cik, taxonomy, tag, unnest(map_entries(units::MAP(VARCHAR, JSON))) AS item FROM (${document_tags}))
), entries AS (
    SELECT cik, taxonomy, tag, unit, generate_subscripts(entries, 1) - 1 AS pos, unnest(entries) AS entry FROM lists
), dated AS (
    SELECT *, list_transform(
        [entry ->> 'start', entry ->> 'end', entry ->> 'filed'],
        lambda text: CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') AND text >= '0001'
            THEN try_cast(text AS DATE) END
    ) AS days
    FROM entries
)
SELECT cik, taxonomy, tag, unit, pos::INT AS pos, days[1] AS period_start, days[2] AS period_end, days[3] AS filed,
    (days[2] - days[1])::INT AS duration_days, (entry ->> 'val')::DECIMAL(38, 4) AS val,
    (entry ->> 'fy')::INT AS fy_filed_in, entry ->> 'form' AS form
FROM dated
