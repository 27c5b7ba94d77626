WITH counts AS (
    SELECT selection_id,
        (SELECT count(*) FROM (${price_history}) WHERE selection_id = s.selection_id) AS price_rows,
        (SELECT count(*) FROM (${events_in_range}) WHERE selection_id = s.selection_id) AS event_rows,
        (SELECT count(*) FROM (${revenue_vs_income}) WHERE selection_id = s.selection_id) AS amount_rows,
        (SELECT count(*) FROM (${revenue_growth_by_year}) WHERE selection_id = s.selection_id) AS growth_rows,
        (SELECT count(*) FROM (${selection_comparison}) WHERE selection_id = s.selection_id) AS comparison_rows
    FROM selections AS s
)
SELECT * REPLACE (if(price_rows = 0, 0, event_rows) AS event_rows) FROM counts
