SELECT selection_id, event_date, description
FROM selections
JOIN policy_events ON event_date BETWEEN range_start AND range_end
WHERE selection_id IN (SELECT selection_id FROM (${selection_members}))
