-- The distinct dates of the policy events.
SELECT DISTINCT event_date FROM policy_events WHERE event_date IS NOT NULL
