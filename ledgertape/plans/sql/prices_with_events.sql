WITH closes AS (
    SELECT trade_date AS chart_date, ticker, close_price FROM stock_prices SEMI JOIN companies USING (ticker)
), markers AS (
    SELECT event_date AS chart_date, count(*) AS n, string_agg(description, '; ' ORDER BY description) AS description
    FROM policy_events
    JOIN (${price_date_bounds}) ON event_date BETWEEN min_date AND max_date
    GROUP BY event_date
)
SELECT chart_date, ticker, close_price, coalesce(n, 0) AS n_events, description
FROM closes
FULL JOIN markers USING (chart_date)
WHERE EXISTS (FROM closes)
