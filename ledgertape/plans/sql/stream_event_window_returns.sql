-- The batch query, over the first deliveries in place of the stored prices.
WITH stock_prices AS (${first_bars})
SELECT * FROM (${event_window_returns})
