WITH days AS (${trading_day_index})
SELECT anchor.ticker, event_date, b.close_price AS price_before, a.close_price AS price_after,
    round((price_after - price_before) * 100 / nullif(price_before, 0), 2) + 0 AS pct_return
FROM (${event_anchor}) AS anchor
JOIN days AS b ON b.ticker = anchor.ticker AND b.day_num = anchor.day_num - 5
JOIN days AS a ON a.ticker = anchor.ticker AND a.day_num = anchor.day_num + 5
WHERE b.close_price IS NOT NULL AND a.close_price IS NOT NULL
