WITH days AS (${trading_day_index}), anchors AS (
    SELECT selection_id, ticker, range_start AS event_date, ((selection_id % 21 + 21) % 21)::INT AS window_rows,
        min(day_num) AS anchor
    FROM (${selection_members})
    JOIN days USING (ticker)
    WHERE trade_date >= range_start
    GROUP BY ALL
)
SELECT selection_id, anchors.ticker, event_date, window_rows, b.close_price AS price_before,
    a.close_price AS price_after,
    round(((price_after - price_before) * 100 / nullif(price_before, 0))::DECIMAL(38, 14), 2)::DOUBLE AS pct_return
FROM anchors
JOIN days AS b ON b.ticker = anchors.ticker AND b.day_num = anchor - window_rows
JOIN days AS a ON a.ticker = anchors.ticker AND a.day_num = anchor + window_rows
WHERE b.close_price IS NOT NULL AND a.close_price IS NOT NULL
