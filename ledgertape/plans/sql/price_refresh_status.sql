SELECT ticker,
    CASE WHEN n_rows > 0 THEN 'loaded' WHEN n_undated > 0 THEN 'failed' WHEN first_load THEN 'empty_first_load'
        ELSE 'up_to_date' END AS status,
    n_rows
FROM (
    SELECT ticker, first_load, count(bar_id) FILTER (trade_date >= start_date AND trade_date < end_date) AS n_rows,
        count(bar_id) FILTER (trade_date IS NULL) AS n_undated
    FROM (${refresh_marks})
    LEFT JOIN price_feed USING (ticker)
    GROUP BY ALL
)
