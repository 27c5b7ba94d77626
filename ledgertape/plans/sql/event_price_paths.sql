WITH paths AS (
    SELECT ticker, event_date, (days.day_num - anchor.day_num)::INT AS row_offset, trade_date, close_price,
        first_value(close_price) OVER (PARTITION BY ticker, event_date ORDER BY days.day_num) AS base
    FROM (${event_anchor}) AS anchor
    JOIN (${trading_day_index}) AS days USING (ticker)
    WHERE abs(days.day_num - anchor.day_num) <= 5
    QUALIFY count(*) OVER (PARTITION BY ticker, event_date) = 11
)
SELECT * EXCLUDE (base), round((close_price - base) * 100 / nullif(base, 0), 2) + 0 AS pct_from_start FROM paths
