WITH days AS (
    SELECT frame_id, ticker, list_transform(headings, lambda h: lower(h.field_name)) AS fields,
        generate_subscripts(bars, 1) - 1 AS pos, unnest(bars) AS bar
    FROM price_frames
)
SELECT frame_id, pos::INT AS pos, ticker,
    CASE WHEN regexp_full_match(bar.bar_date, '\d{4}-\d\d-\d\d') AND bar.bar_date >= '0001'
        THEN try_cast(bar.bar_date AS DATE) END AS trade_date,
    nullif(bar.cells[list_position(fields, 'open')], 'NaN') AS open_price,
    nullif(bar.cells[list_position(fields, 'high')], 'NaN') AS high_price,
    nullif(bar.cells[list_position(fields, 'low')], 'NaN') AS low_price,
    nullif(bar.cells[list_position(fields, 'close')], 'NaN') AS close_price,
    try_cast(trunc(bar.cells[list_position(fields, 'volume')]) AS BIGINT) AS volume
FROM days
