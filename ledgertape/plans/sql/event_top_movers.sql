SELECT event_date, if(pct_return > 0, 'up', 'down') AS direction,
    row_number() OVER (PARTITION BY event_date, pct_return > 0 ORDER BY abs(pct_return) DESC, ticker)::INT AS place,
    ticker, pct_return
FROM (${event_window_returns})
WHERE pct_return <> 0
QUALIFY place <= 10
