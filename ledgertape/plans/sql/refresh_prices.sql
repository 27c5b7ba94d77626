SELECT bars.*
FROM (${first_bars}) AS bars
JOIN (${refresh_marks}) USING (ticker)
WHERE trade_date >= start_date AND trade_date < end_date
