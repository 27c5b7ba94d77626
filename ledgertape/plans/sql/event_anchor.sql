SELECT ticker, event_date, min(trade_date) AS anchor_date, min(day_num) AS day_num
FROM (${trading_day_index})
JOIN (${event_dates}) ON trade_date >= event_date
GROUP BY ALL
