SELECT sector, event_date, count(*) AS n_tickers, count(*) FILTER (change > 0) AS n_up, avg(change) AS mean_return,
    median(change) AS median_return
FROM (SELECT *, (price_after - price_before) * 100 / price_before AS change FROM (${event_window_returns}))
JOIN (${ticker_sectors}) USING (ticker)
WHERE price_before <> 0
GROUP BY ALL
