SELECT run_date, count(trade_date) AS n_bars, count(*) FILTER (trade_date < run_date - 1) AS n_late,
    count(*) FILTER (trade_date IS NULL) AS n_failed, min(trade_date) AS oldest_date, max(trade_date) AS newest_date
FROM (SELECT DISTINCT bar_id, fetched_at::DATE AS run_date, trade_date FROM price_feed)
GROUP BY run_date
