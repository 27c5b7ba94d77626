WITH days AS (${trading_day_index}), changes AS (
    SELECT event_date, window_rows, (a.close_price - b.close_price) * 100 / nullif(b.close_price, 0) AS change
    FROM (SELECT *, unnest([1, 5, 10, 20]) AS window_rows FROM (${event_anchor})) AS anchor
    JOIN days AS b ON b.ticker = anchor.ticker AND b.day_num = anchor.day_num - window_rows
    JOIN days AS a ON a.ticker = anchor.ticker AND a.day_num = anchor.day_num + window_rows
)
SELECT event_date, window_rows, count(*) AS n_tickers, count(*) FILTER (change > 0) AS n_up,
    count(*) FILTER (change < 0) AS n_down, avg(change) AS mean_return
FROM changes
WHERE change IS NOT NULL
GROUP BY ALL
