WITH calendar AS (
    SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS day_no FROM stock_prices GROUP BY trade_date
), closes AS (
    SELECT ticker, day_no, max(close_price) AS price
    FROM stock_prices
    JOIN calendar USING (trade_date)
    WHERE close_price > 0
    GROUP BY ALL
), moves AS (
    SELECT c.ticker, c.day_no, c.price / p.price - 1 AS stock, avg(stock) OVER (PARTITION BY c.day_no) AS market
    FROM closes AS c
    JOIN closes AS p ON p.ticker = c.ticker AND p.day_no = c.day_no - 1
), day_zero AS (
    SELECT event_date, min(day_no) AS zero FROM (${event_dates}) JOIN calendar ON trade_date >= event_date GROUP BY ALL
), fits AS (
    SELECT ticker, event_date, zero, count(*) AS n_obs, regr_intercept(stock, market) AS alpha,
        regr_slope(stock, market) AS beta
    FROM day_zero
    JOIN moves ON day_no BETWEEN zero - 124 AND zero - 5
    GROUP BY ALL
    HAVING count(*) >= 60 AND count(DISTINCT market) > 1
)
SELECT ticker, event_date, n_obs, alpha, beta, 100 * sum(stock - alpha - beta * market) AS abnormal_pct
FROM fits
JOIN moves USING (ticker)
WHERE day_no BETWEEN zero - 4 AND zero + 5
GROUP BY ALL
HAVING count(*) = 10
