WITH days AS (${trading_day_index}), anchors AS (
    SELECT ticker, filed AS filed_date, min(day_num) AS day_num
    FROM days
    JOIN (${first_entries}) ON symbol = upper(ticker)
    JOIN (SELECT DISTINCT cik, filed FROM (${document_entries}) WHERE form = '10-K') USING (cik)
    WHERE trade_date >= filed
    GROUP BY ALL
)
SELECT anchors.ticker, filed_date, b.close_price AS price_before, a.close_price AS price_after,
    round((price_after - price_before) * 100 / nullif(price_before, 0), 2) + 0 AS pct_return
FROM anchors
JOIN days AS b ON b.ticker = anchors.ticker AND b.day_num = anchors.day_num - 5
JOIN days AS a ON a.ticker = anchors.ticker AND a.day_num = anchors.day_num + 5
WHERE b.close_price IS NOT NULL AND a.close_price IS NOT NULL
