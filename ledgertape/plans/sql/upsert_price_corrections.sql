WITH corrections AS (
    SELECT ticker, trade_date, open_price, high_price, low_price, close_price, volume
    FROM (${clean_feed})
    WHERE ticker IN (FROM watchlist) AND trade_date BETWEEN DATE '1990-01-01' AND DATE '2024-06-30'
        AND close_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY bar_id DESC) = 1
)
SELECT * FROM stock_prices ANTI JOIN corrections USING (ticker, trade_date)
UNION ALL
SELECT * FROM corrections
