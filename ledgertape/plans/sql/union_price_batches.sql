SELECT 'store' AS origin, * FROM stock_prices
UNION ALL BY NAME
SELECT 'feed' AS origin, * FROM (${clean_feed})
