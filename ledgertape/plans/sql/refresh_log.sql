SELECT DATE '2024-07-01' AS as_of, 'prices' AS dataset, * FROM (${price_refresh_status})
UNION ALL
SELECT DATE '2024-07-01', 'financials', * FROM (${financial_refresh_status})
