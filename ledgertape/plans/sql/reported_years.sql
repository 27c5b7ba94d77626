SELECT DISTINCT ticker, metric, year(period_end)::INT AS period_year
FROM financials
WHERE metric IN ('Revenue', 'NetIncomeLoss')
