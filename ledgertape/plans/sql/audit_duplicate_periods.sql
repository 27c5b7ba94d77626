SELECT ticker, metric, count(*) AS n_rows
FROM (FROM financials QUALIFY count(*) OVER (PARTITION BY ticker, metric, period_start, period_end) > 1)
WHERE metric IN ('Revenue', 'NetIncomeLoss')
GROUP BY ALL
