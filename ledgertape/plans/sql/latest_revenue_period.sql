SELECT ticker, max(period_end) AS latest_end FROM financials WHERE metric = 'Revenue' GROUP BY ticker
