SELECT ticker, metric, period_end FROM financials WHERE coalesce(amount, 0) = 0
