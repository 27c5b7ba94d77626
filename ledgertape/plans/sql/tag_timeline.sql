SELECT ticker, tag, pos, period_start, period_end, val FROM (${financials_for_tickers}) WHERE metric = 'Revenue'
