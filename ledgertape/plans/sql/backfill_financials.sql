SELECT * FROM (${build_financials}) AS built
ANTI JOIN financials USING (ticker, metric, period_start, period_end)
