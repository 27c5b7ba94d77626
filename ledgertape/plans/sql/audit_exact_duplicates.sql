SELECT * FROM financials
QUALIFY count(*) OVER (PARTITION BY ticker, metric, period_start, period_end, amount, fiscal_year_filed, form) > 1
