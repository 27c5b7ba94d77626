-- One row with an amount per ticker, metric and year.
SELECT ticker, metric, year(period_end)::INT AS period_year, period_start, period_end, amount
FROM financials
WHERE amount IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ticker, metric, year(period_end) ORDER BY period_end DESC, period_start DESC, amount DESC
) = 1
