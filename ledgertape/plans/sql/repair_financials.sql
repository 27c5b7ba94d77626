SELECT ticker, metric, period_start, period_end, amount, fiscal_year_filed, form,
    count(*) OVER (PARTITION BY ticker, metric, group_start, group_end) - 1 AS n_removed
FROM financials
JOIN (${merge_overlapping_periods}) USING (ticker, metric, period_start, period_end)
QUALIFY row_number() OVER (
    PARTITION BY ticker, metric, group_start, group_end
    ORDER BY amount IS NULL, period_end DESC, period_start DESC, amount DESC, fiscal_year_filed DESC, form
) = 1
