WITH original AS (
    SELECT * FROM (${ranked_entries})
    QUALIFY row_number() OVER (PARTITION BY cik, tag, period_start, period_end ORDER BY pos) = 1
), latest AS (
    SELECT * FROM (${dollar_entries})
    WHERE form IN ('10-K', '10-K/A') AND val IS NOT NULL AND filed IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cik, tag, period_start, period_end ORDER BY filed DESC, pos DESC) = 1
)
SELECT cik, tag, period_start, period_end, original.val AS original_amount, latest.val AS restated_amount,
    latest.filed AS restated_on, latest.form AS restated_form
FROM original
JOIN latest USING (cik, tag, period_start, period_end)
WHERE original.val <> latest.val AND original.filed < latest.filed
