WITH entries AS (
    SELECT *, true AS is_thinner FROM (${document_entries})
    UNION ALL
    SELECT *, false FROM (WITH fact_documents AS (FROM foreign_documents) FROM (${document_entries}))
), annual AS (
    SELECT *
    FROM entries
    JOIN foreign_tag_map USING (taxonomy, tag)
    WHERE form IN ('10-K', '20-F', '40-F') AND duration_days > 300 AND year(period_end) = fy_filed_in
        AND regexp_full_match(unit, '[A-Z]{3}')
), abroad AS (
    SELECT * FROM annual ANTI JOIN (FROM annual WHERE form = '10-K') USING (cik, fy_filed_in)
), coverage AS (
    SELECT cik, unit, count(DISTINCT (metric, fy_filed_in)) AS n_figures FROM abroad GROUP BY ALL
), in_one_currency AS (
    SELECT *
    FROM abroad
    JOIN coverage USING (cik, unit)
    QUALIFY rank() OVER (PARTITION BY cik, fy_filed_in ORDER BY n_figures DESC, unit = 'USD', unit) = 1
), rates AS (
    SELECT currency AS unit, rate_year AS fy_filed_in, arg_max(usd_per_unit, rate_id) AS rate
    FROM exchange_rates
    WHERE usd_per_unit > 0
    GROUP BY ALL
)
SELECT ticker, metric, period_start, period_end, val AS amount, fy_filed_in AS fiscal_year_filed, form,
    unit AS currency, taxonomy, tag AS source_tag,
    round(val * if(unit = 'USD', 1, rate), 6)::DECIMAL(38, 4) AS amount_usd
FROM in_one_currency
JOIN (${tracked_filers}) USING (cik)
LEFT JOIN rates USING (unit, fy_filed_in)
QUALIFY row_number() OVER (PARTITION BY ticker, metric, period_start, period_end ORDER BY is_thinner, priority, pos) = 1
