WITH issues (check_no, check_name, ticker, metric, n_found) AS (
    SELECT 1, 'duplicate_periods', ticker, metric, n_rows FROM (${audit_duplicate_periods})
    UNION ALL
    SELECT 2, 'missing_years', ticker, metric, count(*) FROM (${audit_missing_years}) GROUP BY ticker, metric
    UNION ALL
    SELECT 3, 'null_or_zero', NULL, NULL, count(*) FROM (${audit_null_or_zero})
    UNION ALL
    SELECT 4, 'exact_duplicates', NULL, NULL, count(*) FROM (${audit_exact_duplicates})
    UNION ALL
    SELECT 5, 'sparse_years', NULL, NULL, count(*) FROM (${audit_sparse_years})
)
SELECT row_number() OVER (ORDER BY check_no, ticker, metric DESC) AS issue_no, check_name, ticker, metric, n_found
FROM issues
WHERE n_found > 0
