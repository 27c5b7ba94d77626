WITH members AS (${selection_members}), growth AS (
    SELECT selection_id, first(ticker ORDER BY growth_pct DESC NULLS LAST, period_end DESC, ticker) AS leader
    FROM members
    JOIN (${revenue_growth}) USING (ticker)
    GROUP BY selection_id
), margins AS (
    SELECT selection_id, first(ticker ORDER BY margin_pct DESC NULLS LAST, period_end DESC, ticker) AS leader
    FROM members
    JOIN (${net_margin}) USING (ticker)
    GROUP BY selection_id
)
SELECT selection_id, (SELECT count(*) FROM members WHERE selection_id = s.selection_id) AS companies_tracked,
    coalesce(growth.leader, 'N/A') AS top_growth_ticker, coalesce(margins.leader, 'N/A') AS top_margin_ticker,
    'Jul 01' AS refreshed_label
FROM selections AS s
LEFT JOIN growth USING (selection_id)
LEFT JOIN margins USING (selection_id)
