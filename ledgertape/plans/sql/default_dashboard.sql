WITH bounds AS (SELECT min(trade_date) AS range_start, max(trade_date) AS range_end FROM stock_prices), prices AS (
    SELECT ticker FROM stock_prices SEMI JOIN companies USING (ticker)
), sizes (view_name, n_rows, n_tickers) AS (
    SELECT 'cards', 1, count(DISTINCT ticker) FROM companies
    UNION ALL
    SELECT 'prices', count(*), count(DISTINCT ticker) FROM prices
    UNION ALL
    SELECT 'events', count(*), 0
    FROM policy_events
    JOIN bounds ON event_date BETWEEN range_start AND range_end
    WHERE EXISTS (FROM prices)
    UNION ALL
    SELECT 'amounts', count(*), count(DISTINCT ticker)
    FROM financials
    SEMI JOIN companies USING (ticker)
    JOIN bounds ON period_end BETWEEN range_start AND range_end
    WHERE metric IN ('Revenue', 'NetIncomeLoss')
    UNION ALL
    SELECT 'growth', count(*), count(DISTINCT ticker)
    FROM (${revenue_growth})
    SEMI JOIN companies USING (ticker)
    JOIN bounds ON period_end BETWEEN range_start AND range_end
    UNION ALL
    SELECT 'comparison', count(*), count(DISTINCT ticker) FROM (${company_comparison})
)
SELECT view_name, (SELECT range_start FROM bounds) AS range_start, (SELECT range_end FROM bounds) AS range_end,
    n_rows, n_tickers
FROM sizes
