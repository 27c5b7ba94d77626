WITH years AS (SELECT * FROM (${revenue_years}) WHERE revenue > 0 AND period_start < period_end), figures AS (
    SELECT *, 'net_margin' AS outcome, income::DOUBLE * 100 / revenue AS y FROM years WHERE income IS NOT NULL
    UNION ALL
    SELECT *, 'revenue_growth', (revenue - previous_revenue)::DOUBLE * 100 / previous_revenue
    FROM years
    WHERE previous_revenue > 0
), trends AS (
    SELECT ticker, event_date, outcome, regr_slope(y, period_year) AS slope, avg(y) AS mean_y,
        avg(period_year) AS mean_year
    FROM figures
    JOIN (${event_dates}) ON period_end < event_date AND event_date <= period_end + INTERVAL 6 YEARS
    GROUP BY ALL
    HAVING count(*) >= 3
), surprises AS (
    SELECT ticker, event_date, outcome, y AS observed, mean_y + slope * (period_year - mean_year) AS expected
    FROM trends
    JOIN figures USING (ticker, outcome)
    WHERE period_start >= event_date AND period_start - INTERVAL 1 YEAR < event_date
    QUALIFY row_number() OVER (PARTITION BY ticker, event_date, outcome ORDER BY period_year) = 1
), by_sector AS (
    SELECT * FROM surprises JOIN (${ticker_sectors}) USING (ticker)
), effects AS (
    SELECT event_date, sector, outcome, count(*) AS n_companies, avg(expected) AS expected_pct,
        avg(observed) AS observed_pct, avg(observed - expected) AS effect,
        median(observed - expected) AS median_effect,
        stddev_samp(observed - expected) / sqrt(count(*)) AS std_error
    FROM by_sector
    GROUP BY ALL
), marked AS (
    SELECT *,
        EXISTS (FROM policy_targets AS t WHERE t.event_date = e.event_date AND t.sector = e.sector) AS is_targeted,
        nullif(n_companies - 1, 0) AS degrees,
        -- Student's t at 97.5%: a table up to 10 degrees of freedom, then its series.
        std_error * coalesce(
            [12.706205, 4.302653, 3.182446, 2.776445, 2.570582,
                2.446912, 2.364624, 2.306004, 2.262157, 2.228139][degrees],
            1.959964 + 2.372271 / degrees + 2.822499 / degrees ^ 2 + 2.555850 / degrees ^ 3 + 1.589534 / degrees ^ 4
        ) AS reach
    FROM effects AS e
)
SELECT * EXCLUDE (degrees, reach), effect - reach AS ci_low, effect + reach AS ci_high,
    effect - (
        SELECT sum(n_companies * effect) / sum(n_companies)
        FROM marked
        WHERE event_date = m.event_date AND outcome = m.outcome AND sector <> m.sector AND NOT is_targeted
    ) AS relative_effect
FROM marked AS m
