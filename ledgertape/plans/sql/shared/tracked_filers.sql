-- Each tracked ticker with its filer, or null.
SELECT ticker, cik
FROM (${tracked})
LEFT JOIN (${first_entries}) ON symbol = upper(ticker)
