SELECT ticker, printf('%010d', cik) AS cik FROM (${tracked_filers})
