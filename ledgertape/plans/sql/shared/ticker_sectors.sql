-- Each ticker's least sector.
SELECT ticker, min(sector) AS sector FROM companies WHERE sector IS NOT NULL GROUP BY ticker
