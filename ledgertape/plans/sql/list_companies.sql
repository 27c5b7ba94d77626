SELECT ticker, company_name, sector FROM companies WHERE ticker IN (FROM watchlist)
