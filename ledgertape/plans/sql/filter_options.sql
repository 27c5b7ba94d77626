SELECT ticker, company_name, sector, (SELECT min(trade_date) FROM stock_prices) AS min_date,
    (SELECT max(trade_date) FROM stock_prices) AS max_date
FROM companies
