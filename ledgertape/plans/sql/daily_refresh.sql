SELECT (SELECT count(*) FROM (${refresh_prices})) AS new_price_rows,
    (SELECT count(*) FROM (${refresh_financials})) AS new_financial_rows
