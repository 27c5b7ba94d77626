SELECT selection_id, ticker, trade_date, close_price
FROM (${selection_members})
JOIN stock_prices USING (ticker)
WHERE trade_date BETWEEN range_start AND range_end
