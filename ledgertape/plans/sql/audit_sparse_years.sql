SELECT * FROM (${trading_days_per_year}) WHERE n_days < 200
