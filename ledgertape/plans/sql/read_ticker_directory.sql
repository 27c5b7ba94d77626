SELECT entry_no, ticker, title, printf('%010d', cik_str) AS cik,
    entry_no = min(entry_no) OVER (PARTITION BY ticker) AS is_first
FROM ticker_directory
