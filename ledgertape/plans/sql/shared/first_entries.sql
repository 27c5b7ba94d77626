-- The filer behind each symbol: that of its first directory entry.
SELECT ticker AS symbol, cik_str AS cik
FROM ticker_directory
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY entry_no) = 1
